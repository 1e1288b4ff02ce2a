"""Quality rules as a short-circuit cascade.

Every document gets the base counts.  Those that pass the base limits go
through the rules one after another, and a rule only sees documents that all
earlier rules let through.  The order comes from a sample: each rule's cost and
share of rejections are measured, and rules run by rejections per cost.  The
verdict is "passes every rule", so the order changes the cost alone.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.text_stats import count_bytes, text_stats
from tidepool.llm.words import SPACES, slices, text_bytes, words_of

#: Whether each text passes, from the texts and their word counts.
Rule = Callable[[pa.Array, np.ndarray], np.ndarray]

SAMPLE_ROWS = 2000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_OUT = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
    "n_repeat_words long, base_failed boolean, kept boolean, failed_rule string"
)


def _counts(texts: pa.Array, *kinds: str) -> list[np.ndarray]:
    data, offsets = text_bytes(texts)
    return [count_bytes(data, offsets, kind) for kind in kinds]


def few_symbols(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """At most one symbol for ten words."""
    return 10 * _counts(texts, "symbols")[0] <= n_words


def few_capitals(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """At most 40 % of the ASCII letters are capitals."""
    upper, lower = _counts(texts, "upper", "lower")
    return 5 * upper <= 2 * (upper + lower)


def few_exclamations(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """At most one exclamation or question mark for four words."""
    return 4 * _counts(texts, "marks")[0] <= n_words


def usual_word_length(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Words have 2 to 15 characters on average."""
    data, offsets = text_bytes(texts)
    chars = np.diff(offsets) - count_bytes(data, offsets, "continued") - count_bytes(data, offsets, "spaces")
    return (chars >= 2 * n_words) & (chars <= 15 * n_words)


def mostly_letters(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """At least 60 % of the characters that are not spaces are letters or beyond ASCII."""
    data, offsets = text_bytes(texts)
    letters = sum(count_bytes(data, offsets, k) for k in ("upper", "lower", "non_ascii"))
    chars = np.diff(offsets) - count_bytes(data, offsets, "continued") - count_bytes(data, offsets, "spaces")
    return 5 * letters >= 3 * chars


def varied_words(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """At most 20 % of the words repeat the word just before them."""
    out = np.ones(len(texts), dtype=bool)
    for i, text in enumerate(texts.to_pylist()):
        words = (text or "").encode().split()
        out[i] = 5 * sum(a == b for a, b in zip(words, words[1:])) <= len(words)
    return out


def prose_lines(texts: pa.Array, n_words: np.ndarray) -> np.ndarray:
    """Fewer than 90 % of the lines start with a bullet, at most 30 % end in an ellipsis."""
    out = np.ones(len(texts), dtype=bool)
    spaces = SPACES.decode()
    for i, text in enumerate(texts.to_pylist()):
        lines = [s for line in (text or "").split("\n") if (s := line.strip(spaces))]
        bullets = sum(line.startswith(("-", "*", "•")) for line in lines)
        cut_off = sum(line.endswith(("...", "…")) for line in lines)
        out[i] = 10 * bullets < 9 * max(len(lines), 1) and 10 * cut_off <= 3 * len(lines)
    return out


RULES: dict[str, Rule] = {
    rule.__name__: rule
    for rule in (
        few_symbols,
        few_capitals,
        few_exclamations,
        usual_word_length,
        mostly_letters,
        varied_words,
        prose_lines,
    )
}


def rule_order(docs: DataFrame, rules: dict[str, Rule], *, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejections per second on a sample, most first.

    The sample is the ``sample_rows`` documents whose id hashes are smallest.
    Texts stay on the executors; one small row per rule and batch returns.
    """
    ids = docs.select("doc_id").where("doc_id is not null").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id")).limit(sample_rows)
    sample = docs.join(F.broadcast(ids), "doc_id", "left_semi").select("text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys(rules, 0.0), dict.fromkeys(rules, 0)
        for batch in batches:
            for _, texts in slices(batch.column(0)):
                n_words = np.diff(words_of(texts).bounds)
                for name, rule in rules.items():
                    began = time.perf_counter()
                    rejected[name] += int((~rule(texts, n_words)).sum())
                    spent[name] += time.perf_counter() - began
        yield pa.RecordBatch.from_pydict(
            {"rule": list(rules), "spent": list(spent.values()), "rejected": list(rejected.values())}
        )

    seen = sample.mapInArrow(measure, "rule string, spent double, rejected long")
    rows = seen.groupBy("rule").agg(F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected")).collect()
    worth = {r["rule"]: r["rejected"] / max(r["spent"], 1e-9) for r in rows}
    return sorted(rules, key=lambda name: -worth.get(name, 0.0))


def apply_rules(
    docs: DataFrame, *, rules: dict[str, Rule] | None = None, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """The base counts, base_failed, kept and failed_rule of every document.

    A document fails the base limits with fewer than 50 words, or when over
    half of its words lie in three-word runs that it repeats; ``failed_rule``
    then is null, as it is for kept documents.  Null and empty texts have no
    words and fail.  Repeated rows and null ids get a row each; other columns
    are ignored.
    """
    rules = RULES if rules is None else rules
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    order = rule_order(docs, rules, sample_rows=sample_rows)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                stats = text_stats(texts)
                n = stats["n_words"]
                base_failed = (n < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * n)
                left = np.flatnonzero(~base_failed)
                failed: np.ndarray = np.full(len(texts), None, dtype=object)
                for name in order:
                    if not len(left):
                        break
                    passed = rules[name](texts.take(pa.array(left)), n[left])
                    failed[left[~passed]] = name
                    left = left[passed]
                kept = np.zeros(len(texts), dtype=bool)
                kept[left] = True
                names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(stats[k].astype(np.int64)) for k in names),
                     pa.array(base_failed), pa.array(kept), pa.array(failed, pa.string())],
                    names=["doc_id", *names, "base_failed", "kept", "failed_rule"],
                )

    return docs.mapInArrow(judge, _OUT)
