"""Text operators against plain Python over small made-up tables."""

import base64
import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F

from tidepool.llm import words
from tidepool.llm.byte_bpe import SPLIT_PATTERN, Merges, Splitter, decode_ids, encoded_documents
from tidepool.llm.jobs import ranks_file
from tidepool.llm.license_scan import TEMPLATES, scan_licences
from tidepool.llm.packing import pack, read_ranks, sequences
from tidepool.llm.quality_model import features, fit_trees, score_quality, train_quality_model
from tidepool.llm.rule_cascade import RULES, apply_rules
from tidepool.llm.warc_archive import archive_index, read_records, write_archive
from tidepool.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(ranks_file())


@pytest.fixture(scope="module")
def encoder(ranks):
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_statistics_of_a_long_column_take_little_memory():
    texts = pa.array(["a few made-up words of text " * 40] * 8000)
    tracemalloc.start()
    try:
        rows = sum(len(features(part)) for _, part in words.slices(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 8000 and peak < 70e6


def test_words_hash_alike_wherever_they_stand(monkeypatch):
    monkeypatch.setattr(words, "PIECE_BYTES", 64)
    texts = ["Ab ab", None, "", "x" * 200 + " ab", "é\tab\x0bé", "end"]
    found = words.words_of(pa.array(texts).slice(0))
    spans = [WORD.findall(t or "") for t in texts]
    assert np.diff(found.bounds).tolist() == [len(s) for s in spans]
    names = defaultdict(set)
    for name, value in zip([w for s in spans for w in s], found.hashes.tolist()):
        names[name].add(value)
    assert all(len(v) == 1 for v in names.values()) and len(set.union(*names.values())) == len(names)
    folded = words.words_of(pa.array(texts), fold_case=True).hashes
    assert folded[0] == folded[1]


def test_runs_of_blanks_of_any_length_are_packed(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a" + " " * 2_000_000 + "b", " \n" * 700_000, "one two"]
    pieces = pack(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ranks_file())
    for i, text in enumerate(texts):
        own = sorted(pieces.where(f"doc_id = {i}").collect(), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), dtype="<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids + [0]


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(0, 100, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("made up "), 10_000).alias("text"))
    pieces = pack(docs, ranks_file())
    assert pieces.select("doc_id").distinct().count() == 100

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    assert docs.mapInArrow(sizes, "size long").agg(F.max("size")).first()[0] < 5_000_000


def test_packing_keeps_every_token_once(odd_docs, encoder):
    pieces = pack(odd_docs, ranks_file(), window=64)
    rows = sorted(pieces.collect(), key=lambda r: (r.sequence_id, r.offset))
    place = 0
    for r in rows:
        assert (r.sequence_id * 64 + r.offset, zlib.crc32(r.ids), len(r.ids)) == (place, r.ids_crc32, 4 * r.length)
        place += r.length
    streams = Counter()
    stream = np.frombuffer(b"".join(bytes(r.ids) for r in rows), dtype="<u4").tolist()
    for r in rows:
        if r.start == 0:
            at = r.sequence_id * 64 + r.offset
            streams[r.doc_id, tuple(stream[at : at + r.doc_tokens])] += 1
    assert streams == Counter((r.doc_id, (*encoder.encode_ordinary(r.text or ""), 0)) for r in odd_docs.collect())
    last = place % 64 or 64
    assert {r.padded_length for r in rows[:-1] if r.sequence_id < rows[-1].sequence_id} == {64}
    assert rows[-1].padded_length == (64 if last & (last - 1) else last)
    whole = {r.sequence_id: len(r.ids) // 4 for r in sequences(pieces).collect()}
    assert set(list(whole.values())[:-1]) <= {64, last} and sum(whole.values()) == place


def test_bpe_round_trip(odd_docs, ranks, encoder):
    found = encoded_documents(odd_docs, ranks)
    found = found.withColumn("back", decode_ids(found["ids"], ranks)).collect()
    expected = sorted((r.doc_id, encoder.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in odd_docs.collect())
    assert sorted((r.doc_id, r.ids, bytes(r.back)) for r in found) == expected


def test_words_split_as_the_pattern_does():
    rng = random.Random(5)
    parts = ["'", "'", " ", " ", "\n", "\t", "\x1c", "\x85", "\u3000", "s", "t", "re", "ve", "m", "ll", "d", "S", "x", "é", "漢", "7", "²", ".", "!", "😀", "\u0301"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(30_000)] + [None, "", "'s", "'", "a'"]  # made up
    for own in (texts, [t for t in texts if t and t.isascii()], [None, ""], []):
        words, ends = Splitter().split(pa.array(own, pa.string()))
        found = [w.decode() for w in words.to_pylist()]
        assert [found[a:b] for a, b in zip(ends[:-1], ends[1:])] == [regex.findall(SPLIT_PATTERN, t or "") for t in own]


def test_bpe_merges_random_words(ranks, encoder):
    rng = np.random.default_rng(4)
    tried = [bytes(rng.choice(list(b"abethinr .0"), rng.integers(1, 150)).tolist()) for _ in range(500)]
    ids, sizes = Merges(ranks).encode(tried)
    ends = np.cumsum(sizes)
    for word, end, size in zip(tried, ends, sizes):
        assert ids[end - size : end].tolist() == encoder._encode_single_piece(word)


def test_archive_gives_every_record_back(spark):
    # made-up pages: equal, empty and missing payloads, odd addresses and a missing id
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://c", None), (4, "http://d", ""),
             (5, "http://e", "only\r\n\r\none"), (None, "http://f", "<p>é</p>")]
    folder = scratch_path(spark, "archive-test")
    write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    listed = {r.page_id: r for r in archive_index(spark, folder).collect()}
    index = {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in listed.items()}
    assert index == {1: (9, "revisit", 2), 2: (9, "response", None), 3: (0, "revisit", 4), 4: (0, "response", None),
                     5: (11, "response", None), None: (9, "revisit", 2)}
    assert spark.read.parquet(folder + "/payloads").count() == 3
    for r in read_records(spark, folder).collect():
        head, _, block = bytes(r.record).partition(b"\r\n\r\n")
        fields = dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])
        assert head.startswith(b"WARC/1.1\r\n") and b"X" not in fields
        assert int(fields[b"Content-Length"]) + 4 == len(block) and block.endswith(b"\r\n\r\n")
        body = block[:-4].partition(b"\r\n\r\n")[2]
        html = next((h or "").encode() for i, _, h in pages if i == r.page_id)
        assert bytes(r.payload) == html and body == (html if r.record_type == "response" else b"")
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        assert (listed[r.page_id].payload_digest, listed[r.page_id].record_bytes) == (digest, len(r.record))


def test_archive_of_no_pages_and_of_pages_with_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", "ab", "x", 3)], "page_id long, url string, html string, sha256 string, payload int")
    for some, n in ((pages, 1), (pages.limit(0), 0)):
        folder = scratch_path(spark, "archive-test")
        write_archive(some, folder)
        assert archive_index(spark, folder).count() == n


def test_small_payloads_are_never_revisits(spark):
    folder = scratch_path(spark, "archive-test")
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    write_archive(pages, folder, min_revisit_bytes=3)
    types = {r.page_id: r.record_type for r in archive_index(spark, folder).collect()}
    assert types == {1: "response", 2: "response", 3: "revisit", 4: "response"}


def test_rule_counts_and_verdicts(odd_docs):
    found = apply_rules(odd_docs).collect()
    expected = []
    for r in odd_docs.collect():
        text = r.text or ""
        w = WORD.findall(text)
        runs = Counter(zip(w, w[1:], w[2:]))
        covered = {i + j for i, run in enumerate(zip(w, w[1:], w[2:])) if runs[run] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(w) < 50 or 100 * len(covered) > 50 * len(w)
        symbols = sum(map(text.count, "#*$%&|<>"))
        expected.append((r.doc_id, len(w), sum(map(len, w)), symbols, len(lines) - len(set(lines)), len(covered), failed))
    names = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert sorted(tuple(r[n] for n in names) for r in found) == sorted(expected)
    assert all(r.kept == (not r.base_failed and r.failed_rule is None) for r in found)


def test_rule_order_does_not_change_verdicts(spark):
    # made-up junk beside made-up prose
    prose = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    junk = [prose.replace(" ", " ### "), prose.upper(), prose.replace(" ", "! ")]
    docs = spark.createDataFrame(list(enumerate([prose, *junk])), "doc_id long, text string")
    for rules in (RULES, dict(reversed(RULES.items()))):
        kept = {r.doc_id for r in apply_rules(docs, rules=rules).collect() if r.kept}
        assert kept == {0}


def test_blanks_do_not_count_as_words(spark):
    # made-up texts: clean words in padded columns, and symbols and marks hidden among blanks
    names = [f"wo{chr(97 + i % 26)}{chr(97 + i // 26)}d" for i in range(80)]
    texts = ["".join(w.ljust(14) for w in names), " # ".join(names).replace(" ", " " * 12), "! ".join(names).replace(" ", " " * 12)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.failed_rule for r in apply_rules(docs).collect()}
    assert found == {0: None, 1: "few_symbols", 2: "few_exclamations"}


def test_trees_learn_an_interaction():
    x = np.random.default_rng(5).random((3000, 4))
    y = ((x[:, 0] > 0.5) != (x[:, 2] > 0.3)).astype(float)
    model = fit_trees(x[:2000], y[:2000])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95


def test_quality_of_held_out_documents(spark):
    from tidepool.llm.jobs import quality_scores

    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(base + "/labels.parquet")
    rows = quality_scores(spark, base).where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_quality_without_labels_or_documents(odd_docs, no_docs, null_ids):
    model = train_quality_model(odd_docs, odd_docs.selectExpr("doc_id", "cast(null as int) quality"))
    assert {r.score for r in score_quality(odd_docs, model).collect()} == {0.5}
    assert score_quality(no_docs, model).count() == 0 and score_quality(null_ids, model).count() == 3


def test_licence_places(spark):
    notice = TEMPLATES["GPL-3.0 header"]
    changed = notice.replace("redistribute it", "freely redistribute it").replace("published", "issued").upper()
    text = f"Über ü\n({changed}) and Released  under the MIT-License!"
    docs = spark.createDataFrame([(1, text), (2, "License under the"), (3, None), (4, "")], "doc_id long, text string")
    found = {(r.doc_id, r.template): text[r.start : r.end] for r in scan_licences(docs).collect()}
    assert found == {(1, "GPL-3.0 header"): changed[:-1], (1, "MIT line"): "Released  under the MIT-License"}


def test_short_and_repeated_licence_notices_are_found(spark):
    texts = ["Released under an MIT License", "Released under MIT License", "Released under the MIT License. " * 3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = sorted((r.doc_id, r.matched_words) for r in scan_licences(docs).collect() if r.template == "MIT line")
    assert found == [(0, 4), (1, 4), (2, 5), (2, 5), (2, 5)]


def test_copies_with_scattered_changes_are_found(spark):
    # made-up copies: every fifth word changed, or six words more
    notice = TEMPLATES["GPL-3.0 header"].split()
    changed = " ".join("other" if i % 5 == 4 and w not in ("and/or", "3") else w for i, w in enumerate(notice))
    longer = " ".join(w + " indeed" * (i % 7 == 3) for i, w in enumerate(notice[:42])) + " " + " ".join(notice[42:])
    docs = spark.createDataFrame([(1, changed), (2, longer)], "doc_id long, text string")
    assert {(r.doc_id, r.template) for r in scan_licences(docs).collect()} == {(1, "GPL-3.0 header"), (2, "GPL-3.0 header")}


def test_each_licence_and_version_is_told_apart(spark):
    names = [n for n in TEMPLATES if not n.endswith(" text")] + ["MIT text", "BSD-2-Clause text", "BSD-3-Clause text", "ISC text"]
    docs = spark.createDataFrame([(i, f"Hello. {TEMPLATES[n]} Bye.") for i, n in enumerate(names)], "doc_id long, text string")
    found = sorted((r.doc_id, r.template) for r in scan_licences(docs).collect())
    assert found == list(enumerate(names))
    assert {"MPL-2.0", "ISC", "CC0-1.0", "EPL-2.0", "Unlicense"} <= {n.split(" ")[0] for n in names}


def test_whole_licence_texts(spark):
    names = ["Apache-2.0 text", "GPL-2.0 text"]
    texts = [TEMPLATES[n].replace("work", "opus") for n in names] + ["Released under the Foo License"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted((r.doc_id, r.template) for r in scan_licences(docs).collect()) == list(enumerate(names))


@pytest.mark.parametrize(
    "operator, rows",
    [(apply_rules, 3), (scan_licences, 0), (lambda d: pack(d, ranks_file()), 3),
     (lambda d: encoded_documents(d, read_ranks(ranks_file())), 3)],
)
def test_empty_tables_and_null_ids(operator, rows, no_docs, null_ids):
    assert operator(no_docs).count() == 0
    assert operator(null_ids).count() == rows
