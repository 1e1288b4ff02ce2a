"""Licence notices and licence texts in documents.

An inverted index of the templates' word runs points from a document's own runs
to candidate templates and places.  Places with enough common runs get a banded
alignment, which says how much of the template the document has, and where.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.licence_templates import ESSENTIAL, TEMPLATES
from tidepool.llm.words import runs_of, slices, words_of

RUN_WORDS = 3  # shorter templates are indexed by shorter runs
EXTRA_WORDS = 6  # words that a copy may have gained, or one for twenty of a long template
MIN_COVERAGE = 0.8
SLICE_BYTES = 1 << 20  # text searched at once; bounds the list of common runs

_OUT = "doc_id long, template string, matched_words long, coverage double, start long, end long"
_POINT = 1 << 40  # alignment cells hold score, matched words and first word in one number
_MATCH = 1 << 20


class Template(NamedTuple):
    """A template's word hashes and what a copy of it must have."""

    words: np.ndarray
    essential: np.ndarray
    least: int  # matched words
    drift: int  # how far missing and extra words can shift the rest
    run: int  # words of an indexed run
    once: bool  # whether only runs found once in the template are indexed
    common: int  # indexed runs that every copy has


class Place(NamedTuple):
    template: int
    matched: int
    first: int
    end: int


def _single(runs: np.ndarray) -> np.ndarray:
    """Where the runs stand that occur once."""
    _, at, counts = np.unique(runs, return_index=True, return_counts=True)
    return at[counts == 1]


def prepare(words: np.ndarray, essential: np.ndarray, min_coverage: float) -> Template:
    """Choose the longest runs of which every copy keeps at least one.

    A missing word breaks at most as many runs as a run has words, an extra
    word one less.
    """
    n = len(words)
    least = max(1, int(np.ceil(min_coverage * n - 1e-9)))
    missing, extra = n - least, max(EXTRA_WORDS, n // 20)
    whole = len(_single(runs_of(words, RUN_WORDS))) - RUN_WORDS * missing - (RUN_WORDS - 1) * extra
    if whole > 0:
        return Template(words, essential, least, missing + extra, RUN_WORDS, True, whole)
    run = min(2, n)
    return Template(words, essential, least, missing + extra, run, False, max(1, n - run + 1 - run * missing - extra))


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[int, int, int]:
    """The best local alignment of ``template`` along ``words[shift:]``: matched words, first word, end word.

    Matches score 1; words that differ, are missing or are extra score -1.  A
    template word i may only meet the words from ``shift + i - band`` to
    ``shift + i + band``.
    """
    width, low = 2 * band + 1, shift - band
    near = np.zeros(len(template) + width - 1, dtype=np.uint64)
    inside = np.zeros(len(near), dtype=bool)
    a, b = max(low, 0), min(low + len(near), len(words))
    if a >= b:
        return 0, 0, 0
    near[a - low : b - low] = words[a:b]
    inside[a - low : b - low] = True
    steps = np.arange(width, dtype=np.int64) * _POINT
    places = np.arange(len(near), dtype=np.int64)
    above = np.zeros(width + 1, dtype=np.int64)
    best, end = 0, 0
    for i, word in enumerate(template):
        here = slice(i, i + width)
        same = (near[here] == word) & inside[here]
        row = np.where(same, np.where(above[:-1] > 0, above[:-1], places[here]) + (_POINT + _MATCH), above[:-1] - _POINT)
        row = np.maximum(row, above[1:] - _POINT)
        row[row < _POINT] = 0
        row = np.maximum.accumulate(row + steps) - steps
        row[row < _POINT] = 0
        k = int(row.argmax())
        if row[k] // _POINT > best // _POINT:
            best, end = int(row[k]), i + k + 1
        above[:-1] = row
    return best % _POINT // _MATCH, best % _MATCH + low, end + low


def best_places(places: list[Place], templates: list[Template]) -> list[Place]:
    """Of places that share most of their words, the one whose template is covered best.

    A missing word weighs as much as four matched ones, so neither a similar
    licence nor a notice quoted inside a whole licence text is reported too.
    """
    kept: list[Place] = []
    for p in sorted(places, key=lambda p: (4 * len(templates[p.template].words) - 5 * p.matched, p.end - p.first, p)):
        if all(2 * (min(p.end, q.end) - max(p.first, q.first)) <= p.end - p.first for q in kept):
            kept.append(p)
    return sorted(kept, key=lambda p: (p.first, p.template))


class Scanner:
    """Finds templates in the words of many documents at once."""

    def __init__(self, templates: list[Template]):
        self.templates = templates
        self.indexes = []
        for size in sorted({t.run for t in templates if len(t.words)}):
            entries = []
            for k, t in enumerate(templates):
                if t.run == size and len(t.words):
                    runs = runs_of(t.words, size)
                    at = _single(runs) if t.once else np.arange(len(runs))
                    entries.append((runs[at], np.full(len(at), k), at))
            runs, owners, at = (np.concatenate(column) for column in zip(*entries))
            order = np.argsort(runs, kind="stable")
            seen = np.zeros(1 << 20, dtype=bool)
            seen[runs >> np.uint64(44)] = True
            self.indexes.append((size, seen, runs[order], owners[order], at[order]))
        self.common = np.array([t.common for t in templates], dtype=np.int64)
        self.drift = np.array([t.drift for t in templates], dtype=np.int64)
        self.longest = max((len(t.words) for t in templates), default=0)
        self.essential = np.unique(np.concatenate([np.zeros(0, np.uint64), *(t.essential for t in templates)]))
        self.needs = np.array([np.isin(self.essential, t.essential) for t in templates], dtype=np.float32)

    def _possible(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Whether each document has all essential words of each template."""
        has = np.zeros((len(bounds) - 1, len(self.essential)), dtype=np.float32)
        for e, word in enumerate(self.essential):
            has[np.searchsorted(bounds, np.flatnonzero(hashes == word), side="right") - 1, e] = 1
        return has @ self.needs.T >= self.needs.sum(axis=1)

    def candidates(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Document, template and shift wherever enough runs are common, by document and template."""
        possible = self._possible(hashes, bounds)
        margin = self.longest + int(self.drift.max(initial=0)) + 1
        span = int(np.diff(bounds).max(initial=0)) + 2 * margin
        keys = []
        for size, seen, index, owners, places in self.indexes:
            runs = runs_of(hashes, size)
            at = np.flatnonzero(seen[runs >> np.uint64(44)])
            low, high = np.searchsorted(index, runs[at], "left"), np.searchsorted(index, runs[at], "right")
            doc = np.searchsorted(bounds, at, side="right") - 1
            count = np.where(at + size <= bounds[doc + 1], high - low, 0)
            entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            doc, at, owner = np.repeat(doc, count), np.repeat(at, count), owners[entry]
            fit = possible[doc, owner]
            doc, at, owner, entry = doc[fit], at[fit], owner[fit], entry[fit]
            keys.append((doc * len(self.templates) + owner) * span + at - bounds[doc] - places[entry] + margin)
        key = np.sort(np.concatenate([np.zeros(0, np.int64), *keys]))
        owner = key // span % len(self.templates)
        enough = np.searchsorted(key, key + self.drift[owner], "right") - np.arange(len(key)) >= self.common[owner]
        for k in np.unique(key[enough]).tolist():
            pair, shift = divmod(k, span)
            yield *divmod(pair, len(self.templates)), shift - margin

    def scan(self, hashes: np.ndarray, bounds: np.ndarray) -> dict[int, list[Place]]:
        """The places of each document that has any."""
        found: dict[int, list[Place]] = {}
        last, done, left = None, 0, hashes
        for doc, k, shift in self.candidates(hashes, bounds):
            t = self.templates[k]
            if last != (doc, k):
                last, left = (doc, k), hashes[bounds[doc] : bounds[doc + 1]]
            elif shift <= done:
                continue
            # one alignment serves all candidates up to ``done``, with room on both sides
            done = shift + t.drift
            while True:
                near = left[max(shift - t.drift, 0) : max(done + 2 * t.drift + len(t.words), 0)]
                if np.isin(t.words, near).sum() < t.least or not np.isin(t.essential, near).all():
                    break
                matched, first, end = align(t.words, left, done, 2 * t.drift)
                if matched < t.least:
                    break
                if np.isin(t.essential, left[first:end]).all():
                    found.setdefault(doc, []).append(Place(k, matched, first, end))
                left = left.copy()
                left[first:end] = 0  # the next alignment finds another copy
        return {doc: best_places(places, self.templates) for doc, places in found.items()}


def scan_licences(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    *,
    min_coverage: float = MIN_COVERAGE,
    essential: Mapping[str, str] = ESSENTIAL,
) -> DataFrame:
    """Every place where a document has at least ``min_coverage`` of a template's words.

    Returns doc_id, template, matched_words, coverage (of the template), and
    start and end in characters of the text.  Where several templates match one
    span, the best-covered one is reported.  A place must have all words that
    ``essential`` lists for its template, such as the licence's name and version,
    and may have ``EXTRA_WORDS`` words more than the template.  Letter case,
    white space and ASCII punctuation do not count.  Null and empty texts have
    no matches; repeated rows are reported each; other columns are ignored.
    Templates travel with the tasks; an empty one matches nothing.
    """
    names = list(templates)

    def hashed(texts: list[str]) -> list[np.ndarray]:
        parts = words_of(pa.array(texts, pa.string()), fold_case=True, letters_only=True)
        return [parts.hashes[a:b] for a, b in zip(parts.bounds[:-1], parts.bounds[1:])]

    needed = hashed([essential.get(n, "") if templates[n] == TEMPLATES.get(n) else "" for n in names])
    wanted = [prepare(w, e, min_coverage) for w, e in zip(hashed([templates[n] for n in names]), needed)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(wanted)
        for batch in batches:
            rows = []
            for begin, texts in slices(batch.column(1), SLICE_BYTES):
                words = words_of(texts, fold_case=True, letters_only=True)
                for i, places in scanner.scan(words.hashes, words.bounds).items():
                    a = words.bounds[i]
                    text = (texts[i].as_py() or "").encode()
                    origin = words.starts[a] - _first_word(text)
                    for t, matched, first, end in places:
                        start, stop = words.starts[a + first] - origin, words.ends[a + end - 1] - origin
                        chars = len(text[:start].decode())
                        rows.append((batch.column(0)[begin + i].as_py(), names[t], matched,
                                     matched / len(wanted[t].words), chars, chars + len(text[start:stop].decode())))
            columns = list(zip(*rows)) or [()] * 6
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "template", "matched_words", "coverage", "start", "end"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _OUT)


def _first_word(text: bytes) -> int:
    """The place of the first word's first byte."""
    return int(words_of(pa.array([text], pa.binary()).cast(pa.string()), letters_only=True).starts[0])
