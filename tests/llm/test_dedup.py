"""Duplicate operators against brute force over small made-up tables."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import line_dedup
from tidepool.llm.components import component_roots
from tidepool.llm.exact_dedup import exact_duplicates, sorted_runs
from tidepool.llm.jaccard_join import joining_links, near_duplicates, prefix
from tidepool.llm.line_dedup import CuckooFilter, LineIndex, drop_common_lines
from tidepool.llm.substring_dedup import drop_repeated_passages, sliding_min

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def pairs_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_exact_duplicates(odd_docs):
    rows = pairs_of(odd_docs)
    size, keep = Counter(t for _, t in rows), {}
    for i, t in rows:
        keep[t] = max(i, keep.get(t, i))
    found = exact_duplicates(odd_docs).collect()
    expected = [(i, keep[t], size[t], hashlib.sha256(t.encode()).hexdigest()) for i, t in rows]
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found) == sorted(expected)
    assert Counter(r.text_sha256 for r in found if r.kept) == Counter(set(r.text_sha256 for r in found))


def test_copies_are_neighbours_unless_very_many(spark):
    heads = "the same first characters in every single text "
    rows = [(i, f"{heads}{i % 300}") for i in range(900)] + [(1000 + i, "everywhere") for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    runs = sorted_runs(docs, F.col("text"), F.desc("doc_id")).where("place = 1").toPandas().groupby("text_sha256")
    found = {digest: (len(own), own.run_size.sum(), own.common.any()) for digest, own in runs}
    everywhere = found.pop(hashlib.sha256(b"everywhere").hexdigest())
    assert set(found.values()) == {(1, 3, False)} and len(found) == 300
    assert everywhere[0] > 30 and everywhere[1:] == (2000, True)
    whole = exact_duplicates(docs).where("text_sha256 = sha2('everywhere', 256)").select("keep_id", "group_size").distinct()
    assert [tuple(r) for r in whole.collect()] == [(2999, 2000)]


def test_exact_duplicates_smallest_id_and_normalised(spark):
    docs = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, "c")], "doc_id long, text string")
    found = exact_duplicates(docs, keep_largest=False, normalise=F.lower).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in found) == [(1, 1, True), (2, 1, False), (3, 3, True)]


def lines_kept(rows):
    holders = defaultdict(set)
    key = lambda line: line.strip(" \t\n\r\v\f").translate(FOLD)
    for i, t in rows:
        for line in t.split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    stays = lambda i, line: len(holders.get(key(line), ())) < 5 or max(holders[key(line)]) == i
    return [(i, t.split("\n"), [line for line in t.split("\n") if stays(i, line)]) for i, t in rows]


def without_common_lines(rows):
    return sorted((i, "\n".join(kept)) for i, _, kept in lines_kept(rows))


def test_common_lines(odd_docs):
    rows = pairs_of(odd_docs)
    found = drop_common_lines(odd_docs)
    assert set(found.columns) == {*odd_docs.columns, "n_lines", "n_dropped"}
    expected = sorted((i, "\n".join(kept), len(lines), len(lines) - len(kept)) for i, lines, kept in lines_kept(rows))
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in found.collect()) == expected


def test_deleting_documents_brings_lines_back(odd_docs):
    one = odd_docs.dropDuplicates(["doc_id"])
    some, rest = one.where("doc_id < 108"), one.where("doc_id >= 108")
    index = LineIndex.empty(one.sparkSession).insert(some).insert(rest)
    assert sorted((r.doc_id, r.text) for r in index.clean(rest).collect()) != sorted(pairs_of(rest))
    left = index.delete(some)
    assert sorted((r.doc_id, r.text) for r in left.clean(rest).collect()) == without_common_lines(pairs_of(rest))


def test_shards_grow_with_the_common_lines(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", 4)
    monkeypatch.setattr(line_dedup, "PART_REFERENCES", 10)
    line = lambda k: f"line number {k} which is long enough to be counted"
    rows = [(i, "\n".join([line("everywhere"), *(line(k) for k in range(30) if (i + k) % 3), line(-i)])) for i in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    few = LineIndex.empty(spark).insert(docs.where("doc_id < 5"))
    every = few.insert(docs.where("doc_id >= 5"))
    assert (few.shards, every.shards) == (1, 8)
    assert sorted((r.doc_id, r.text) for r in every.clean(docs).collect()) == without_common_lines(rows)
    fewer = every.delete(docs.where("doc_id >= 20"))
    rows = rows[:20]
    assert sorted((r.doc_id, r.text) for r in fewer.clean(docs.where("doc_id < 20")).collect()) == without_common_lines(rows)


def test_cuckoo_filter_holds_what_was_not_deleted():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000).astype(np.uint64)
    held = CuckooFilter(buckets=64)
    for key in keys:
        held.insert(int(key))
    held = CuckooFilter.from_bytes(held.to_bytes())
    assert held.contains(keys).all()
    for key in keys[:2500]:
        held.delete(int(key))
    assert held.contains(keys[2500:]).mean() > 0.99
    assert held.contains(keys[:2500]).mean() < 0.2


def test_deleting_never_hides_another_key():
    # eight keys fill the first table; the last one has the first one's fingerprint and opens the second
    first, last = 1 << 48, (1 << 48) + 2
    held = CuckooFilter(buckets=2)
    for key in (first, *((2 * i + 3) << 48 for i in range(7)), last):
        held.insert(key)
    held.delete(last)
    assert len(held.tables) == 2 and held.contains(np.array([first], dtype=np.uint64)).all()


def near_components(rows):
    sets = []
    for _, t in rows:
        w = WORD.findall(t.translate(FOLD))
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(rows)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and sets[b] and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]) and part[a] != part[b]:
                part = [part[b] if p == part[a] else p for p in part]
    least = {p: min(i for (i, _), q in zip(rows, part) if q == p) for p in set(part)}
    return sorted((i, len(s), least[p]) for (i, _), s, p in zip(rows, sets, part))


@pytest.mark.parametrize("block", [None, 400])
def test_near_duplicates(odd_docs, monkeypatch, block):
    if block:  # so that groups are compared in several blocks
        monkeypatch.setattr("tidepool.llm.jaccard_join.BLOCK_SHINGLES", block)
    found = near_duplicates(odd_docs).collect()
    expected = near_components(pairs_of(odd_docs))
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == expected
    assert len({c for _, _, c in expected}) < len(expected) - 15


def test_links_join_all_similar_sets():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 2**60, 120)
    sets = []
    for _ in range(80):
        own = np.where(rng.random(120) < rng.random() * 0.25, rng.integers(0, 2**60, 120), base)
        sets.append(np.unique(own).astype(np.uint64))
    frequent = np.sort(base[:10]).astype(np.uint64)
    heads = [prefix(s, frequent, np.arange(10, 20), 80) for s in sets]
    links = joining_links(sets, [h for h, _ in heads], np.array([k for _, k in heads]), np.zeros(80, dtype=int), 80)
    part, true = list(range(80)), list(range(80))
    for a, b in links:
        part = [part[b] if p == part[a] else p for p in part]
    for a in range(80):
        for b in range(a):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
                true = [true[b] if p == true[a] else p for p in true]
    same = lambda labels: {frozenset(i for i in range(80) if labels[i] == p) for p in labels}
    assert same(part) == same(true) and len(links) == 80 - len(set(true))


def test_components_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    links = links.union(spark.createDataFrame([(100, 101), (7, 7)], "a long, b long"))
    roots = {r.node: r.root for r in component_roots(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_repeated_passages(odd_docs):
    rows = pairs_of(odd_docs)
    first = {}
    for i, t in rows:
        w = WORD.findall(t)
        for k in range(len(w) - 49):
            first[tuple(w[k : k + 50])] = min(i, first.get(tuple(w[k : k + 50]), i))
    expected = []
    for i, t in rows:
        w = WORD.findall(t)
        keep = [True] * len(w)
        for k in range(len(w) - 49):
            if first[tuple(w[k : k + 50])] < i:
                keep[k : k + 50] = [False] * 50
        expected.append((i, " ".join(x for x, k in zip(w, keep) if k), len(w), keep.count(False)))
    found = drop_repeated_passages(odd_docs)
    assert set(found.columns) == {*odd_docs.columns, "n_removed"}
    assert sorted((r.doc_id, r.text, r.n_words, r.n_removed) for r in found.collect()) == sorted(expected)


def test_windows_of_many_documents_spread_over_parts(odd_docs, monkeypatch):
    usual = sorted(map(str, drop_repeated_passages(odd_docs).collect()))
    monkeypatch.setattr("tidepool.llm.substring_dedup.WHOLE_BUCKET", 0.5)
    assert sorted(map(str, drop_repeated_passages(odd_docs).collect())) == usual


def test_sliding_min():
    x = np.random.default_rng(0).integers(0, 99, 57)
    for width in (1, 2, 7, 57, 58):
        assert sliding_min(x, width).tolist() == [x[i : i + width].min() for i in range(57 - width + 1)]


@pytest.mark.parametrize("operator", [exact_duplicates, drop_common_lines, near_duplicates, drop_repeated_passages])
def test_empty_tables_and_null_ids(operator, no_docs, null_ids):
    assert operator(no_docs).count() == 0
    assert operator(null_ids).count() == 3
