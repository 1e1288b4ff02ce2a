"""Mixing sources and sampling towards a target, against plain Python over made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np

from tidepool.llm import target_sampling
from tidepool.llm.source_mixing import mixed_documents, plan_mix, shard_blocks, target_words
from tidepool.llm.target_sampling import draw_documents, rank_documents

RUN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def run_buckets(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = RUN_WORD.findall(folded)
    runs = [" ".join(found[i : i + n]) for n in (1, 2, 3) for i in range(len(found) - n + 1)]
    return len(found), [zlib.crc32(run.encode()) % 10_000 for run in runs]


def ranked_by_hand(docs, target):
    docs = [(i, *run_buckets(text)) for i, text in docs]
    own = Counter(b for _, _, runs in docs for b in runs)
    wanted = Counter(b for text in target for b in run_buckets(text)[1])
    s, t = own.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t)))
    out, order = {}, []
    for i, n, runs in docs:
        share = (int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        weight = sum(map(gain, runs))
        score = weight + math.floor(-1000 * math.log(-math.log(share)))
        out[i] = [len(runs), weight, score, None]
        if n >= 20:
            order.append((-score, i))
    for rank, (_, i) in enumerate(sorted(order)[: 5 * len(order) // 100], 1):
        out[i][3] = rank
    return out


def test_documents_are_ranked_as_by_hand(spark):
    rng = np.random.default_rng(5)
    vocabulary = ["Ab", "cd-ef", "Émile", "İx", "x9", "q" * 300, "K", "zz", "a_b", "7"]
    texts = [None, "", "--", "one"] + [" ".join(rng.choice(vocabulary, rng.integers(1, 90))) for _ in range(150)]
    docs = [(i, t, "x", 0) for i, t in enumerate(texts)]  # with columns that clash with the result's
    table = spark.createDataFrame(docs, "doc_id long, text string, weight string, rank int")
    target = ["zz Ab x9 zz Ab", None, "Émile zz"]
    wanted = ranked_by_hand([d[:2] for d in docs], target)
    ranked = rank_documents(table, spark.createDataFrame([(t,) for t in target], "text string"))
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in ranked.collect()} == wanted
    drawn = {i for i, row in wanted.items() if row[3]}
    assert len(drawn) >= 5 and {r.doc_id for r in draw_documents(table, ranked).collect()} == drawn


def test_runs_cross_the_parts_of_a_long_text_but_not_texts(monkeypatch):
    import pyarrow as pa

    texts = pa.array(["a b c d e f g", None, "h", "i j", "k l m n o p q r s t"])
    together = lambda: sorted((o, c, size) for owner, crc, size in target_sampling._runs(texts) for o, c in zip(owner.tolist(), crc.tolist()))
    whole = together()
    assert len(whole) == (7 + 6 + 5) + 1 + (2 + 1) + (10 + 9 + 8)
    for n in (1, 2, 3, 5):
        monkeypatch.setattr(target_sampling, "WORDS_AT_ONCE", n)
        assert together() == whole


def test_ranking_takes_odd_and_empty_tables(odd_docs, no_docs, null_ids):
    assert rank_documents(no_docs, odd_docs).count() == 0
    assert {r["rank"] for r in rank_documents(null_ids, no_docs).collect()} == {None}
    assert rank_documents(odd_docs, no_docs).count() == odd_docs.count()


def test_targets_share_out_what_full_sources_leave():
    assert target_words([100, 100, 100], [5, 2, 1], 1.5, 2) == [200, 500 / 3, 250 / 3]
    assert target_words([1, 1000], [5, 2], 1.5, 2) == [2, 1499.5]
    assert target_words([], [], 1.5, 2) == [] and target_words([0], [5], 1.5, 2) == [0]


def test_shards_get_every_block_once():
    blocks = np.array([40, 0, 7, 13])
    for shards in (1, 2, 7, 60):
        found = [shard_blocks(blocks, i, shards, 3) for i in range(shards)]
        place = np.zeros(4, dtype=int)
        for first, n in found:
            assert (first[n > 0] == place[n > 0]).all() and abs(n.sum() - 60 / shards) < 1
            place += n
        assert (place == blocks).all()


def test_mix_comes_near_its_targets(spark):
    rng = np.random.default_rng(2)
    rows = []
    for i in range(900):
        source = [None, "a", "b", "hot", "hot", "hot"][i % 6]
        n = 6000 if i in (3, 4) else int(rng.integers(0, 60))  # two documents are far longer than the rest
        rows.append((i, source, "\t".join(f"w{i}" for _ in range(n)) or None, 1))
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, shard int")
    plan = plan_mix(docs, block_words=500, shard_words=8000)
    taken, size, target = Counter(), {}, defaultdict(float)
    by_row = defaultdict(list)
    for r in plan.collect():
        by_row[r["row"]].append(r)
    assert len(by_row) == len(rows)
    source_of = {r[0]: r[1] for r in rows}
    for copies in by_row.values():
        first = copies[0]
        assert len(copies) <= 2 and all((c.shard is None) == (c.draw is None) for c in copies)
        source = source_of[first.doc_id]
        taken[source] += first["size"] * sum(c.shard is not None for c in copies)
        size[source], target[source] = first.source_size, first.target
    assert sum(target.values()) == 1.5 * sum(size.values())
    for source, n in size.items():
        assert abs(taken[source] - target[source]) <= 0.01 * n, source
    again = plan_mix(docs.repartition(3), block_words=500, shard_words=8000)
    assert sorted(plan.drop("row").collect(), key=repr) == sorted(again.drop("row").collect(), key=repr)

    mixed = mixed_documents(docs, plan)
    assert mixed.columns == [*docs.columns, "mix_shard"]
    got = Counter((r.doc_id, r.mix_shard) for r in mixed.collect())
    assert got == Counter((r.doc_id, r.shard) for r in plan.collect() if r.shard is not None)


def test_mix_takes_odd_and_empty_tables(odd_docs, no_docs, null_ids):
    from pyspark.sql import functions as F

    for docs in (odd_docs, no_docs, null_ids):
        docs = docs.withColumn("source", F.lit("one"))
        plan = plan_mix(docs)
        assert plan.select("row").distinct().count() == docs.count()
        assert mixed_documents(docs, plan).count() == plan.where("shard is not null").count()
