import os

import corpus_pipeline


def test_stages_keep_the_columns_and_shrink_the_corpus(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(base + "/documents.parquet")
    columns, rows = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base)
        assert docs.dtypes == columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert 0 < len(kept) < rows
    assert {r.doc_id for r in corpus_pipeline.run(spark, base).collect()} == kept


def test_stages_take_odd_and_empty_tables(spark, odd_docs, no_docs, null_ids):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for docs in (odd_docs, no_docs, null_ids):
        for name, stage in corpus_pipeline.STAGES:
            assert stage(spark, docs, base).count() <= 3 * docs.count(), name
