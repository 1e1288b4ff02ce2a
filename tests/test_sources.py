"""Stored tables and CSV folders."""

import tempfile

import pytest
from helpers import data_dir
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tidepool.plans.properties import acquire_latest_enriched_job
from tidepool.sources.csv import read_csv, write_csv
from tidepool.sources.stored import stored_table
from tidepool.sources.tables import LOOKUPS, read_table


def test_stored_table_reuse_and_refresh(spark):
    path = tempfile.mkdtemp(prefix="stored-") + "/t"
    calls = []

    def build(v):
        def f():
            calls.append(v)
            return spark.range(3).withColumn("v", F.lit(v))
        return f

    assert {r.v for r in stored_table(spark, path, build(1)).collect()} == {1}
    assert {r.v for r in stored_table(spark, path, build(2)).collect()} == {1}
    assert {r.v for r in stored_table(spark, path, build(3), refresh=True).collect()} == {3}
    assert calls == [1, 3]


def test_stored_table_follows_its_source_files(spark):
    folder = tempfile.mkdtemp(prefix="stored-")
    source = folder + "/source"
    spark.range(3).write.parquet(source)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(source)

    read = lambda: sorted(r.id for r in stored_table(spark, folder + "/t", build, sources=[source]).collect())
    assert read() == read() == [0, 1, 2] and len(builds) == 1
    spark.range(3, 5).write.mode("append").parquet(source)  # one more file
    assert read() == read() == [0, 1, 2, 3, 4] and len(builds) == 2
    spark.range(7, 8).write.mode("overwrite").parquet(source)  # other files
    assert read() == read() == [7] and len(builds) == 3


def test_latest_sales_follow_their_tables(spark):
    """A sale dated later than all others of its parcel, added to the table, shows in the next result."""
    base = tempfile.mkdtemp(prefix="tables-")
    for name in ("properties_2017", "predictions_2017", *LOOKUPS):
        read_table(spark, data_dir("sf0.001"), name).write.parquet(f"{base}/{name}.parquet")
    before = acquire_latest_enriched_job(spark, base)
    parcel = before.where("transactiondate < '2017-12-31'").agg(F.min("parcelid")).first()[0]
    sale = read_table(spark, base, "predictions_2017").limit(1).withColumns(
        {"id": F.lit(-5).cast("long"), "parcelid": F.lit(parcel), "transactiondate": F.lit("2017-12-31")})
    sale.write.mode("append").parquet(f"{base}/predictions_2017.parquet")
    after = acquire_latest_enriched_job(spark, base)
    assert {r.sale_id for r in after.where(F.col("parcelid") == parcel).collect()} == {-5}
    assert after.where(F.col("parcelid") != parcel).exceptAll(before).count() == 0


def test_csv_keeps_text_exactly(spark):
    # made-up text values that stress quoting, white space and Unicode
    rows = [(1, ' lead', 'a,b'), (2, 'trail ', 'say "hi"'), (3, 'two\nlines', ''), (4, None, 'ünï')]
    df = spark.createDataFrame(rows, "k long, a string, b string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_rewrite_replaces_the_rows(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    for rows in ([(1, "a"), (2, "b")], [(3, "c")]):
        df = spark.createDataFrame(rows, "k long, a string")
        write_csv(df, path)
        assert sorted(read_csv(spark, path, df.schema).collect()) == rows
        assert sorted(spark.read.csv(path, header=True, schema=df.schema).collect()) == rows


def test_csv_leaves_folders_of_others_alone(spark):
    path = tempfile.mkdtemp(prefix="csv-")
    with open(path + "/notes.csv", "w") as f:
        f.write("k\n1\n")
    with pytest.raises(AnalysisException):
        write_csv(spark.range(2), path)
    assert spark.read.csv(path, header=True).count() == 1
