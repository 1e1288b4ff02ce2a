"""The latest-sales merge does not depend on batch cuts, reruns or resumption."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from helpers import data_dir
from tidepool.plans.properties import latest_sales
from tidepool.sources.tables import read_table
from tidepool.streaming.sales import merge_latest_batch, read_latest, sales_stream, start_latest_sales, upsert_latest_sales


def _rows(df):
    return sorted(tuple(r) for r in df.select("parcelid", "sale_id", "logerror", "transactiondate").collect())


def test_cuts_rerun_and_resume(spark):
    sales = read_table(spark, data_dir("sf0.001"), "predictions_2017")
    want = _rows(latest_sales(sales).withColumnRenamed("id", "sale_id"))
    yearly = [dt.datetime(y, 1, 1) for y in (2017, 2018, 2019)]
    monthly = [dt.datetime(2016 + m // 12, m % 12 + 1, 1) for m in range(1, 42)]
    a = upsert_latest_sales(sales, tempfile.mkdtemp(prefix="up-a-"), yearly)
    b = upsert_latest_sales(sales, tempfile.mkdtemp(prefix="up-b-"), monthly)
    assert _rows(a) == want and _rows(b) == want
    # a stop after two batches, then a rerun of the second batch and a resume
    path = tempfile.mkdtemp(prefix="up-c-")
    merge_latest_batch(sales.where(F.col("recorded_at") < F.lit(yearly[0])), path)
    part = sales.where((F.col("recorded_at") >= F.lit(yearly[0])) & (F.col("recorded_at") < F.lit(yearly[1])))
    merge_latest_batch(part, path)
    merge_latest_batch(part, path)
    c = upsert_latest_sales(sales, path, yearly)
    assert _rows(c) == want
    assert _rows(read_latest(spark, path)) == want


def test_table_that_grows_and_other_cuts(spark):
    sales = read_table(spark, data_dir("sf0.001"), "predictions_2017")
    want = _rows(latest_sales(sales).withColumnRenamed("id", "sale_id"))
    path = tempfile.mkdtemp(prefix="up-e-")
    upsert_latest_sales(sales.where("recorded_at < '2018-02-01'"), path, [dt.datetime(2017, 1, 1), dt.datetime(2030, 1, 1)])
    assert _rows(upsert_latest_sales(sales, path, [dt.datetime(2016, 3, 1)])) == want
    # an interrupted first load, then other cuts
    path = tempfile.mkdtemp(prefix="up-f-")
    cut = dt.datetime(2016, 3, 1)
    merge_latest_batch(sales.where(F.col("recorded_at") < F.lit(cut)), path, cut)
    assert _rows(upsert_latest_sales(sales, path, [dt.datetime(2017, 1, 1), dt.datetime(2018, 1, 1)])) == want


def test_stream_restarts_with_old_and_new_checkpoint(spark):
    sales = read_table(spark, data_dir("sf0.001"), "predictions_2017")
    want = _rows(latest_sales(sales).withColumnRenamed("id", "sale_id"))
    base = tempfile.mkdtemp(prefix="up-g-")
    for part, (condition, checkpoint) in enumerate(
        [("recorded_at < '2016-09-01'", "a"), ("recorded_at between '2016-09-01' and '2017-06-01'", "a"), ("recorded_at > '2017-06-01'", "b")]
    ):
        sales.where(condition).coalesce(1).write.mode("append").parquet(base + "/feed")
        start_latest_sales(sales_stream(spark, base + "/feed"), base + "/table", f"{base}/{checkpoint}").awaitTermination()
    assert _rows(read_latest(spark, base + "/table")) == want


def test_late_earlier_date_changes_nothing(spark):
    # made-up sales: a late row with an earlier date, a tie in the other date format, a null date
    rows = [(1, 7, 0.1, "2017-05-01", dt.datetime(2017, 5, 2)), (2, 7, 0.2, "2017-01-01", dt.datetime(2018, 1, 1)),
            (3, 7, 0.3, "2017/05/01", dt.datetime(2018, 2, 1)), (4, 8, 0.4, None, dt.datetime(2017, 1, 1))]
    sales = spark.createDataFrame(rows, "id long, parcelid long, logerror double, transactiondate string, recorded_at timestamp_ntz")
    out = upsert_latest_sales(sales, tempfile.mkdtemp(prefix="up-d-"), [dt.datetime(2018, 1, 1)])
    assert sorted(r.sale_id for r in out.collect()) == [1, 3]


def test_merge_reads_a_batch_once(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    # made-up sales: three days of 100 parcels, each sale stored twice, and one without a parcel
    sales = spark.range(600).selectExpr(
        "id % 300 as id", "if(id % 300 = 299, null, id % 100) as parcelid", "0.5D as logerror",
        "string(date_add(date'2017-01-01', int(id % 300 div 100))) as transactiondate",
        "timestamp_ntz'2017-02-01 00:00:00' as recorded_at",
    )
    path = tempfile.mkdtemp() + "/latest"
    merge_latest_batch(sales.mapInArrow(counted, sales.schema), path)
    assert read.value == 600
    assert sorted(r.sale_id for r in read_latest(spark, path).collect()) == list(range(199, 299))
