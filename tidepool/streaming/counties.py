"""Sales and log error by county and month, kept current from a sales stream.

Repeated sale ids are dropped by the stream's state, without a watermark, so
a sale counts once however late it is.  Each batch is summed per parcel and
month before it meets the property records, so a parcel with very many sales
is a few rows of the join.  The property records are dealt out by parcel and
never broadcast, since every batch would send them all through the driver.  A batch adds its sums to the report of the batch
before it and stores the whole report, which has one row per county and month,
under its own number: a batch that runs again after a stop replaces only its
own result.  Report and checkpoint share a folder, because they belong together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.dates import month_year, parse_date
from tidepool.sources.stored import new_attempt, newest_complete_attempt, subfolders

SUMS = ["sales", "errors", "sum_error", "sum_abs_error"]


def _report_before(spark: SparkSession, folder: str, batch: int | None = None) -> DataFrame | None:
    """The sums stored by the last complete batch before ``batch``, or by the last of all."""
    numbered = [(int(m.group(1)), path) for path, m in subfolders(spark, f"{folder}/report", r"batch=(\d+)")]
    for number, path in sorted(numbered, reverse=True):
        if batch is None or number < batch:
            attempt = newest_complete_attempt(spark, path)
            if attempt is not None:
                return spark.read.parquet(attempt)
    return None


def county_sums(sales: DataFrame, properties: DataFrame) -> DataFrame:
    """Sums of the sales (parcelid, month, logerror) by parcel, with the county of each of its property records."""
    error = F.col("logerror")
    per_parcel = sales.groupBy("parcelid", "month").agg(
        F.count(F.lit(1)).alias("sales"), F.count(error).alias("errors"),
        F.coalesce(F.sum(error), F.lit(0.0)).alias("sum_error"), F.coalesce(F.sum(F.abs(error)), F.lit(0.0)).alias("sum_abs_error"),
    )
    counties = properties.where("fips is not null").select("parcelid", "fips")
    return per_parcel.join(counties.hint("merge"), "parcelid").select("fips", "month", *SUMS)


def _add_batch(sales: DataFrame, batch: int, properties: DataFrame, folder: str) -> None:
    sums = county_sums(sales, properties)
    before = _report_before(sales.sparkSession, folder, batch)
    if before is not None:
        sums = sums.unionByName(before)
    report = sums.groupBy("fips", "month").agg(*[F.sum(c).alias(c) for c in SUMS])
    report.write.parquet(new_attempt(f"{folder}/report/batch={batch}"))


def start_county_errors(stream: DataFrame, properties: DataFrame, folder: str, available_now: bool = True) -> StreamingQuery:
    """Keep the report in ``folder`` current from a stream of raw sales; a restart takes up where it stopped."""
    dated = stream.select("id", "parcelid", "logerror", month_year(parse_date(F.col("transactiondate"))).alias("month"))
    writer = (
        dated.where("month is not null").dropDuplicates(["id"]).writeStream
        .foreachBatch(lambda sales, batch: _add_batch(sales, batch, properties, folder))
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_county_errors(spark: SparkSession, folder: str) -> DataFrame | None:
    """Sales, mean log error and mean absolute log error by county and month; None before the first batch."""
    sums = _report_before(spark, folder)
    if sums is None:
        return None
    return sums.select(
        "fips", "month", "sales", F.try_divide("sum_error", "errors").alias("mean_logerror"),
        F.try_divide("sum_abs_error", "errors").alias("mean_abs_logerror"),
    )


COUNTY_ERRORS_SQL = """
WITH s AS (SELECT DISTINCT id, parcelid, logerror,
    coalesce(try_strptime(transactiondate, '%Y-%m-%d'), try_strptime(transactiondate, '%Y/%m/%d')) AS d FROM predictions_2017)
SELECT p.fips, strftime(s.d, '%m/%Y') AS month, count(*) AS sales, avg(s.logerror) AS mean_logerror,
    avg(abs(s.logerror)) AS mean_abs_logerror
FROM s JOIN properties_2017 p USING (parcelid) WHERE s.d IS NOT NULL AND p.fips IS NOT NULL GROUP BY 1, 2
"""
