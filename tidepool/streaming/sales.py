"""Incremental sales jobs: validated ingest and each parcel's latest sales.

Both are exactly-once under restarts and neither deletes anything:

* Ingest is two Structured Streaming queries over the same source: valid
  rows pass ``dropDuplicates("id")`` (the state store remembers every id
  written, so each batch costs lookups for its own rows only, never a scan
  of the history) into a Parquet file sink; invalid rows go with a reason
  to a second file sink.  File sinks commit through their metadata log, so
  a restart from the checkpoints neither loses nor repeats rows.  Use the
  RocksDB state store provider on a cluster, since the id set grows with
  the data.
* The latest-sales table is a series of versions.  A batch stores only its
  own latest sales, so its cost does not depend on the table's size; every
  ``WHOLE_EVERY``-th version stores the whole table, and readers merge that
  one with the versions after it.  Merging rows twice changes nothing, so a
  replayed batch does no harm; an attempt without its ``_SUCCESS`` marker is
  ignored.  A version's name says up to which ``recorded_at`` the sales are
  merged, so later calls take up from there.

The merge keeps, per parcel, every sale on the greatest non-null date seen so
far (ties kept, copies once), so the result does not depend on how the feed
is cut into batches or on arrival order.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.functions.dates import parse_date
from tidepool.sources.stored import new_attempt, newest_complete_attempt, subfolders
from tidepool.sources.tables import SCHEMAS

TIME_FORMAT = "%Y%m%dT%H%M%S%f"
WHOLE_EVERY = 16
LATEST_COLUMNS = ["parcelid", "sale_id", "logerror", "transactiondate", "recorded_at"]


def sales_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Sales files in ``folder`` as a stream with the declared schema, oldest files first."""
    return (
        spark.readStream.schema(SCHEMAS["predictions_2017"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


# ---------------------------------------------------------------- ingest with quarantine

def validate_sales(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with a typed date, invalid raw rows with a reason)."""
    typed = batch.withColumn("__date", parse_date(F.col("transactiondate")))
    good = typed.where(F.col("__date").isNotNull()).select(
        "id", "parcelid", "logerror", F.col("__date").alias("transactiondate"), "recorded_at"
    )
    bad = typed.where(F.col("__date").isNull()).select(
        "id", "parcelid", "logerror", "transactiondate", "recorded_at",
        F.when(F.col("transactiondate").isNull(), F.lit("missing transactiondate"))
        .otherwise(F.lit("transactiondate is not a YYYY-MM-DD or YYYY/MM/DD date")).alias("reason"),
    )
    return good, bad


INGESTED_SCHEMA = "id long, parcelid long, logerror double, transactiondate date, recorded_at timestamp_ntz"


def start_sales_ingest(stream: DataFrame, sales_path: str, quarantine_path: str, checkpoint: str,
                       available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Start validated, de-duplicated ingest of a sales stream; returns (sales query, quarantine query)."""
    good, bad = validate_sales(stream)

    def sink(df: DataFrame, path: str, ckpt: str) -> StreamingQuery:
        w = df.writeStream.format("parquet").outputMode("append").option("path", path).option("checkpointLocation", ckpt)
        w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
        return w.start()

    return (
        sink(good.dropDuplicates(["id"]), sales_path, f"{checkpoint}/sales"),
        sink(bad, quarantine_path, f"{checkpoint}/quarantine"),
    )


def read_ingested(spark: SparkSession, sales_path: str) -> DataFrame:
    """Committed rows of the sales sink (the sink's metadata log hides uncommitted files)."""
    return spark.read.schema(INGESTED_SCHEMA).parquet(sales_path)


# ---------------------------------------------------------------- latest sales per parcel

def keep_latest(rows: DataFrame) -> DataFrame:
    """Of sales with ``LATEST_COLUMNS``, those on their parcel's latest date (ties kept, copies once)."""
    return _on_latest_date(rows).dropDuplicates(["sale_id"])


def _on_latest_date(rows: DataFrame) -> DataFrame:
    """The sales on their parcel's latest date; rows are read and shuffled once."""
    latest = F.max("transactiondate").over(Window.partitionBy("parcelid"))
    return (
        rows.where("parcelid is not null")
        .withColumn("latest_date", latest)
        .where("transactiondate = latest_date")
        .select(*LATEST_COLUMNS)
    )


@dataclass(frozen=True)
class Version:
    number: int
    whole: bool
    until: dt.datetime | None
    path: str


def _versions(spark: SparkSession, table_path: str) -> list[Version]:
    """The complete versions that make up the table, oldest first: the last whole one and those after it."""
    found = []
    for folder, m in subfolders(spark, table_path, r"v=(\d+)(-whole)?(?:-until=(\w+))?"):
        attempt = newest_complete_attempt(spark, folder)
        if attempt is not None:
            until = dt.datetime.strptime(m.group(3), TIME_FORMAT) if m.group(3) else None
            found.append(Version(int(m.group(1)), m.group(2) is not None, until, attempt))
    found.sort(key=lambda v: v.number)
    start = max((i for i, v in enumerate(found) if v.whole), default=0)
    return found[start:]


def _merged_until(versions: list[Version]) -> dt.datetime | None:
    return versions[-1].until if versions else None


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    """Each parcel's latest sales in the stored table, or None if nothing is stored."""
    versions = _versions(spark, table_path)
    if not versions:
        return None
    return keep_latest(spark.read.parquet(*[v.path for v in versions]).select(*LATEST_COLUMNS))


def merge_latest_batch(batch: DataFrame, table_path: str, until: dt.datetime | None = None) -> None:
    """Store the raw sales in ``batch`` as the table's next version.

    ``until`` says that all sales recorded before then are merged now; without
    it the statement of the newest version stays.
    """
    spark = batch.sparkSession
    versions = _versions(spark, table_path)
    number = versions[-1].number + 1 if versions else 0
    rows = batch.select(
        "parcelid", F.col("id").alias("sale_id"), "logerror",
        parse_date(F.col("transactiondate")).alias("transactiondate"), "recorded_at",
    ).where(F.col("transactiondate").isNotNull())
    whole = len(versions) >= WHOLE_EVERY
    if whole:
        rows = rows.unionByName(read_latest(spark, table_path))
    until = until or _merged_until(versions)
    name = f"v={number}" + ("-whole" if whole else "") + (f"-until={until.strftime(TIME_FORMAT)}" if until else "")
    # a parcel's sales are in one task by now, so leaving out copies moves no rows; readers look at all versions
    stored = _on_latest_date(rows).dropDuplicates(["parcelid", "sale_id"])
    stored.write.parquet(new_attempt(f"{table_path}/{name}"))


def upsert_latest_sales(sales: DataFrame, table_path: str, cuts: Sequence) -> DataFrame:
    """Merge ``sales`` into the stored table in batches cut at ``recorded_at``.

    Batch ``i`` holds rows with ``cuts[i-1] <= recorded_at < cuts[i]`` (open
    ends).  Sales recorded before the time that the stored table has reached
    are not merged again, so a call after a stop, with other cuts or with a
    table that has grown takes up where the last one ended.
    """
    spark = sales.sparkSession
    last = sales.agg(F.max("recorded_at")).first()[0]
    bounds = [None, *sorted(cuts), None]
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        reached = _merged_until(_versions(spark, table_path))
        if reached is not None and hi is not None and hi <= reached:
            continue
        lo = max((t for t in (lo, reached) if t is not None), default=None)
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("recorded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("recorded_at") < F.lit(hi))
        # a cut beyond the last sale says nothing about sales still to come before it
        until = min((t for t in (hi, last) if t is not None), default=None)
        merge_latest_batch(sales.where(cond), table_path, until)
    return read_latest(spark, table_path)


def start_latest_sales(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the latest-sales table current from a sales stream."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: merge_latest_batch(batch, table_path)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def yearly_cuts(sales: DataFrame) -> list:
    """January 1 of every year after the first ``recorded_at`` up to the last."""
    row = sales.agg(F.min("recorded_at").alias("lo"), F.max("recorded_at").alias("hi")).first()
    if row["lo"] is None:
        return []
    return [dt.datetime(y, 1, 1) for y in range(row["lo"].year + 1, row["hi"].year + 1)]


def upsert_latest_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the sales table into a stored latest-sales table, one batch per recorded year."""
    from tidepool.sources.stored import default_store_path
    from tidepool.sources.tables import read_table

    sales = read_table(spark, base_dir, "predictions_2017")
    path = default_store_path(spark, "upsert_latest_sales", base_dir)
    return upsert_latest_sales(sales, path, yearly_cuts(sales))
