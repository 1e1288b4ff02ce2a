"""A content-addressed web archive.

Each page becomes a WARC record.  Its payload bytes are stored once, under
their SHA-256; its exact header bytes are stored separately.  Records whose
payload equals that of another are ``revisit`` records and refer to it.
Joining the two tables gives every original record back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32, as WARC digests are written."""
    digits = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digits, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(name + ": "), value, F.lit(CRLF))


def write_archive(
    pages: DataFrame, folder: str, *, captured_at: str = "1970-01-01T00:00:00Z", min_revisit_bytes: int = 0
) -> None:
    """Write page_id, url and html as an archive below ``folder``, which must be new.

    ``payloads`` holds each distinct payload once (null html is an empty one);
    ``headers`` holds a row per page.  Of pages with equal payloads of at least
    ``min_revisit_bytes`` bytes, the one with the largest page_id is the
    response and the others revisit it; smaller payloads are always responses.
    Rows that repeat the largest page_id are responses too, and null ids count
    as smallest.  A digest shared by payloads that differ stops the job.
    """
    spark = pages.sparkSession
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keyed = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload")).withColumn(
        "sha256", F.sha2("payload", 256)
    )
    rows = keyed.select(
        "page_id",
        "url",
        "sha256",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.xxhash64("payload").alias("check"),
        base32_sha1(F.col("payload")).alias("sha1"),
    )
    rows.write.parquet(folder + "/rows")
    rows = spark.read.parquet(folder + "/rows")

    # second hash and length confirm that one digest means one payload
    alike = (F.min("check") == F.max("check")) & (F.min("payload_bytes") == F.max("payload_bytes"))
    groups = rows.groupBy("sha256").agg(
        F.when(alike, F.max("page_id")).otherwise(F.raise_error(F.lit("payloads differ under one digest")))
        .cast("long").alias("first_id")
    )
    groups.write.parquet(folder + "/groups")
    groups = spark.read.parquet(folder + "/groups")

    revisit = (F.col("payload_bytes") >= min_revisit_bytes) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    urn = lambda page: F.concat(F.lit(f"<{RECORD_URN}"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=UTF-8{CRLF}"),
        _line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(CRLF),
    )
    block_bytes = F.length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    header = F.concat(
        F.lit("WARC/1.1" + CRLF),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", urn(F.col("page_id"))),
        _line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20")),
        _line("WARC-Date", F.lit(captured_at)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("sha1"))),
        F.when(revisit, F.concat(_line("WARC-Refers-To", urn(F.col("first_id"))),
                                 _line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{CRLF}"),
        _line("Content-Length", block_bytes.cast("string")),
        F.lit(CRLF),
        http,
    )
    rows.join(groups, "sha256").select("sha256", F.encode(header, "UTF-8").alias("header")).write.parquet(
        folder + "/headers"
    )
    # one of the rows that hold a payload under its first id; both steps share one exchange
    owner = lambda page: F.coalesce(page, F.lit(-(2**63))).alias("owner")
    keyed.select("sha256", owner(F.col("page_id")), "payload").join(
        groups.select("sha256", owner(F.col("first_id"))), ["sha256", "owner"]
    ).dropDuplicates(["sha256", "owner"]).select("sha256", "payload").write.parquet(folder + "/payloads")


def _field(name: str) -> Column:
    return F.regexp_extract(F.col("header_text"), rf"\r\n{name}: ([^\r]*)\r\n", 1)


def read_headers(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of every record: page_id, record_type, refers_to, target_uri, digest, sha256, header."""
    headers = spark.read.parquet(folder + "/headers").withColumn("header_text", F.decode("header", "UTF-8"))
    page = lambda field: F.nullif(
        F.regexp_extract(_field(field), rf"^<{RECORD_URN}(-?\d*)>$", 1), F.lit("")
    ).cast("long")
    return headers.select(
        page("WARC-Record-ID").alias("page_id"),
        _field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        _field("WARC-Target-URI").alias("target_uri"),
        F.regexp_replace(_field("WARC-Payload-Digest"), "^sha1:", "").alias("digest"),
        "sha256",
        "header",
    )


def read_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Stored payloads with sha256; one whose bytes no longer match its digest stops the job."""
    payloads = spark.read.parquet(folder + "/payloads")
    sound = F.sha2("payload", 256) == F.col("sha256")
    return payloads.select(
        "sha256", F.when(sound, F.col("payload")).otherwise(F.raise_error(F.lit("damaged payload"))).cast("binary")
        .alias("payload")
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its whole payload and its original bytes (``record``)."""
    end = F.encode(F.lit(CRLF * 2), "UTF-8")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    joined = read_headers(spark, folder).join(read_payloads(spark, folder), "sha256")
    return joined.withColumn("record", F.concat("header", body, end))


def archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per page: page_id, payload_bytes, payload_digest, record_type, refers_to, record_bytes.

    Sizes and digests are taken from the rebuilt records, not from their headers.
    """
    return read_records(spark, folder).select(
        "page_id",
        F.length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
        F.length("record").cast("long").alias("record_bytes"),
    )
