"""Headered CSV folders that read back exactly.

Fields holding commas, quotes or line breaks are quoted with doubled quotes
(RFC 4180), nulls are empty fields and empty text is a quoted empty field,
so a write followed by a read with the declared schema returns the same
rows.  ``multiLine`` keeps quoted line breaks inside one record; each file is
then read by one task, so writers keep many files for parallel reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
            "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "encoding": "UTF-8",
            # Spark trims text on write by default; keep leading and trailing spaces as they are
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


_written: set[str] = set()  # folders that this process made


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headered CSV files to the folder ``path``.

    Writing again to the folder replaces its content, so any CSV reader finds
    the last rows and no earlier ones.  Only folders that this process made are
    replaced; one that was there before is never touched and raises an error.
    """
    path = path.rstrip("/")
    writer = df.write.options(**_OPTIONS).option("quoteAll", "false")
    writer.mode("overwrite" if path in _written else "errorifexists").csv(path)
    _written.add(path)


# Marker a quoted empty field is read as, so it can be told apart from a null (an unquoted empty field).
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder with a declared schema (no type inference).

    An unquoted empty field is null; a quoted empty field is empty text.
    """
    raw = (
        spark.read.schema(schema)
        .options(**_OPTIONS)
        .option("emptyValue", _EMPTY_MARK)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .csv(path)
    )
    return raw.select(*[
        F.when(F.col(f"`{f.name}`") == _EMPTY_MARK, F.lit("")).otherwise(F.col(f"`{f.name}`")).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")
        for f in schema.fields
    ])
