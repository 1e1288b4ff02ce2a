"""Parallel JDBC reads split into ranges of a numeric column.

The bounds come from one ``MIN``/``MAX`` query pushed to the database; Spark
then issues ``num_partitions`` range queries.  The first and last ranges are
open-ended and the others are half-open, so no row is lost or read twice at
a bound, and rows with a null key are read by the first range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc_ranges(spark: SparkSession, url: str, table: str, column: str, num_partitions: int,
                     properties: dict[str, str] | None = None) -> DataFrame:
    props = dict(properties or {})
    dialect = spark.sparkContext._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url)
    quoted = dialect.quoteIdentifier(column)
    bounds = (
        spark.read.format("jdbc").option("url", url).options(**props)
        .option("query", f'SELECT MIN({quoted}) AS LO, MAX({quoted}) AS HI FROM {table}')
        .load().first()
    )
    lo, hi = bounds[0], bounds[1]
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if lo is None:
        return reader.load()
    return (
        reader.option("partitionColumn", column)
        .option("lowerBound", str(lo))
        .option("upperBound", str(int(hi) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
