"""Jobs on the log error of home sales: join losses, correlations and a linear prediction."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.distributions import histogram
from tidepool.operators.iterative import IterativeImputer
from tidepool.operators.outliers import cap_outliers, fit_fences
from tidepool.operators.regression import correlations, errors_by_split, fit_linear
from tidepool.operators.split import assign_splits, sizes_test_first
from tidepool.operators.stats import one_sample_t_tests
from tidepool.plans.properties import REFERENCE_YEAR, SPLIT_SEED, acquire_latest_enriched_job, clean_dataset, read_lookups
from tidepool.session import cut_lineage
from tidepool.sources.tables import LOOKUPS, PROPERTY_COLUMNS, read_table

log = logging.getLogger(__name__)

MEASURES = [name for name, kind in PROPERTY_COLUMNS if kind.typeName() == "double"]
PRICE_FEATURES = [
    "bathroom_count", "bedroom_count", "living_sq_feet", "land_assessed_value", "latitude", "longitude",
    "property_sq_feet", "home_assessed_value", "taxamount", "home_value", "home_age",
]


# ---------------------------------------------------------------- join audit

def join_audit(properties: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Per join of the property tables, the rows that an inner join would lose or double.

    Rows are counted per key value before anything is joined, so a parcel with
    very many sales is one row of the join.
    """
    keys = {name: key for name, (key, _) in LOOKUPS.items()}
    joins = [("predictions_2017", "parcelid", "properties_2017"), *[("properties_2017", key, name) for name, key in keys.items()]]

    def values(df: DataFrame, names: list[str]) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in names])
        return df.select(F.inline(pairs))

    rows = values(sales.dropDuplicates(["id"]), ["parcelid"]).unionByName(values(properties, list(keys.values())))
    found = values(properties, ["parcelid"])
    for name, key in keys.items():
        found = found.unionByName(values(lookups[name], [key]))
    rows = rows.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    found = found.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("matches"))

    lost = F.col("value").isNotNull() & F.col("matches").isNull()
    counts = rows.join(found, ["column_name", "value"], "left").groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_rows"),
        F.sum(F.when(lost, F.col("n"))).alias("unmatched_rows"),
        F.count_if(lost).alias("unmatched_values"),
        F.sum(F.col("n") * F.col("matches")).alias("joined_rows"),
    )
    named = [F.struct(*[F.lit(v).alias(k) for k, v in zip(("from_table", "column_name", "to_table"), j)]) for j in joins]
    figures = [c for c in counts.columns if c != "column_name"]
    return (
        properties.sparkSession.range(1).select(F.inline(F.array(*named)))
        .join(counts, "column_name", "left")
        .select("from_table", "column_name", "to_table", *[F.coalesce(c, F.lit(0)).alias(c) for c in figures])
    )


def join_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = [read_table(spark, base_dir, name) for name in ("properties_2017", "predictions_2017")]
    return join_audit(*tables, read_lookups(spark, base_dir))


def _audit_sql(source: str, from_table: str, column: str, to_table: str) -> str:
    return f"""SELECT '{from_table}' AS from_table, '{column}' AS column_name, '{to_table}' AS to_table,
    count(*) AS row_count, count(*) FILTER (WHERE s.{column} IS NULL) AS null_rows,
    count(*) FILTER (WHERE s.{column} IS NOT NULL AND t.m IS NULL) AS unmatched_rows,
    count(DISTINCT s.{column}) FILTER (WHERE t.m IS NULL) AS unmatched_values,
    CAST(coalesce(sum(t.m), 0) AS BIGINT) AS joined_rows
FROM {source} s LEFT JOIN (SELECT {column}, count(*) AS m FROM {to_table} GROUP BY 1) t ON s.{column} = t.{column}"""


JOIN_AUDIT_SQL = "\nUNION ALL\n".join([
    _audit_sql("(SELECT DISTINCT id, parcelid FROM predictions_2017)", "predictions_2017", "parcelid", "properties_2017"),
    *[_audit_sql("properties_2017", "properties_2017", key, name) for name, (key, _) in LOOKUPS.items()],
])


# ---------------------------------------------------------------- correlations and prediction

def error_correlations_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which property measures move with the log error of the latest sales."""
    return correlations(acquire_latest_enriched_job(spark, base_dir), MEASURES, "logerror")


def predict_logerror(clean: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Each cleaned sale with its prepared features and the log error that they predict.

    Upper fences, fills for nulls and weights are learned on the train split.
    The errors of each split are logged beside those of predicting train's mean.
    """
    key = ["id", "sale_id"]
    aged = clean.withColumn("home_age", F.lit(float(REFERENCE_YEAR)) - F.col("year_built"))
    split = cut_lineage(
        assign_splits(aged.select(*key, *PRICE_FEATURES, "logerror"), key, seed, lambda n: sizes_test_first(n, 0.2, 0.3))
    )
    is_train = F.col("split") == "train"
    capped = cap_outliers(split, fit_fences(split.where(is_train), PRICE_FEATURES), suffix="")
    imputer = IterativeImputer.fit(capped.where(is_train), PRICE_FEATURES)
    ready = cut_lineage(imputer.transform(capped))
    model = fit_linear(ready.where(is_train), PRICE_FEATURES, "logerror")
    out = ready.select(*key, "split", *PRICE_FEATURES, "logerror", model.prediction().alias("prediction"))
    for r in errors_by_split(out, "logerror", model.target_mean).collect():  # three rows
        log.info("%s: %d rows, error %.6f, error of the train mean %.6f", *r)
    return out


def predict_logerror_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return predict_logerror(clean_dataset(acquire_latest_enriched_job(spark, base_dir)))


# ---------------------------------------------------------------- distribution and places

def auto_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest sales' log error in bins as wide as its spread and the number of sales suggest."""
    return histogram(acquire_latest_enriched_job(spark, base_dir), "logerror", None)


def zip_error_test_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zip codes whose latest sales have a significantly higher or lower log error than all of them."""
    found = one_sample_t_tests(acquire_latest_enriched_job(spark, base_dir), "regionidzip", "logerror")
    return found.withColumnRenamed("mean", "mean_logerror")
