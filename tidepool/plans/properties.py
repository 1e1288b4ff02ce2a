"""Property and sale jobs: acquire, enrich, clean and reshape the assessor data.

Sales (``predictions_2017``) are the large, skewed table: one bulk-sale parcel
holds a tenth of all rows and about 0.5% of rows arrive twice.  Every job
here keeps that parcel whole; skew is handled by partial aggregation and by
adaptive execution splitting the hot join partition, never by sampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.columns import col, recode_values
from tidepool.functions.dates import month_label, month_year, parse_date
from tidepool.operators import missing, relational
from tidepool.session import scratch_path
from tidepool.sources.stored import default_store_path, stored_table
from tidepool.sources.tables import LOOKUPS, PROPERTY_COLUMNS, read_table, table_path

PROPERTY_NAMES = [n for n, _ in PROPERTY_COLUMNS]
SINGLE_FAMILY = "Single Family Residential"
SINGLE_FAMILY_CODE = 261
LATEST_SALE_CUTOFF = "2017-12-31"
# County codes of the assessor data and their names.
COUNTY_NAMES = {6037.0: "LA County", 6059.0: "Orange County", 6111.0: "Ventura County"}
REFERENCE_YEAR = 2017


def typed_sales(sales: DataFrame) -> DataFrame:
    """Sales with ``transactiondate`` parsed to a date (unreadable text is null)."""
    return sales.withColumn("transactiondate", parse_date(F.col("transactiondate")))


# ---------------------------------------------------------------- acquisition

def latest_sales(sales: DataFrame) -> DataFrame:
    """Each parcel's sales on its latest non-null date (ties kept), one row per sale id.

    The maximum is taken over all sales before any date filter, so a parcel
    whose last sale is after a cutoff is removed by that cutoff, not moved
    back to an earlier sale.  Copies of a sale are removed after the latest
    filter, when far fewer rows remain.
    """
    typed = typed_sales(sales.select("id", "parcelid", "logerror", "transactiondate"))
    return relational.latest_per_key(typed, "parcelid", "transactiondate").dropDuplicates(["id"])


def acquire_latest_enriched(
    properties: DataFrame, sales: DataFrame, lookups: dict[str, DataFrame]
) -> DataFrame:
    """Single-family properties with coordinates, joined to their latest sale up to
    2017-12-31 and to the seven lookup descriptions."""
    latest = (
        latest_sales(sales)
        .where(F.col("transactiondate") <= F.lit(LATEST_SALE_CUTOFF).cast("date"))
        .withColumnRenamed("id", "sale_id")
    )
    # the land-use lookup comes first, so that only single-family records reach the join with the sales
    use_key, use = LOOKUPS["propertylandusetype"]
    single = relational.broadcast_if_small(lookups["propertylandusetype"].where(F.col(use) == SINGLE_FAMILY))
    props = properties.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).join(single, use_key)
    others = [(lookups[name], key) for name, (key, _) in LOOKUPS.items() if key != use_key]
    out = relational.lookup_enrich(props.join(latest, "parcelid"), others)
    return out.select(
        *[col(c) for c in PROPERTY_NAMES], "logerror", "transactiondate", "sale_id",
        *[desc for _, desc in LOOKUPS.values()],
    )


def read_lookups(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in LOOKUPS}


def acquire_latest_enriched_job(
    spark: SparkSession, base_dir: str, *, store_path: str | None = None, refresh: bool = False
) -> DataFrame:
    """Build the stored latest-sale property table for ``base_dir``, or reuse it while its source files stay as they are."""
    path = store_path or default_store_path(spark, "acquire_latest_enriched", base_dir)

    def build() -> DataFrame:
        return acquire_latest_enriched(
            read_table(spark, base_dir, "properties_2017"),
            read_table(spark, base_dir, "predictions_2017"),
            read_lookups(spark, base_dir),
        )

    sources = [table_path(base_dir, name) for name in ("properties_2017", "predictions_2017", *LOOKUPS)]
    return stored_table(spark, path, build, sources=sources, refresh=refresh)


def latest_sale_by_county(enriched: DataFrame) -> DataFrame:
    """Count, distinct parcels and mean log error by county code and county land-use code."""
    return (
        enriched.where(F.col("fips").isNotNull() & F.col("propertycountylandusecode").isNotNull())
        .groupBy("fips", "propertycountylandusecode")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_distinct("parcelid").alias("parcels"),
            F.avg("logerror").alias("mean_logerror"),
        )
    )


def acquire_transactions(properties: DataFrame, sales: DataFrame) -> DataFrame:
    """Every sale dated before 2018 of a land-use 261 property, with the property
    columns except the record id.  A parcel with two records gives two rows per sale."""
    s = typed_sales(sales.select("id", "parcelid", "logerror", "transactiondate"))
    s = s.where(F.col("transactiondate") < F.lit("2018-01-01").cast("date")).dropDuplicates(["id"]).withColumnRenamed("id", "sale_id")
    props = properties.where(F.col("propertylandusetypeid") == SINGLE_FAMILY_CODE).drop("id")
    joined = props.join(s, "parcelid", "inner")
    return joined.select(
        *[col(c) for c in PROPERTY_NAMES if c != "id"], "logerror", "transactiondate", "sale_id"
    )


def attach_sale_stats(properties: DataFrame, sales: DataFrame) -> DataFrame:
    """Each property record with its parcel's distinct sale count and last sale date."""
    stats = (
        typed_sales(sales.select("id", "parcelid", "transactiondate"))
        .groupBy("parcelid")
        .agg(F.count_distinct("id").alias("sale_count"), F.max("transactiondate").alias("last_sale_date"))
    )
    return (
        properties.select("id", "parcelid")
        .join(stats, "parcelid", "left")
        .select("id", "parcelid", F.coalesce("sale_count", F.lit(0)).alias("sale_count"), "last_sale_date")
    )


# ---------------------------------------------------------------- cleaning

# Columns kept by the cleaning step, in order, and their new names.
CLEAN_RENAMES = [
    ("bathroomcnt", "bathroom_count"),
    ("bedroomcnt", "bedroom_count"),
    ("calculatedfinishedsquarefeet", "living_sq_feet"),
    ("fips", "county_by_fips"),
    ("landtaxvaluedollarcnt", "land_assessed_value"),
    ("latitude", "latitude"),
    ("logerror", "logerror"),
    ("longitude", "longitude"),
    ("lotsizesquarefeet", "property_sq_feet"),
    ("propertycountylandusecode", "county_zoning_code"),
    ("rawcensustractandblock", "blockgroup_assignment"),
    ("structuretaxvaluedollarcnt", "home_assessed_value"),
    ("taxamount", "taxamount"),
    ("taxvaluedollarcnt", "home_value"),
    ("transactiondate", "transaction_date"),
    ("yearbuilt", "year_built"),
]


def clean_dataset(
    enriched: DataFrame,
    *,
    max_null_fraction: float = 0.2,
    required_record_percentage: float = 0.8,
    min_living_area: float = 50,
    key: Sequence[str] = ("id", "sale_id"),
) -> DataFrame:
    """Drop sparse columns and thin rows, drop tiny homes, keep and rename
    sixteen columns, name the counties and keep the sale date typed."""
    carried = [k for k in key if k != "id"]
    dense = missing.drop_nulls(
        enriched,
        required_record_percentage=required_record_percentage,
        max_null_fraction=max_null_fraction,
        exclude=carried,
    )
    needed = ["id", *[old for old, _ in CLEAN_RENAMES]]
    lost = [c for c in needed if c not in dense.columns]
    if lost:
        raise ValueError(f"columns needed by the cleaning step were dropped as too sparse: {lost}")
    dense = dense.where(F.col("calculatedfinishedsquarefeet") >= min_living_area)
    cols = [col(k) for k in key]
    for old, new in CLEAN_RENAMES:
        c = col(old)
        if old == "fips":
            c = recode_values(c, COUNTY_NAMES)
        cols.append(c.alias(new))
    return dense.select(*cols)


def drop_nulls_job(enriched: DataFrame, col_share: float = 0.8, row_share: float = 0.8) -> DataFrame:
    """``drop_nulls`` on the latest-sale table with ``sale_id`` carried first."""
    out = missing.drop_nulls(enriched, col_share, row_share, exclude=["sale_id"])
    return out.select("sale_id", *[col(c) for c in out.columns if c != "sale_id"])


def data_prep(
    df: DataFrame,
    cols_to_remove: Sequence[str] = (),
    prop_required_column: float = 0.5,
    prop_required_row: float = 0.75,
) -> DataFrame:
    """Remove named columns, then columns and rows lacking the required share of values."""
    return missing.handle_missing_values(
        relational.remove_columns(df, list(cols_to_remove)), prop_required_column, prop_required_row
    )


# ---------------------------------------------------------------- derived columns

def month_label_sales(sales: DataFrame) -> DataFrame:
    """One row per sale id with the English month name replacing the date."""
    s = typed_sales(sales.select("id", "parcelid", "logerror", "transactiondate")).dropDuplicates(["id"])
    return s.select("id", "parcelid", "logerror", month_label(F.col("transactiondate")).alias("transaction_month"))


def sale_months(sales: DataFrame) -> DataFrame:
    """Distinct 'MM/YYYY' sale months in calendar order, numbered from 1."""
    months = (
        typed_sales(sales.select("transactiondate"))
        .where(F.col("transactiondate").isNotNull())
        .select(F.trunc("transactiondate", "month").alias("m"))
        .distinct()
    )
    from tidepool.operators.ordering import with_position

    return with_position(months, [F.col("m")], "position").select(
        F.col("position").cast("int").alias("position"), month_year(F.col("m")).alias("month")
    )


def age_from_year(df: DataFrame, year_col: str = "yearbuilt", reference_year: int = REFERENCE_YEAR) -> DataFrame:
    return df.select("id", col(year_col), (F.lit(float(reference_year)) - col(year_col)).alias("home_age"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

SALES_TYPED_SQL = """
  SELECT id, parcelid, logerror,
         coalesce(try_strptime(transactiondate, '%Y-%m-%d'),
                  try_strptime(transactiondate, '%Y/%m/%d'))::DATE AS transactiondate
  FROM predictions_2017
"""

LATEST_SALE_BY_COUNTY_SQL = f"""
WITH s AS ({SALES_TYPED_SQL}),
mx AS (SELECT parcelid, max(transactiondate) AS d FROM s GROUP BY parcelid),
latest AS (SELECT DISTINCT s.* FROM s JOIN mx ON s.parcelid = mx.parcelid AND s.transactiondate = mx.d),
j AS (
  SELECT p.*, l.logerror, l.transactiondate, lu.propertylandusedesc
  FROM properties_2017 p
  JOIN latest l ON p.parcelid = l.parcelid
  LEFT JOIN propertylandusetype lu ON p.propertylandusetypeid = lu.propertylandusetypeid
  WHERE lu.propertylandusedesc = 'Single Family Residential'
    AND l.transactiondate <= DATE '2017-12-31'
    AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
)
SELECT fips, propertycountylandusecode, count(*) AS n, count(DISTINCT parcelid) AS parcels,
       avg(logerror) AS mean_logerror
FROM j WHERE fips IS NOT NULL AND propertycountylandusecode IS NOT NULL
GROUP BY fips, propertycountylandusecode
"""

ATTACH_SALE_STATS_SQL = f"""
WITH s AS ({SALES_TYPED_SQL}),
st AS (SELECT parcelid, count(DISTINCT id) AS sale_count, max(transactiondate) AS last_sale_date
       FROM s GROUP BY parcelid)
SELECT p.id, p.parcelid, coalesce(st.sale_count, 0) AS sale_count, st.last_sale_date
FROM properties_2017 p LEFT JOIN st ON p.parcelid = st.parcelid
"""

ACQUIRE_TRANSACTIONS_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM ({SALES_TYPED_SQL}))
SELECT p.* EXCLUDE (id), s.logerror, s.transactiondate, s.id AS sale_id
FROM properties_2017 p JOIN s ON p.parcelid = s.parcelid
WHERE p.propertylandusetypeid = 261 AND s.transactiondate < DATE '2018-01-01'
"""

MONTH_LABEL_SQL = f"""
SELECT DISTINCT id, parcelid, logerror, strftime(transactiondate, '%B') AS transaction_month
FROM ({SALES_TYPED_SQL})
"""

SORTED_DISTINCT_MONTHS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS position, strftime(m, '%m/%Y') AS month
FROM (SELECT DISTINCT date_trunc('month', transactiondate) AS m FROM ({SALES_TYPED_SQL})
      WHERE transactiondate IS NOT NULL)
"""

AGE_FROM_YEAR_SQL = "SELECT id, yearbuilt, 2017.0 - yearbuilt AS home_age FROM properties_2017"

HEAD_ROWS_SQL = "SELECT * FROM properties_2017 ORDER BY id LIMIT 10"

TOP_K_ASSESSED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY taxvaluedollarcnt DESC, id) AS INTEGER) AS rank,
       id, parcelid, taxvaluedollarcnt
FROM properties_2017 WHERE taxvaluedollarcnt IS NOT NULL
ORDER BY taxvaluedollarcnt DESC, id LIMIT 10
"""

SORT_SALES_SQL = """
SELECT row_number() OVER (ORDER BY logerror DESC NULLS LAST, id, recorded_at) AS position,
       id, parcelid, logerror, transactiondate, recorded_at
FROM predictions_2017
"""

SENTINEL_TO_NULL_SQL = """
SELECT id, nullif(hashottuborspa, '?') AS hashottuborspa,
       nullif(propertycountylandusecode, '?') AS propertycountylandusecode,
       nullif(propertyzoningdesc, '?') AS propertyzoningdesc,
       nullif(taxdelinquencyflag, '?') AS taxdelinquencyflag
FROM properties_2017
"""

SELECT_NUMERIC_SQL = """
SELECT * EXCLUDE (hashottuborspa, propertycountylandusecode, propertyzoningdesc, taxdelinquencyflag)
FROM properties_2017
"""


# ---------------------------------------------------------------- jobs (spark, base_dir)

QUANTILE_PROBS = (0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1)


def _props(spark, base_dir):
    return read_table(spark, base_dir, "properties_2017")


def _sales(spark, base_dir):
    return read_table(spark, base_dir, "predictions_2017")


def acquire_latest_enriched_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquire_latest_enriched_job(spark, base_dir)


def latest_sale_by_county_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acquire (or reuse) the latest-sale table, then aggregate by county and use code."""
    return latest_sale_by_county(acquire_latest_enriched_job(spark, base_dir))


def acquire_transactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return acquire_transactions(_props(spark, base_dir), _sales(spark, base_dir))


def attach_sale_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return attach_sale_stats(_props(spark, base_dir), _sales(spark, base_dir))


def clean_dataset_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_dataset(acquire_latest_enriched_job(spark, base_dir))


def drop_nulls_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return drop_nulls_job(acquire_latest_enriched_job(spark, base_dir))


def data_prep_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_prep(acquire_transactions_job(spark, base_dir), [], 0.5, 0.75)


def month_label_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_label_sales(_sales(spark, base_dir))


def sorted_distinct_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sale_months(_sales(spark, base_dir))


def age_from_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return age_from_year(_props(spark, base_dir))


def head_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _props(spark, base_dir).orderBy("id").limit(10)


def top_assessed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _props(spark, base_dir).where(F.col("taxvaluedollarcnt").isNotNull())
    return relational.top_k(p, [F.col("taxvaluedollarcnt").desc(), F.col("id").asc()], 10).select(
        F.col("rank").cast("int").alias("rank"), "id", "parcelid", "taxvaluedollarcnt"
    )


def sort_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.ordering import with_position

    s = _sales(spark, base_dir)
    order = [F.col("logerror").desc_nulls_last(), F.col("id").asc(), F.col("recorded_at").asc()]
    return with_position(s, order, "position").select("position", "id", "parcelid", "logerror", "transactiondate", "recorded_at")


def select_numeric_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return relational.select_by_type(_props(spark, base_dir), "number")


def null_mask_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return relational.null_mask(_props(spark, base_dir), ["id"])


def sentinel_to_null_job(spark: SparkSession, base_dir: str) -> DataFrame:
    out = missing.sentinel_to_null(_props(spark, base_dir))
    return out.select("id", "hashottuborspa", "propertycountylandusecode", "propertyzoningdesc", "taxdelinquencyflag")


def table_info_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.profile import table_info

    return table_info(_props(spark, base_dir))


def describe_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.profile import describe

    return describe(_props(spark, base_dir))


def logerror_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.quantiles import exact_quantiles

    return exact_quantiles(_sales(spark, base_dir), ["logerror"], QUANTILE_PROBS).select("probability", "value")


def logerror_approx_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.quantiles import approx_quantiles

    return approx_quantiles(_sales(spark, base_dir), "logerror", QUANTILE_PROBS, rank_error=0.001)


def _double_cols(df):
    from tidepool.functions.columns import numeric_columns

    return numeric_columns(df, only_double=True)


def iqr_fences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.outliers import iqr_fences

    p = _props(spark, base_dir)
    return iqr_fences(p, _double_cols(p))


def approx_iqr_fences_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.outliers import approx_iqr_fences

    p = _props(spark, base_dir)
    return approx_iqr_fences(p, _double_cols(p), rank_error=0.001)


def outlier_counts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.outliers import outlier_counts

    p = _props(spark, base_dir)
    return outlier_counts(p, _double_cols(p))


def nulls_by_column_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.profile import nulls_by_column

    return nulls_by_column(_props(spark, base_dir))


def nulls_by_row_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.profile import nulls_by_row

    return nulls_by_row(_props(spark, base_dir), "id")


def living_area_bins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.profile import binned_counts

    return binned_counts(_props(spark, base_dir), "calculatedfinishedsquarefeet", 10)


def summarize_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.profile import summarize

    return summarize(_props(spark, base_dir), "id")


def logerror_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.distributions import histogram

    return histogram(_sales(spark, base_dir), "logerror", 20)


def split_properties_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from tidepool.operators.split import assign_splits, sizes_test_first

    return assign_splits(_props(spark, base_dir).select("id"), "id", 123, lambda n: sizes_test_first(n, 0.2, 0.3))


def csv_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned sales table as a headered CSV folder and read it back typed."""
    from tidepool.sources.csv import read_csv, write_csv

    clean = clean_dataset_job(spark, base_dir)
    path = scratch_path(spark, "sales-csv")
    write_csv(clean, path)
    return read_csv(spark, path, clean.schema)


# ---------------------------------------------------------------- feature preparation

SPLIT_SEED = 123


def prepare_features(enriched: DataFrame, seed: int = SPLIT_SEED, impute: bool = True) -> DataFrame:
    """Clean, add month and home age, split 56/24/20, separate logerror, cap
    numeric outliers at train fences and impute numeric nulls iteratively
    (every fit on train rows only; every split transformed the same way).

    Returns the key, ``split``, the target ``logerror`` and the prepared
    features; capped columns are renamed ``<col>-capped``.
    """
    from tidepool.operators.iterative import IterativeImputer
    from tidepool.operators.outliers import cap_outliers, fit_fences
    from tidepool.operators.split import assign_splits, sizes_test_first
    from tidepool.functions.columns import numeric_columns

    clean = clean_dataset(enriched)
    derived = clean.withColumns({
        "transaction_month": month_label(F.col("transaction_date")),
        "home_age": F.lit(float(REFERENCE_YEAR)) - F.col("year_built"),
    }).drop("transaction_date")
    split = assign_splits(derived, ["id", "sale_id"], seed, lambda n: sizes_test_first(n, 0.2, 0.3))
    key = ["id", "sale_id", "split", "logerror"]
    features = [c for c in numeric_columns(split) if c not in key]
    train = split.where(F.col("split") == "train")
    fences = fit_fences(train, features)
    capped = cap_outliers(split, {c: fences[c] for c in features})
    capped_names = [f"{c}-capped" for c in features]
    if not impute:
        return capped
    imputer = IterativeImputer.fit(capped.where(F.col("split") == "train"), capped_names)
    return imputer.transform(capped)


def prepare_features_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return prepare_features(acquire_latest_enriched_job(spark, base_dir))


def impute_iterative_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The numeric cleaned property features with nulls filled by iterative regression."""
    from tidepool.operators.iterative import IterativeImputer
    from tidepool.operators.split import assign_splits, sizes_test_first
    from tidepool.functions.columns import numeric_columns

    clean = clean_dataset(acquire_latest_enriched_job(spark, base_dir))
    split = assign_splits(clean, ["id", "sale_id"], SPLIT_SEED, lambda n: sizes_test_first(n, 0.2, 0.3))
    feats = [c for c in numeric_columns(split) if c not in ("id", "sale_id", "logerror")]
    imputer = IterativeImputer.fit(split.where(F.col("split") == "train"), feats)
    return imputer.transform(split).select("id", "sale_id", "split", *feats)


# ---------------------------------------------------------------- reference SQL for the profiles (DuckDB)

_NUMERIC_PROPS = [n for n, t in PROPERTY_COLUMNS if t.typeName() in ("long", "double")]
_DOUBLE_PROPS = [n for n, t in PROPERTY_COLUMNS if t.typeName() == "double"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NULLS_BY_COLUMN_SQL = _union([
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE "{c}" IS NULL) AS num_rows_missing,
       count(*) FILTER (WHERE "{c}" IS NULL) / count(*) AS null_fraction,
       100.0 * count(*) FILTER (WHERE "{c}" IS NULL) / count(*) AS null_percent FROM properties_2017"""
    for c, _ in PROPERTY_COLUMNS
])

NULLS_BY_ROW_SQL = (
    "SELECT id, CAST(" + " + ".join(f'("{c}" IS NULL)::INTEGER' for c, _ in PROPERTY_COLUMNS)
    + " AS INTEGER) AS num_features_missing, 100.0 * ("
    + " + ".join(f'("{c}" IS NULL)::INTEGER' for c, _ in PROPERTY_COLUMNS)
    + f") / {len(PROPERTY_COLUMNS)} AS percent_features_missing FROM properties_2017"
)

DESCRIBE_SQL = _union([
    f"""SELECT '{c}' AS column_name, count("{c}") AS count, avg("{c}") AS mean,
       CASE WHEN count("{c}") >= 2 THEN stddev_samp("{c}") END AS std, min("{c}")::DOUBLE AS min,
       quantile_cont("{c}"::DOUBLE, 0.25) AS p25, quantile_cont("{c}"::DOUBLE, 0.5) AS p50,
       quantile_cont("{c}"::DOUBLE, 0.75) AS p75, max("{c}")::DOUBLE AS max,
       (max("{c}") - min("{c}"))::DOUBLE AS range FROM properties_2017"""
    for c in _NUMERIC_PROPS
])

IQR_FENCES_SQL = "WITH q AS (" + _union([
    f"""SELECT '{c}' AS column_name, quantile_cont("{c}", 0.25) AS q1, quantile_cont("{c}", 0.75) AS q3 FROM properties_2017"""
    for c in _DOUBLE_PROPS
]) + ") SELECT column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q"

OUTLIER_COUNTS_SQL = "WITH f AS (" + IQR_FENCES_SQL + "), c AS (" + _union([
    f"""SELECT '{c}' AS feature, (SELECT upper FROM f WHERE column_name = '{c}') AS upper_bound,
       (SELECT count(*) FROM properties_2017 WHERE "{c}" > (SELECT upper FROM f WHERE column_name = '{c}')) AS outlier_count"""
    for c in _DOUBLE_PROPS
]) + """) SELECT feature, upper_bound, outlier_count,
   CAST(row_number() OVER (ORDER BY outlier_count DESC, feature) AS INTEGER) AS rank FROM c WHERE outlier_count > 0"""

QUANTILES_SQL = """
WITH q AS (SELECT quantile_cont(logerror, [0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]) AS v FROM predictions_2017)
SELECT unnest([0, 0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 1.0]::DOUBLE[]) AS probability, unnest(v) AS value FROM q
"""

SPLIT_PROPERTIES_SQL = """
WITH h AS (SELECT id, ('0x' || substr(md5('123:' || CAST(id AS VARCHAR)), 1, 15))::BIGINT AS hv FROM properties_2017),
r AS (SELECT id, row_number() OVER (ORDER BY hv, id) - 1 AS rk, count(*) OVER () AS n FROM h),
s AS (SELECT *, CAST(ceil(0.2 * n) AS BIGINT) AS n_test FROM r)
SELECT id, CASE WHEN rk < n_test THEN 'test'
                WHEN rk < n_test + CAST(ceil(0.3 * (n - n_test)) AS BIGINT) THEN 'validate'
                ELSE 'train' END AS split
FROM s
"""

LATEST_SALES_SQL = f"""
WITH s AS (SELECT id, parcelid, logerror, recorded_at,
             coalesce(try_strptime(transactiondate, '%Y-%m-%d'), try_strptime(transactiondate, '%Y/%m/%d'))::DATE AS d
           FROM predictions_2017),
mx AS (SELECT parcelid, max(d) AS d FROM s GROUP BY parcelid)
SELECT DISTINCT s.parcelid, s.id AS sale_id, s.logerror, s.d AS transactiondate, s.recorded_at
FROM s JOIN mx ON s.parcelid = mx.parcelid AND s.d = mx.d
"""

INGESTED_SALES_SQL = """
SELECT DISTINCT id, parcelid, logerror,
  coalesce(try_strptime(transactiondate, '%Y-%m-%d'), try_strptime(transactiondate, '%Y/%m/%d'))::DATE AS transactiondate,
  recorded_at
FROM predictions_2017
WHERE coalesce(try_strptime(transactiondate, '%Y-%m-%d'), try_strptime(transactiondate, '%Y/%m/%d')) IS NOT NULL
"""

_LOOKUP_JOINS = "\n".join(
    f"LEFT JOIN {name} ON p.{key} = {name}.{key}" for name, (key, _) in LOOKUPS.items()
)

ACQUIRE_LATEST_ENRICHED_SQL = f"""
WITH s AS ({SALES_TYPED_SQL}),
mx AS (SELECT parcelid, max(transactiondate) AS d FROM s GROUP BY parcelid),
latest AS (SELECT DISTINCT s.* FROM s JOIN mx ON s.parcelid = mx.parcelid AND s.transactiondate = mx.d)
SELECT p.*, l.logerror, l.transactiondate, l.id AS sale_id,
       {", ".join(f"{name}.{desc}" for name, (_, desc) in LOOKUPS.items())}
FROM properties_2017 p
JOIN latest l ON p.parcelid = l.parcelid
{_LOOKUP_JOINS}
WHERE propertylandusetype.propertylandusedesc = 'Single Family Residential'
  AND l.transactiondate <= DATE '2017-12-31'
  AND p.latitude IS NOT NULL AND p.longitude IS NOT NULL
"""


def _non_null_sum(cols) -> str:
    return " + ".join(f'("{c}" IS NOT NULL)::INTEGER' for c in cols)


# Columns that survive the 0.8 / 0.8 thresholds on the project's tables, besides sale_id.
DROP_NULLS_COLUMNS = [
    "id", "parcelid", "bathroomcnt", "bedroomcnt", "calculatedbathnbr", "calculatedfinishedsquarefeet",
    "finishedsquarefeet12", "fips", "fullbathcnt", "latitude", "longitude", "lotsizesquarefeet",
    "propertycountylandusecode", "propertylandusetypeid", "rawcensustractandblock", "regionidcity",
    "regionidcounty", "regionidzip", "roomcnt", "yearbuilt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt",
    "assessmentyear", "landtaxvaluedollarcnt", "taxamount", "censustractandblock", "logerror", "transactiondate",
    "propertylandusedesc",
]

DROP_NULLS_SQL = f"""
WITH a AS ({ACQUIRE_LATEST_ENRICHED_SQL})
SELECT sale_id, {", ".join(DROP_NULLS_COLUMNS)} FROM a
WHERE {_non_null_sum(DROP_NULLS_COLUMNS)} >= {int(0.8 * len(DROP_NULLS_COLUMNS))}
"""

# Columns of the sales-before-2018 table kept at a 0.5 column share on the project's tables.
DATA_PREP_COLUMNS = [
    "parcelid", "bathroomcnt", "bedroomcnt", "buildingqualitytypeid", "calculatedbathnbr",
    "calculatedfinishedsquarefeet", "finishedsquarefeet12", "fips", "fullbathcnt", "heatingorsystemtypeid",
    "latitude", "longitude", "lotsizesquarefeet", "propertycountylandusecode", "propertylandusetypeid",
    "propertyzoningdesc", "rawcensustractandblock", "regionidcity", "regionidcounty", "regionidzip", "roomcnt",
    "unitcnt", "yearbuilt", "structuretaxvaluedollarcnt", "taxvaluedollarcnt", "assessmentyear",
    "landtaxvaluedollarcnt", "taxamount", "censustractandblock", "logerror", "transactiondate", "sale_id",
]

DATA_PREP_SQL = f"""
WITH t AS ({ACQUIRE_TRANSACTIONS_SQL})
SELECT {", ".join(DATA_PREP_COLUMNS)} FROM t
WHERE {_non_null_sum(DATA_PREP_COLUMNS)} >= {round(0.75 * len(DATA_PREP_COLUMNS))}
"""

NULL_MASK_SQL = "SELECT id, " + ", ".join(f'"{c}" IS NULL AS "{c}"' for c, _ in PROPERTY_COLUMNS if c != "id") + " FROM properties_2017"


def cap_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every double property column clipped at its own upper Tukey fence, renamed ``<col>-capped``."""
    from tidepool.operators.outliers import cap_outliers, fit_fences

    p = _props(spark, base_dir)
    cols = _double_cols(p)
    return cap_outliers(p.select("id", *[col(c) for c in cols]), fit_fences(p, cols))

CAP_OUTLIERS_SQL = "WITH f AS (" + IQR_FENCES_SQL + ") SELECT id, " + ", ".join(
    f"""CASE WHEN "{c}" > (SELECT upper FROM f WHERE column_name = '{c}')
         THEN (SELECT upper FROM f WHERE column_name = '{c}') ELSE "{c}" END AS "{c}-capped\""""
    for c in _DOUBLE_PROPS
) + " FROM properties_2017"

LOGERROR_HISTOGRAM_SQL = """
WITH mm AS (SELECT min(logerror) AS a, max(logerror) AS b FROM predictions_2017),
e AS (SELECT i, a + i * ((b - a) / 20) AS lo, CASE WHEN i = 19 THEN b ELSE a + (i + 1) * ((b - a) / 20) END AS hi
      FROM mm, range(20) t(i)),
v AS (SELECT logerror AS x FROM predictions_2017 WHERE logerror IS NOT NULL)
SELECT CAST(e.i + 1 AS INTEGER) AS bin, e.lo AS lower, e.hi AS upper,
       (SELECT count(*) FROM v WHERE x >= e.lo AND (x < e.hi OR (e.i = 19 AND x <= e.hi))) AS count
FROM e
"""

LIVING_AREA_BINS_SQL = """
WITH mm AS (SELECT min(calculatedfinishedsquarefeet) AS a, max(calculatedfinishedsquarefeet) AS b FROM properties_2017),
e AS (SELECT i,
        CASE WHEN i = 0 THEN a - (b - a) * 0.001 ELSE a + i * ((b - a) / 10) END AS lo,
        CASE WHEN i = 9 THEN b ELSE a + (i + 1) * ((b - a) / 10) END AS hi
      FROM mm, range(10) t(i)),
v AS (SELECT calculatedfinishedsquarefeet AS x FROM properties_2017 WHERE calculatedfinishedsquarefeet IS NOT NULL)
SELECT CAST(e.i + 1 AS INTEGER) AS bin, e.lo AS lower, e.hi AS upper,
       (SELECT count(*) FROM v WHERE x > e.lo AND x <= e.hi) AS count
FROM e
"""
