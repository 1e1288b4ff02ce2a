"""Developer-survey jobs: profile and repair free-text answers.

About 0.5% of survey rows are stored twice; profiles count every stored row,
while the repair job removes the copies first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.operators import missing, outliers, profile
from tidepool.sources.tables import SURVEY_COLUMNS, read_table


def survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "survey_responses")


def handle_missing_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing.handle_missing_values(survey(spark, base_dir), 0.5, 0.75)


def approx_distinct_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.approx_distinct_profile(survey(spark, base_dir))


def distinct_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.distinct_profile(survey(spark, base_dir))


def column_mode_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return profile.column_mode(survey(spark, base_dir))


def age_outlier_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return outliers.outlier_rows(survey(spark, base_dir), "Age", 1.5)


YEAR_COLUMNS = ["Age1stCode", "YearsCode", "YearsCodePro"]
# Phrases the survey uses in place of a number of years, and the numbers they stand for.
YEAR_PHRASES = {
    "Younger than 5 years": "4",
    "Older than 85": "85",
    "More than 50 years": "50",
    "Less than 1 year": "0",
}
SURVEY_SPLIT_SEED = 42


def coerce_numeric_text(df, cols, phrases=YEAR_PHRASES):
    """Replace phrases by numbers and cast to long; other non-numeric text fails (ANSI cast)."""
    from pyspark.sql import functions as F

    from tidepool.functions.columns import col, recode_values

    return df.withColumns({c: recode_values(col(c), phrases).cast("long") for c in cols})


def clean_survey(df: DataFrame, seed: int = SURVEY_SPLIT_SEED) -> DataFrame:
    """Drop copies and sparse data, fill gender by mode, coerce year text, split
    60/20/20, fill missing age from the three nearest train rows by the year
    columns, and cap age at the train upper fence (fits use train rows only)."""
    from pyspark.sql import functions as F

    from tidepool.operators.neighbors import knn_impute
    from tidepool.operators.outliers import add_capped_column, fit_fences
    from tidepool.operators.split import assign_splits, sizes_test_first

    once = df.dropDuplicates(["Respondent"])
    dense = missing.handle_missing_values(once, 0.5, 0.75)
    dense = missing.drop_null_rows(dense, ["YearsCode", "YearsCodePro", "Age1stCode"])
    dense = missing.impute_mode(dense, "Gender")
    typed = coerce_numeric_text(dense, YEAR_COLUMNS)
    split = assign_splits(typed, "Respondent", seed, lambda n: sizes_test_first(n, 0.2, 0.25))
    split = split.persist()
    filled = knn_impute(split, "Respondent", "Age", YEAR_COLUMNS, k=3, donors=split.where(F.col("split") == "train"))
    fence = fit_fences(filled.where(F.col("split") == "train"), ["Age"])["Age"]
    return add_capped_column(filled, "Age", fence, "Age_capped")


def clean_survey_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_survey(survey(spark, base_dir))


def _mode_sql(c: str) -> str:
    return f"""SELECT '{c}' AS column_name,
  (SELECT "{c}" FROM survey_responses WHERE "{c}" IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS mode_value,
  coalesce((SELECT count(*) FROM survey_responses WHERE "{c}" IS NOT NULL GROUP BY "{c}" ORDER BY count(*) DESC LIMIT 1), 0) AS mode_count"""


COLUMN_MODE_SQL = "\nUNION ALL\n".join(_mode_sql(n) for n, t in SURVEY_COLUMNS if t.typeName() == "string")

SURVEY_AS_STORED_SQL = "SELECT * FROM survey_responses"

# Survey columns kept at a 0.5 column share on the project's tables.
HANDLE_MISSING_COLUMNS = [n for n, _ in SURVEY_COLUMNS if n not in ("NEWOvertime", "PurchaseWhat")]

HANDLE_MISSING_VALUES_SQL = (
    f"SELECT {', '.join(HANDLE_MISSING_COLUMNS)} FROM survey_responses WHERE "
    + " + ".join(f'("{c}" IS NOT NULL)::INTEGER' for c in HANDLE_MISSING_COLUMNS)
    + f" >= {round(0.75 * len(HANDLE_MISSING_COLUMNS))}"
)


def coerce_years_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The survey's three year columns as whole numbers (phrases replaced), one row per stored row."""
    return coerce_numeric_text(survey(spark, base_dir).select("Respondent", *YEAR_COLUMNS), YEAR_COLUMNS)


def _year_sql(c: str) -> str:
    cases = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in YEAR_PHRASES.items())
    return f'CAST(CASE "{c}" {cases} ELSE "{c}" END AS BIGINT) AS "{c}"'


COERCE_YEARS_SQL = "SELECT Respondent, " + ", ".join(_year_sql(c) for c in YEAR_COLUMNS) + " FROM survey_responses"

AGE_OUTLIER_ROWS_SQL = """
WITH f AS (SELECT quantile_cont(Age, 0.75) + 1.5 * (quantile_cont(Age, 0.75) - quantile_cont(Age, 0.25)) AS upper_bound
           FROM survey_responses)
SELECT s.*, f.upper_bound FROM survey_responses s, f WHERE s.Age >= f.upper_bound
"""
