"""Queries that plain SQL can state, compared with DuckDB over the same tables."""

import pytest

from helpers import data_dir, duck_rows, rows_of
from tidepool.plans import customers, errors, flowers, properties, survey
from tidepool.streaming.sales import upsert_latest_sales_job

CASES = {
    "latest_sale_by_county": (properties.latest_sale_by_county_job, properties.LATEST_SALE_BY_COUNTY_SQL),
    "join_audit": (errors.join_audit_job, errors.JOIN_AUDIT_SQL),
    "attach_sale_stats": (properties.attach_sale_stats_job, properties.ATTACH_SALE_STATS_SQL),
    "acquire_transactions": (properties.acquire_transactions_job, properties.ACQUIRE_TRANSACTIONS_SQL),
    "month_label": (properties.month_label_job, properties.MONTH_LABEL_SQL),
    "sorted_distinct": (properties.sorted_distinct_months_job, properties.SORTED_DISTINCT_MONTHS_SQL),
    "age_from_year": (properties.age_from_year_job, properties.AGE_FROM_YEAR_SQL),
    "head_rows": (properties.head_rows_job, properties.HEAD_ROWS_SQL),
    "top_k": (properties.top_assessed_job, properties.TOP_K_ASSESSED_SQL),
    "sort_rows": (properties.sort_sales_job, properties.SORT_SALES_SQL),
    "sentinel_to_null": (properties.sentinel_to_null_job, properties.SENTINEL_TO_NULL_SQL),
    "select_by_type": (properties.select_numeric_job, properties.SELECT_NUMERIC_SQL),
    "value_counts": (customers.gender_value_counts_job, customers.VALUE_COUNTS_SQL),
    "cut_bins": (customers.cut_bins_job, customers.CUT_BINS_SQL),
    "filter_expr": (customers.filter_expr_job, customers.FILTER_EXPR_SQL),
    "filter_bin": (customers.filter_bin_job, customers.FILTER_BIN_SQL),
    "group_mean_ci": (customers.group_mean_ci_job, customers.GROUP_MEAN_CI_SQL),
    "scatter_density": (customers.scatter_density_job, customers.SCATTER_DENSITY_SQL),
    "group_aggregate": (flowers.group_aggregate_job, flowers.GROUP_AGGREGATE_SQL),
    "nulls_by_column": (properties.nulls_by_column_job, properties.NULLS_BY_COLUMN_SQL),
    "nulls_by_row": (properties.nulls_by_row_job, properties.NULLS_BY_ROW_SQL),
    "describe": (properties.describe_job, properties.DESCRIBE_SQL),
    "iqr_fences": (properties.iqr_fences_job, properties.IQR_FENCES_SQL),
    "outlier_counts": (properties.outlier_counts_job, properties.OUTLIER_COUNTS_SQL),
    "quantiles": (properties.logerror_quantiles_job, properties.QUANTILES_SQL),
    "train_validate_test_split": (properties.split_properties_job, properties.SPLIT_PROPERTIES_SQL),
    "upsert_latest_sales": (upsert_latest_sales_job, properties.LATEST_SALES_SQL),
    "column_mode": (survey.column_mode_job, survey.COLUMN_MODE_SQL),
    "acquire_latest_enriched": (properties.acquire_latest_enriched_table, properties.ACQUIRE_LATEST_ENRICHED_SQL),
    "drop_nulls": (properties.drop_nulls_table_job, properties.DROP_NULLS_SQL),
    "data_prep": (properties.data_prep_job, properties.DATA_PREP_SQL),
    "null_mask": (properties.null_mask_job, properties.NULL_MASK_SQL),
    "handle_missing_values": (survey.handle_missing_values_job, survey.HANDLE_MISSING_VALUES_SQL),
    "box_stats": (customers.box_stats_job, customers.BOX_STATS_SQL),
    "cap_outliers": (properties.cap_outliers_job, properties.CAP_OUTLIERS_SQL),
    "coerce_numeric_text": (survey.coerce_years_job, survey.COERCE_YEARS_SQL),
    "nearest_neighbors": (customers.nearest_neighbors_job, customers.NEAREST_NEIGHBORS_SQL),
    "k_distance_curve": (customers.k_distance_curve_job, customers.K_DISTANCE_CURVE_SQL),
    "impute_knn": (customers.impute_knn_job, customers.IMPUTE_KNN_SQL),
    "histogram": (properties.logerror_histogram_job, properties.LOGERROR_HISTOGRAM_SQL),
    "binned_counts": (properties.living_area_bins_job, properties.LIVING_AREA_BINS_SQL),
    "pairwise_density": (flowers.pairwise_density_job, flowers.PAIRWISE_DENSITY_SQL),
    "upper_outlier_excess": (customers.upper_outlier_excess_job, customers.UPPER_OUTLIER_EXCESS_SQL),
    "outlier_excess_summary": (customers.outlier_excess_summary_job, customers.OUTLIER_EXCESS_SUMMARY_SQL),
    "outlier_rows": (survey.age_outlier_rows_job, survey.AGE_OUTLIER_ROWS_SQL),
}


def test_welch_matches_sql(spark, duck):
    got = customers.welch_t_age_job(spark, data_dir()).drop("p_value")
    assert rows_of(got) == duck_rows(duck, customers.WELCH_T_SQL)


def test_per_feature_tests_equal_single_tests(spark):
    from pyspark.sql import functions as F

    from tidepool.operators.stats import student_t_test

    df = flowers.flowers(spark, data_dir())
    a, b = F.col("species") == "riparia", F.col("species") == "litoralis"
    grouped = {r.feature: r for r in flowers.cluster_difference_test_job(spark, data_dir()).collect()}
    for f in flowers.MEASURES:
        one = student_t_test(df, f, a, b).first()
        g = grouped[f]
        assert (g.n_a, g.n_b) == (one.n_a, one.n_b)
        assert g.statistic == pytest.approx(one.statistic) and g.p_value == pytest.approx(one.p_value)
        assert g.reject == (one.p_value < 0.05)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, duck, name):
    job, sql = CASES[name]
    got = job(spark, data_dir())
    want = duck_rows(duck, sql)
    assert rows_of(got) == want


def test_student_t_matches_sql(spark, duck):
    got = customers.student_t_gender_job(spark, data_dir()).drop("p_value")
    assert rows_of(got) == duck_rows(duck, customers.STUDENT_T_SQL)
