"""Physical plans: no Cartesian products, nested-loop joins or Python UDFs on table rows."""

import pytest

from helpers import data_dir
from tidepool.plans import customers, flowers, properties, survey

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")

JOBS = [
    properties.latest_sale_by_county_job, properties.acquire_transactions_job, properties.attach_sale_stats_job,
    properties.clean_dataset_job, properties.describe_job, properties.iqr_fences_job, properties.sort_sales_job,
    properties.split_properties_job, properties.summarize_job, properties.logerror_histogram_job,
    properties.impute_iterative_job, customers.wrangle_customers_job, customers.levene_gender_job,
    customers.box_stats_job, customers.group_density_job, customers.nearest_neighbors_job, customers.dbscan_job,
    customers.impute_knn_job, customers.segment_customers_job, survey.clean_survey_job, survey.distinct_profile_job,
    flowers.pairwise_density_job, flowers.kmeans_flowers_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_has_no_forbidden_operators(spark, job):
    df = job(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]
