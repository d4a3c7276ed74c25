"""Physical plans: no Cartesian products, filters and columns pushed to the scans."""

from shoplens.plans import jobs
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_search_has_no_cartesian_product(spark):
    plan = _plan(jobs.semantic_search(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "MapInArrow" in plan


def test_ranking_windows_are_partitioned_by_request(spark):
    plan = _plan(jobs.semantic_only_ranking(spark, data_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = _plan(jobs.price_buckets(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<item_id:string,price:double,updated_at:timestamp>" in plan


def test_request_filter_reaches_scan(spark):
    df = jobs.load_requests(spark, data_dir("sf0.001")).filter("request_id > 5")
    assert "PushedFilters: [IsNotNull(request_id), GreaterThan(request_id,5)]" in _plan(df)
