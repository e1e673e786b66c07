"""Test physical plan properties that cannot be verified from query results alone."""

import re

import pytest
from pyspark.sql import DataFrame

from tillstar.datasets import read_table
from tillstar.models.jobs import product_recommendations
from tillstar.operators.frames import first_per_key
from tillstar.operators.joins import prune_by_keys
from tillstar.quality.api import USERS
from tillstar.quality.feeds import ORDER_LINES
from tillstar.reports import jobs
from tillstar.sources.rest import extract_records
from tillstar.storage import files


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def plan_operators(plan: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_monthly_sales_prunes_columns_and_avoids_joins(spark, small_sample, plan_of):
    plan = plan_of(jobs.sales_by_month(spark, small_sample))
    assert "ReadSchema: struct<date_key:int,line_total:decimal(12,2)>" in plan
    assert "LessThanOrEqual(date_key,1461)" in plan
    assert "Join" not in plan


def test_top_n_aggregates_before_join_and_avoids_global_sort(
    spark, small_sample, plan_of
):
    operators = plan_operators(plan_of(jobs.top_customers(spark, small_sample)))
    assert (
        operators.index("HashAggregate")
        < operators.index("Exchange")
        < operators.index("BroadcastHashJoin")
    )
    assert "TakeOrderedAndProject" in operators


def test_batch_filter_is_pushed_down_and_each_number_parsed_once(
    spark, small_sample, plan_of
):
    valid_df = ORDER_LINES.valid(ORDER_LINES.read(spark, small_sample))
    plan = plan_of(valid_df.filter("batch_id = 2 AND quantity > 5"))
    assert "EqualTo(batch_id,2)" in plan
    assert plan.count("RLIKE") == len(ORDER_LINES.fields)


def test_endpoint_filter_is_pushed_down_and_each_body_parsed_once(
    spark, small_sample, plan_of
):
    records_df = extract_records(read_table(spark, small_sample, "api_responses"))
    plan = plan_of(USERS.validate(records_df).passed)
    assert "EqualTo(endpoint,/users)" in plan
    assert plan.count("from_json(") == 1


def test_sliced_windows_shuffle_only_by_slice(
    spark, small_sample, as_if_large, plan_of
):
    plan = plan_of(jobs.line_price_as_of(spark, small_sample))
    main_path = plan_operators(plan)[plan_operators(plan).index("BroadcastHashJoin") :]
    assert "Window" in main_path and "Exchange" not in main_path


def test_recommendations_apply_top_n_limit_before_shuffle(
    spark, small_sample, as_if_large, plan_of
):
    operators = plan_operators(plan_of(product_recommendations(spark, small_sample)))
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(operators)


def test_first_per_key_deduplicates_before_shuffle(spark, small_sample, plan_of):
    lines_df = ORDER_LINES.valid(ORDER_LINES.read(spark, small_sample))
    operators = plan_operators(
        plan_of(
            first_per_key(lines_df, ["product_id"], "row_id").filter("quantity > 1")
        )
    )
    assert operators[operators.index("WindowGroupLimit") + 1] == "Exchange"


def test_order_key_ranges_are_pushed_down_to_fact_scan(
    spark, small_sample, as_if_large, plan_of
):
    orders_df = spark.range(500, 503).union(spark.range(9000, 9001)).toDF("order_id")
    plan = plan_of(
        prune_by_keys(read_table(spark, small_sample, "dw_fact"), orders_df, "order_id")
    )
    [pushed_filters] = re.findall(r"PushedFilters: .*", plan)
    assert re.findall(r"\d+", pushed_filters) == ["500", "502", "9000", "9000"]
