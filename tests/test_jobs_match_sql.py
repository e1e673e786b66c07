"""Compare every deterministic job with its DuckDB reference SQL on a sample with edge cases."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tillstar.datasets import read_table
from tillstar.normalized import expected_sql as normalized_sql
from tillstar.normalized import jobs as normalized
from tillstar.plans import expected_sql as plans_sql
from tillstar.plans import jobs as plans
from tillstar.quality import expected_sql as quality_sql
from tillstar.quality import jobs as quality
from tillstar.reports import expected_sql as reports_sql
from tillstar.reports import jobs as reports
from tillstar.sinks import expected_sql as sinks_sql
from tillstar.sinks import jobs as sinks
from tillstar.sources import expected_sql as sources_sql
from tillstar.sources import jobs as sources
from tillstar.staging import expected_sql as staging_sql
from tillstar.staging import jobs as staging
from tillstar.warehouse import expected_sql as warehouse_sql
from tillstar.warehouse import jobs as warehouse

EXPECTED_SQL = {
    plans.ingest_rest_api: plans_sql.ENDPOINT_REPORT,
    sources.rest_fetch_outcomes: sources_sql.FETCH_OUTCOMES,
    sources.route_by_source: sources_sql.FILE_ROUTES,
    sinks.sink_json: sinks_sql.EXPORTED_CUSTOMERS,
    sinks.sink_csv: sinks_sql.EXPORTED_PRODUCTS,
    sinks.sink_grouped: sinks_sql.EXPORTED_ORDERS,
    sinks.sink_database_append: sinks_sql.APPENDED_ORDERS,
    quality.validate_customers: quality_sql.VALID_CUSTOMERS,
    quality.validate_products: quality_sql.VALID_PRODUCTS,
    quality.validate_orders: quality_sql.VALID_ORDERS,
    quality.validate_order_lines: quality_sql.VALID_ORDER_LINES,
    quality.validate_users: quality_sql.VALID_USERS,
    quality.validate_posts: quality_sql.VALID_POSTS,
    quality.validate_comments: quality_sql.VALID_COMMENTS,
    quality.validation_rejects: quality_sql.INVALID_ROWS,
    quality.validate_staging: quality_sql.LENIENT_COUNTS,
    quality.load_audit: quality_sql.AUDIT_COUNTS,
    quality.feed_profile: quality_sql.FIELD_PROFILE,
    quality.delivery_lag: quality_sql.ORDER_LAGS,
    staging.load_staging_tables: staging_sql.STAGING_COUNTS,
    staging.stage_customers: staging_sql.STAGED_CUSTOMERS,
    staging.stage_products: staging_sql.STAGED_PRODUCTS,
    staging.stage_orders: staging_sql.STAGED_ORDERS,
    staging.stage_order_lines: staging_sql.STAGED_ORDER_LINES,
    staging.stage_comments: staging_sql.STAGED_COMMENTS,
    normalized.load_normalized: normalized_sql.LOAD_SUMMARY,
    normalized.load_customers: normalized_sql.STORED_CUSTOMERS,
    normalized.load_categories: normalized_sql.STORED_CATEGORIES,
    normalized.load_products: normalized_sql.STORED_PRODUCTS,
    normalized.load_orders: normalized_sql.STORED_ORDERS,
    normalized.load_order_lines: normalized_sql.STORED_ORDER_LINES,
    normalized.constraint_violations: normalized_sql.VIOLATIONS,
    warehouse.dim_date: warehouse_sql.CALENDAR_DAYS,
    warehouse.dim_category: warehouse_sql.NEW_CATEGORIES,
    warehouse.dim_customer: warehouse_sql.NEW_CUSTOMERS,
    warehouse.dim_product: warehouse_sql.NEW_PRODUCTS,
    warehouse.key_conflicts: warehouse_sql.CONFLICTS,
    warehouse.fact_rejects: warehouse_sql.DROPPED_LINES,
    warehouse.load_warehouse: warehouse_sql.MONTHLY_TOTALS,
    warehouse.load_warehouse_all_or_nothing: warehouse_sql.STRICT_RUNS,
    warehouse.incremental_load: warehouse_sql.INCREMENTAL_FACTS,
    warehouse.incremental_load_restart: warehouse_sql.INCREMENTAL_TABLE_STATS,
    warehouse.late_line_recovery: warehouse_sql.RECOVERED_LINES,
    warehouse.customer_upsert: warehouse_sql.MERGED_CUSTOMERS,
    warehouse.customer_history: warehouse_sql.CUSTOMER_VERSIONS,
    warehouse.ignored_dimension_changes: warehouse_sql.STALE_ATTRIBUTES,
    warehouse.ignored_fact_changes: warehouse_sql.STALE_FACTS,
    warehouse.duplicate_fact_cleanup: warehouse_sql.DUPLICATE_SALES,
    warehouse.merge_duplicate_customers: warehouse_sql.MASTER_RECORDS,
    warehouse.inventory_snapshot: warehouse_sql.MONTH_END_STOCK,
    warehouse.publish_sales_mart: warehouse_sql.WIDE_SALES,
    warehouse.monthly_summary_merge: warehouse_sql.MONTHLY_SUMMARY,
    warehouse.foreign_key_orphans: warehouse_sql.ORPHANS,
    warehouse.reconcile_normalized_star: warehouse_sql.ORDER_DIFFERENCES,
    warehouse.revenue_bridge: warehouse_sql.REVENUE_BRIDGE,
    reports.dashboard_refresh: reports_sql.PANELS,
    reports.kpi_summary: reports_sql.HEADLINE_KPIS,
    reports.sales_by_month: reports_sql.MONTHLY_SALES,
    reports.monthly_kpis: reports_sql.MONTHLY_METRICS,
    reports.sales_by_quarter: reports_sql.QUARTERLY_SALES,
    reports.quarterly_kpis: reports_sql.QUARTERLY_METRICS,
    reports.sales_by_day_type: reports_sql.DAY_TYPE_SALES,
    reports.sales_by_category: reports_sql.CATEGORY_SALES,
    reports.category_kpis: reports_sql.CATEGORY_METRICS,
    reports.top_customers: reports_sql.TOP_CUSTOMERS,
    reports.top_customers_with_segment: reports_sql.TOP_CUSTOMERS_BY_SEGMENT,
    reports.top_products: reports_sql.TOP_PRODUCTS,
    reports.top_products_with_price: reports_sql.TOP_PRODUCTS_BY_PRICE,
    reports.sales_cube: reports_sql.CUBE,
    reports.category_growth: reports_sql.MONTHLY_GROWTH,
    reports.daily_revenue_trend: reports_sql.MOVING_AVERAGES,
    reports.seasonal_index: reports_sql.SEASONAL_PATTERN,
    reports.order_value_by_status: reports_sql.ORDER_VALUES,
    reports.customer_rfm: reports_sql.RFM_SCORES,
    reports.cohort_retention: reports_sql.COHORTS,
    reports.customer_duplicate_groups: reports_sql.DUPLICATE_GROUPS,
    reports.customer_api_activity: reports_sql.API_ACTIVITY,
    reports.product_abc: reports_sql.ABC_CLASSES,
    reports.price_outliers: reports_sql.PRICE_OUTLIERS,
    reports.line_price_as_of: reports_sql.DISCOUNTS,
    reports.stock_cover: reports_sql.DAYS_OF_COVER,
    reports.bought_together: reports_sql.PRODUCT_PAIRS,
    reports.frequent_baskets: reports_sql.FREQUENT_ITEMSETS,
}

# Together, these jobs cover every operator that has a separate code path for large data.
SIZE_DEPENDENT_JOBS = [
    normalized.load_normalized,
    warehouse.dim_customer,
    warehouse.fact_rejects,
    warehouse.load_warehouse,
    warehouse.customer_history,
    warehouse.ignored_fact_changes,
    warehouse.duplicate_fact_cleanup,
    warehouse.publish_sales_mart,
    reports.customer_rfm,
    reports.product_abc,
    reports.price_outliers,
    reports.line_price_as_of,
]

# These jobs are sensitive to row order and key collisions across tables and batches.
ORDER_DEPENDENT_JOBS = [
    normalized.load_normalized,
    warehouse.fact_rejects,
    warehouse.load_warehouse,
    warehouse.late_line_recovery,
    warehouse.customer_upsert,
    warehouse.customer_history,
    warehouse.ignored_fact_changes,
    warehouse.foreign_key_orphans,
]


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_job_matches_sql(spark, odd_sample, job):
    assert_matches_sql(job(spark, odd_sample), EXPECTED_SQL[job], odd_sample)


@pytest.mark.parametrize("job", SIZE_DEPENDENT_JOBS)
def test_job_matches_sql_on_large_data_code_paths(spark, odd_sample, as_if_large, job):
    assert_matches_sql(job(spark, odd_sample), EXPECTED_SQL[job], odd_sample)


@pytest.mark.parametrize("job", ORDER_DEPENDENT_JOBS)
def test_job_matches_sql_with_key_collisions(spark, random_sample, job):
    assert_matches_sql(job(spark, random_sample), EXPECTED_SQL[job], random_sample)


def test_new_facts_match_sql_and_get_unique_surrogate_keys(spark, odd_sample):
    facts_df = warehouse.fact_sales(spark, odd_sample)
    assert_matches_sql(facts_df.drop("fact_key"), warehouse_sql.NEW_FACTS, odd_sample)
    keys = [row.fact_key for row in facts_df.select("fact_key").collect()]
    assert len(set(keys)) == len(keys)
    assert (
        min(keys)
        > read_table(spark, odd_sample, "dw_fact").agg(F.max("fact_key")).first()[0]
    )
