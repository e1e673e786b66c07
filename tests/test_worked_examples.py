"""Test reports and audits on small datasets with hand-calculated expected results."""

from datetime import date, timedelta

from tests.builders import (
    NOON,
    customer,
    write_data_dir,
    fact_row,
    line,
    order,
    product,
    stored_category,
    stored_customer,
    stored_product,
)
from tests.comparison import values
from tillstar.quality.jobs import delivery_lag, feed_profile
from tillstar.reports.jobs import cohort_retention, product_abc, sales_cube, stock_cover
from tillstar.warehouse import jobs

STORED_TABLES = {
    "dw_category": [stored_category("Toys")],
    "dw_customer": [stored_customer(1)],
    "dw_product": [stored_product(1), stored_product(2)],
    "dw_fact": [fact_row(1), fact_row(1, product_key=2), fact_row(7)],
}


def test_revenue_bridge_reconciles_line_counts_and_amounts(spark, tmp_path):
    amounts = {"1": "1", "2": "20", "3": "300", "x": "4000"}
    data_dir = write_data_dir(
        tmp_path,
        **STORED_TABLES,
        feed_orders=[order("1", "1"), order("2", "1"), order("2", "1")],
        feed_order_lines=[
            line(order_id, "1", total_price=amount)
            for order_id, amount in amounts.items()
        ],
    )
    assert values(jobs.revenue_bridge(spark, data_dir), "step", "lines", "amount") == [
        ("already_loaded", -1, -1),
        ("delivered", 4, 4321),
        ("invalid", -1, -4000),
        ("loaded", 2, 40),
        ("no_order", -1, -300),
        ("repeated_order", 1, 20),
    ]


def test_feed_profile_counts_missing_empty_invalid_and_too_long_values(spark, tmp_path):
    rows = [customer("1", first_name=name) for name in (None, "", "", "Ana", "x" * 101)]
    profile_df = feed_profile(spark, write_data_dir(tmp_path, feed_customers=rows))
    columns = ("rows_read", "missing", "empty", "invalid", "too_long", "max_length")
    assert values(profile_df.filter("field = 'first_name'"), *columns) == [
        (5, 1, 2, 3, 1, 101)
    ]


def test_delivery_lag_uses_first_row_per_order(spark, tmp_path):
    order_dates = [
        "never",
        "2026-01-16",
        "2026-01-15",
        "2026-01-14",
        "2026-01-08",
        "2026-01-07",
    ]
    rows = [
        order(str(order_id), "1", order_date=day)
        for order_id, day in enumerate(order_dates, 1)
    ]
    rows.append(order("3", "1", received_at=NOON + timedelta(days=30)))
    lag_df = delivery_lag(spark, write_data_dir(tmp_path, feed_orders=rows))
    columns = (
        "order_count",
        "undated",
        "dated_ahead",
        "by_next_day",
        "within_week",
        "later",
    )
    assert values(lag_df, *columns) == [(6, 1, 1, 2, 1, 1)]


def test_stale_fact_detection_uses_only_latest_feed_row(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        **STORED_TABLES,
        feed_orders=[
            order("1", "1", status="Lost"),
            order("1", "1"),
            order("7", "1", status="Back"),
        ],
        feed_order_lines=[
            line("1", "1", quantity="9"),
            line("1", "1"),
            line("1", "2", quantity="3"),
        ],
    )
    stale_df = jobs.ignored_fact_changes(spark, data_dir)
    columns = ("fact_key", "delivered_status", "delivered_quantity")
    assert values(stale_df, *columns) == [(2, "Shipped", 3), (3, "Back", None)]


def test_normalized_and_star_loads_differ_on_existing_rows_and_duplicates(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path,
        **STORED_TABLES,
        feed_customers=[customer("2")],
        feed_products=[product("1")],
        feed_orders=[
            order("1", "2"),
            order("2", "2"),
            order("3", "1"),
            order("4", "2"),
        ],
        feed_order_lines=[line(order_id, "1") for order_id in "12234"],
    )
    assert values(jobs.reconcile_normalized_star(spark, data_dir)) == [
        (1, "only_normalized", 1, 0, 10, 0, True),
        (2, "differs", 1, 2, 10, 20, False),
        (3, "only_star", 0, 1, 0, 10, False),
    ]


def test_customer_history_versions_reverted_values_and_skips_unchanged_rows(
    spark, tmp_path
):
    days = [NOON + timedelta(days=offset) for offset in range(4)]
    cities = ("Alba", "ALBA ", "Bruma", "Alba")
    rows = [
        customer("1", city=city, received_at=day) for city, day in zip(cities, days)
    ]
    history_df = jobs.customer_history(
        spark, write_data_dir(tmp_path, feed_customers=rows[::-1])
    )
    assert values(
        history_df, "version_no", "city", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "Alba", days[0], days[2], False),
        (2, "Bruma", days[2], days[3], False),
        (3, "Alba", days[3], None, True),
    ]


def test_sales_cube_separates_subtotals_from_nulls_and_counts_distinct_customers(
    spark, tmp_path
):
    data_dir = write_data_dir(
        tmp_path,
        dw_category=[stored_category("Toys")],
        dw_customer=[stored_customer(1, country="Norland "), stored_customer(2)],
        dw_fact=[
            fact_row(1, "1"),
            fact_row(2, "2", date_key=366),
            fact_row(3, "4", customer_key=2),
            fact_row(4, date_key=0),
        ],
    )
    by_country_df = sales_cube(spark, data_dir).filter("rolled_up IN (3, 11, 15)")
    assert values(
        by_country_df, "rolled_up", "year", "country", "customers", "revenue"
    ) == [
        (3, 2023, None, 1, 4),
        (3, 2023, "norland", 1, 1),
        (3, 2024, "norland", 1, 2),
        (11, None, None, 1, 4),
        (11, None, "norland", 1, 3),
        (15, None, None, 2, 7),
    ]


def test_abc_class_uses_cumulative_share_of_preceding_products(spark, tmp_path):
    products = [
        stored_product(1, category=name) for name in ("Toys", "Audio", "toys ", "", "")
    ]
    facts = [
        fact_row(1, total, product_key=key)
        for key, total in enumerate(("80", "15", "5", "-9"), 1)
    ]
    assert values(
        product_abc(spark, write_data_dir(tmp_path, dw_product=products, dw_fact=facts))
    ) == [
        (1, 80, 1, 1, 80, "A"),
        (2, 15, 2, 1, 95, "B"),
        (3, 5, 3, 2, 100, "C"),
        (4, -9, 5, 2, 91, "C"),
        (5, 0, 4, 1, 100, "C"),
    ]


def test_cohort_retention_groups_by_calendar_month(spark, tmp_path):
    purchases = [(1, 1), (2, 31), (1, 60), (1, 61), (3, 32), (3, 0)]
    facts = [fact_row(1, customer_key=key, date_key=day) for key, day in purchases]
    assert values(cohort_retention(spark, write_data_dir(tmp_path, dw_fact=facts))) == [
        (date(2023, 1, 1), 0, 2, 2, 20, 1.0),
        (date(2023, 1, 1), 2, 2, 1, 20, 0.5),
        (date(2023, 2, 1), 0, 1, 1, 10, 1.0),
    ]


def test_stock_cover_uses_latest_stock_and_trailing_90_day_sales(spark, tmp_path):
    order_dates = {"1": "2026-10-02", "2": "2026-10-03", "3": "2026-12-31"}
    data_dir = write_data_dir(
        tmp_path,
        feed_customers=[customer("1")],
        feed_products=[product("1", stock="99"), product("1", stock="4"), product("2")],
        feed_orders=[
            order(order_id, "1", order_date=day)
            for order_id, day in order_dates.items()
        ],
        feed_order_lines=[
            line(order_id, "1", quantity="6") for order_id in order_dates
        ],
    )
    assert values(stock_cover(spark, data_dir)) == [(1, 4, 12, 30.0), (2, 5, 0, None)]
