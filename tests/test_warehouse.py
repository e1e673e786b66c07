from datetime import date

import pytest

from tests.builders import (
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
from tillstar.datasets import read_table
from tillstar.functions.calendar import Calendar
from tillstar.quality.feeds import read_feeds, filter_valid_rows
from tillstar.staging.batches import ChangedBatchError
from tillstar.storage import files
from tillstar.storage.tables import Load
from tillstar.warehouse import jobs
from tillstar.warehouse.loader import DataError, load_pending
from tillstar.warehouse.maintenance import deduplicate_facts, recover_lines
from tillstar.warehouse.star import Warehouse

STORED_TABLES = {
    "dw_category": [stored_category("Toys")],
    "dw_customer": [stored_customer(1)],
    "dw_product": [stored_product(1)],
    "dw_fact": [fact_row(1)],
}
FEED_BATCH = {
    "feed_customers": [
        customer("1", city="Bruma"),
        customer("2"),
        customer("2", city="ALBA "),
    ],
    "feed_products": [product("2", category="Audio")],
    "feed_orders": [order("1", "1"), order("2", "2")],
    "feed_order_lines": [
        line("1", "1"),
        line("2", "2"),
        line("2", "2"),
        line("3", "1"),
    ],
}


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def collect_warehouse_rows(warehouse: Warehouse) -> list[list[tuple]]:
    star = warehouse.star()
    return [
        values(df)
        for df in (star.categories, star.customers, star.products, star.facts)
    ]


def staged(spark, data_dir: str, target: str) -> Warehouse:
    warehouse = Warehouse(spark, target).start_from(data_dir)
    warehouse.staging.stage(
        filter_valid_rows(read_feeds(spark, data_dir)), Load("delivery")
    )
    return warehouse


def test_load_preserves_existing_rows_and_is_idempotent(spark, tmp_path, target):
    conflict = {
        "feed_customers": [*FEED_BATCH["feed_customers"], customer("2", city="Bruma")]
    }
    data_dir = write_data_dir(tmp_path, **STORED_TABLES | FEED_BATCH | conflict)
    initial_rows = collect_warehouse_rows(Warehouse(spark, target).start_from(data_dir))
    jobs.load_warehouse(spark, data_dir, target)

    warehouse = Warehouse(spark, target)
    loaded_rows = collect_warehouse_rows(warehouse)
    assert [rows[:1] for rows in loaded_rows] == initial_rows
    assert [len(rows) for rows in loaded_rows] == [2, 2, 2, 3]
    key_columns = ("customer_key", "product_key", "category_key", "date_key")
    assert values(warehouse.facts.read_loads(), *key_columns) == [(2, 2, 2, 1111)] * 2
    rejects = values(warehouse.fact_rejects.read(), "line_row_id", "reason")
    assert rejects == [(1, "already_loaded"), (4, "no_order")]
    quarantined = values(warehouse.quarantine.read(), "row_id", "reasons")
    assert quarantined == [(4, [("customer_id", "conflict")])]
    assert load_pending(warehouse) is None

    jobs.load_warehouse(spark, data_dir, target)
    assert collect_warehouse_rows(warehouse) == loaded_rows


def test_new_dimension_rows_do_not_reuse_orphan_fact_keys(spark, tmp_path, target):
    orphan = fact_row(2, customer_key=2, product_key=2, category_key=2)
    data_dir = write_data_dir(
        tmp_path, **STORED_TABLES | FEED_BATCH | {"dw_fact": [fact_row(1), orphan]}
    )
    monthly_df = jobs.load_warehouse(spark, data_dir, target)
    assert values(monthly_df, "year", "line_count") == [(2023, 1), (2026, 2)]
    new_facts_df = Warehouse(spark, target).facts.read_loads()
    assert (
        values(new_facts_df, "customer_key", "product_key", "category_key")
        == [(3, 3, 3)] * 2
    )


@pytest.mark.parametrize(
    "job",
    [jobs.dim_category, jobs.dim_customer, jobs.dim_product, jobs.customer_upsert],
)
def test_single_table_loads_do_not_reuse_orphan_fact_keys(spark, tmp_path, job):
    orphan = fact_row(2, customer_key=2, product_key=2, category_key=2)
    df = job(
        spark,
        write_data_dir(tmp_path, **STORED_TABLES | FEED_BATCH | {"dw_fact": [orphan]}),
    )
    assert max(row[1] for row in df.collect()) == 3


def test_incremental_load_adds_appended_rows_and_raises_on_changed_batch(
    spark, tmp_path, target
):
    def run_load(name: str, orders: list[dict], lines: list[dict]) -> list[tuple]:
        data_dir = write_data_dir(
            tmp_path / name, **STORED_TABLES, feed_orders=orders, feed_order_lines=lines
        )
        return values(
            jobs.incremental_load(spark, data_dir, target), "line_row_id", "order_id"
        )

    orders = [order("5", "1"), order("6", "1")]
    lines = [line("5", "1"), line("x", "1"), line("6", "1")]
    assert run_load("first", orders[:1], lines[:2]) == [(1, 5)]
    assert (
        run_load("grown", orders, lines)
        == run_load("again", orders, lines)
        == [(1, 5), (3, 6)]
    )
    staging = Warehouse(spark, target).staging
    assert (staging.read("order_lines").count(), staging.quarantine.read().count()) == (
        2,
        1,
    )
    with pytest.raises(ChangedBatchError):
        run_load("changed", orders, [line("5", "1", quantity="2"), *lines[1:]])


def test_single_table_loads_are_idempotent(spark, tmp_path, target):
    data_dir = write_data_dir(tmp_path, **STORED_TABLES | FEED_BATCH)
    load_jobs = (
        jobs.dim_category,
        jobs.dim_customer,
        jobs.dim_product,
        jobs.fact_sales,
    )
    assert [job(spark, data_dir, target).count() for job in load_jobs * 2] == [
        1,
        1,
        1,
        2,
        0,
        0,
        0,
        0,
    ]


def test_retry_after_failure_between_facts_and_rejects_writes_rows_exactly_once(
    spark, tmp_path, target, monkeypatch
):
    def fail_on_rejects(
        session, source_dir, dest_dir, original_hand_over=files.hand_over
    ):
        if "fact_rejects" in dest_dir:
            raise InterruptedError
        original_hand_over(session, source_dir, dest_dir)

    warehouse = staged(
        spark, write_data_dir(tmp_path, **STORED_TABLES | FEED_BATCH), target
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "hand_over", fail_on_rejects)
        load_pending(warehouse, strict=True)
    written_rows = collect_warehouse_rows(warehouse)
    assert (len(written_rows[-1]), warehouse.staging.pending_deliveries()) == (
        3,
        ["delivery"],
    )

    load_pending(Warehouse(spark, target), strict=True)
    assert collect_warehouse_rows(warehouse) == written_rows
    assert values(warehouse.fact_rejects.read(), "line_row_id") == [(1,), (4,)]
    assert warehouse.staging.pending_deliveries() == []


def test_strict_load_reports_errors_and_leaves_delivery_pending(
    spark, tmp_path, target
):
    invalid_feeds = {
        "feed_customers": [
            customer("3", first_name="x" * 100, last_name="y" * 100),
            customer("4"),
        ],
        "feed_products": [
            product("2"),
            product("2", price="11"),
            product("3", price="1" * 9),
        ],
        "feed_orders": [order("2", "1"), order("9", "1", order_date="2026-02-30")],
    }
    warehouse = staged(
        spark,
        write_data_dir(tmp_path, **STORED_TABLES | FEED_BATCH | invalid_feeds),
        target,
    )
    initial_rows = collect_warehouse_rows(warehouse)
    with pytest.raises(DataError) as exc_info:
        load_pending(warehouse, strict=True)
    assert values(exc_info.value.offending, "entity", "row_id", "reasons.rule") == [
        ("customers", 1, ["too_long"]),
        ("orders", 2, ["bad_date"]),
        ("products", 1, ["conflict"]),
        ("products", 2, ["conflict"]),
    ]
    assert collect_warehouse_rows(warehouse) == initial_rows
    assert warehouse.staging.pending_deliveries() == ["delivery"]

    load_pending(warehouse)
    assert warehouse.facts.read_loads().count() == 2


def test_strict_loads_commit_until_first_error(spark, tmp_path, target):
    data_dir = write_data_dir(
        tmp_path,
        **STORED_TABLES,
        feed_orders=[order("2", "1"), order("3", "1", order_date="", batch_id=2)],
        feed_order_lines=[line("2", "1")],
        feed_customers=[customer("2", batch_id=5)],
    )
    assert values(jobs.load_warehouse_all_or_nothing(spark, data_dir, target)) == [
        (1, True, 1, 1, 1, 2, 20),
        (2, False, 1, 1, 1, 2, 20),
        (5, False, 1, 1, 1, 2, 20),
    ]


def test_late_line_recovery_is_idempotent(spark, tmp_path, target):
    data_dir = write_data_dir(
        tmp_path,
        **STORED_TABLES,
        feed_orders=[order("2", "1")],
        feed_order_lines=[
            line("2", "2"),
            line("2", "1", batch_id=2),
            line("2", "1", batch_id=2),
        ],
        feed_products=[product("2", batch_id=2)],
    )
    recovered = values(
        jobs.late_line_recovery(spark, data_dir, target), "line_row_id", "cause"
    )
    assert recovered == [(1, "late_dimension"), (2, "order_in_other_batch")]
    warehouse = Warehouse(spark, target)
    assert recover_lines(warehouse, Load()).count() == 0
    assert values(warehouse.facts.read_loads(), "line_row_id") == [(1,), (2,)]


def test_customer_upsert_is_idempotent(spark, tmp_path, target):
    data_dir = write_data_dir(tmp_path, **STORED_TABLES | FEED_BATCH)
    columns = ("customer_key", "city", "action")
    first_run = values(jobs.customer_upsert(spark, data_dir, target), *columns)
    assert first_run == [(1, "Bruma", "updated"), (2, "ALBA ", "inserted")]
    second_run = values(jobs.customer_upsert(spark, data_dir, target), *columns)
    assert second_run == [(1, "Bruma", "unchanged"), (2, "ALBA ", "unchanged")]


def test_deduplicate_facts_keeps_oldest_and_is_idempotent(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path,
        dw_fact=[
            fact_row(1),
            fact_row(2),
            fact_row(1, "-3"),
            fact_row(1, product_key=2),
        ],
    )
    facts_df = read_table(spark, data_dir, "dw_fact")
    deduplicated_df, removed_df, report_df = deduplicate_facts(facts_df)
    assert values(deduplicated_df) == values(facts_df.filter("fact_key != 3"))
    assert values(removed_df, "fact_key", "kept_fact_key") == [(3, 1)]
    assert values(report_df) == [(1, 1, 1, 1, -3, True)]
    assert deduplicate_facts(deduplicated_df).removed.count() == 0


def test_calendar_end_can_be_extended_but_start_cannot_change(spark, target):
    start = date(1995, 1, 1)
    for last_day in (10, 20):
        Warehouse(
            spark, target, Calendar(start, date(1995, 1, last_day))
        ).fill_calendar()
    reopened = Warehouse(spark, target)
    assert reopened.calendar == Calendar(start, date(1995, 1, 20))
    assert values(reopened.dates.read(), "date_key", "day") == [
        (n, n) for n in range(1, 21)
    ]
    with pytest.raises(ValueError, match="1995-01-01"):
        Warehouse(spark, target, Calendar())
