"""Test each stream with incremental input and one injected crash between write and commit."""

from datetime import date, datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    NOON,
    arrow_table,
    customer,
    write_data_dir,
    fact_row,
    line,
    order,
    stored_category,
    stored_customer,
    stored_product,
)
from tests.comparison import values
from tests.event_log import logged
from tillstar.cli import main
from tillstar.operators.joins import HotKeys
from tillstar.quality.feeds import ORDERS
from tillstar.storage import files
from tillstar.storage.tables import Load, Table
from tillstar.streaming.jobs import fact_load
from tillstar.streaming.loads import stream_customers, stream_facts
from tillstar.streaming.matching import OrderLineMatcher, Period
from tillstar.streaming.order_status import OrderStatusTracker
from tillstar.streaming.runner import StreamSettings
from tillstar.streaming.summaries import DailyRevenue, FeedQualityMonitor
from tillstar.warehouse.facts import FactMatcher
from tillstar.warehouse.loader import load_delivery
from tillstar.warehouse.maintenance import recover_lines
from tillstar.warehouse.star import Warehouse


def write_inbox_file(inbox: str, table: str, rows: list[dict]) -> None:
    """Write a new Parquet file to the inbox, with keys higher than those in earlier files."""
    Path(inbox).mkdir(exist_ok=True)
    file_index = len(list(Path(inbox).iterdir()))
    pq.write_table(
        arrow_table(table, rows, 100 * file_index + 1), f"{inbox}/{file_index}.parquet"
    )


@pytest.fixture
def inbox(tmp_path) -> str:
    return str(tmp_path / "inbox")


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def drain(tmp_path, monkeypatch):
    settings = StreamSettings(str(tmp_path / "checkpoint"))
    original_write = Table.write

    def write_then_crash(*args):
        original_write(*args)
        raise InterruptedError

    def run_stream(start_query, crash_first: bool = False):
        if crash_first:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Table, "write", write_then_crash)
                start_query(settings).awaitTermination()
        query = start_query(settings)
        query.awaitTermination()
        return query

    return run_stream


def test_customers_are_inserted_once_with_stable_keys(
    spark, tmp_path, inbox, target, drain
):
    data_dir = write_data_dir(tmp_path, dw_customer=[stored_customer(5)])
    warehouse = Warehouse(spark, target).start_from(data_dir)
    start_query = partial(stream_customers, warehouse, inbox)
    write_inbox_file(
        inbox,
        "feed_customers",
        [customer("9"), customer("5"), customer("7", email=None)],
    )
    drain(start_query)
    write_inbox_file(
        inbox,
        "feed_customers",
        [customer("9", city="Bruma"), customer("7"), customer("7")],
    )
    drain(start_query, crash_first=True)
    customers = values(
        warehouse.customers.read(), "customer_key", "customer_id", "row_id"
    )
    assert customers == [(1, 5, None), (2, 9, 1), (3, 7, 102)]
    quarantined = values(warehouse.staging.quarantine.read(), "row_id", "reasons")
    assert quarantined == [(3, [("email", "missing")])]


def test_new_customer_does_not_reuse_key_of_orphan_fact(
    spark, tmp_path, inbox, target, drain
):
    data_dir = write_data_dir(
        tmp_path,
        dw_customer=[stored_customer(5)],
        dw_fact=[fact_row(1, customer_key=2)],
    )
    warehouse = Warehouse(spark, target).start_from(data_dir)
    write_inbox_file(inbox, "feed_customers", [customer("9")])
    drain(partial(stream_customers, warehouse, inbox))
    assert values(warehouse.customers.read_loads(), "customer_key") == [(3,)]


def test_sale_is_loaded_from_its_first_batch_regardless_of_file_boundaries(
    spark, tmp_path, inbox, target, drain
):
    data_dir = write_data_dir(
        tmp_path,
        dw_category=[stored_category("Toys")],
        dw_customer=[stored_customer(1)],
        dw_product=[stored_product(1)],
        dw_fact=[fact_row(1)],
        feed_orders=[order(order_id, "1", batch_id=9) for order_id in "123"],
    )
    warehouse = Warehouse(spark, target).start_from(data_dir)
    matcher = FactMatcher(
        ORDERS.staged(ORDERS.read(spark, data_dir)), warehouse.star()
    ).prepare()
    start_query = partial(stream_facts, warehouse, matcher, inbox)
    write_inbox_file(inbox, "feed_order_lines", [line("1", "1"), line("2", "1")])
    drain(start_query)
    later_lines = [
        line("2", "1", batch_id=2),
        line("3", "1", batch_id=2),
        line("3", "1", batch_id=3),
    ]
    write_inbox_file(
        inbox,
        "feed_order_lines",
        [line("2", "1"), *later_lines, line("x", "1", batch_id=3)],
    )
    drain(start_query, crash_first=True)

    assert values(warehouse.facts.read_loads(), "line_row_id") == [(2,), (101,), (103,)]
    assert warehouse.facts.read().select("fact_key").distinct().count() == 4
    rejects = values(warehouse.fact_rejects.read(), "line_row_id", "reason")
    assert rejects == [(row_id, "already_loaded") for row_id in (1, 102, 104)]
    assert values(warehouse.staging.quarantine.read(), "row_id") == [(105,)]


def test_late_facts_update_daily_revenue(spark, inbox, target, drain):
    summary = DailyRevenue(spark, target)
    write_inbox_file(
        inbox,
        "dw_fact",
        [fact_row(1), fact_row(2, date_key=900), fact_row(3, date_key=0)],
    )
    drain(partial(summary.follow, inbox))
    write_inbox_file(inbox, "dw_fact", [fact_row(4, "-2.00", quantity=-1)])
    drain(partial(summary.follow, inbox), crash_first=True)
    assert values(summary.table.read()) == [
        (date(2023, 1, 1), 1, 2, 0, 8),
        (date(2025, 6, 18), 1, 1, 1, 10),
    ]


def test_lines_are_validated_and_counted_in_sliding_windows(
    spark, inbox, target, drain
):
    monitor = FeedQualityMonitor(spark, target, window_days=2)
    midnight = datetime(2026, 3, 9)
    write_inbox_file(inbox, "feed_order_lines", [line("1", "1", received_at=midnight)])
    drain(partial(monitor.follow, inbox))
    write_inbox_file(
        inbox,
        "feed_order_lines",
        [line("", "1", received_at=midnight - timedelta.resolution)],
    )
    drain(partial(monitor.follow, inbox), crash_first=True)
    assert values(
        monitor.reject_rates(), "window_start", "rows_read", "reject_rate"
    ) == [
        (date(2026, 3, 7), 1, 1.0),
        (date(2026, 3, 8), 2, 0.5),
        (date(2026, 3, 9), 1, 0.0),
    ]
    assert values(monitor.clean.read(), "row_id") == [(1,)]
    assert values(monitor.quarantine.read(), "row_id") == [(101,)]


def test_current_statuses_skip_already_compacted_loads(spark, inbox, target, drain):
    tracker = OrderStatusTracker(spark, target, fold_every=2)
    for new_id, status in enumerate(("new", "paid", "sent"), start=2):
        write_inbox_file(
            inbox,
            "feed_orders",
            [order(order_id, "1", status=status) for order_id in ("1", str(new_id))],
        )
        drain(partial(tracker.follow, inbox), crash_first=status == "paid")
    current_df = tracker.current()
    states = values(current_df, "order_id", "current_status", "status_changes")
    assert states == [(1, "sent", 2), (2, "new", 0), (3, "paid", 0), (4, "sent", 0)]
    assert len({Path(file).parent for file in current_df.inputFiles()}) == 2


def test_status_changes_are_counted_across_micro_batches(
    spark, inbox, target, drain, any_size
):
    tracker = OrderStatusTracker(spark, target)
    write_inbox_file(
        inbox, "feed_orders", [order(order_id, "1", status="New") for order_id in "123"]
    )
    drain(partial(tracker.follow, inbox))
    updates = [order("1", "1", status=status) for status in ("", "NEW ", "new")]
    write_inbox_file(inbox, "feed_orders", [*updates, order("3", "1", status="new")])
    drain(partial(tracker.follow, inbox), crash_first=True)
    assert values(tracker.current().drop("updated_at")) == [
        (1, "new", "new", 4, 2),
        (2, "new", "new", 1, 0),
        (3, "new", "new", 2, 0),
    ]


def test_lines_join_orders_within_one_week_then_expire(spark, inbox, target, drain):
    order_inbox = f"{inbox}-orders"
    week = timedelta(days=7)
    microsecond = timedelta.resolution
    matcher = OrderLineMatcher(spark, target, inbox, order_inbox)
    write_inbox_file(inbox, "feed_order_lines", [line("1", "1"), line("2", "1")])
    write_inbox_file(order_inbox, "feed_orders", [order("3", "1")])
    drain(matcher.follow)
    assert matcher.read().count() == 0

    end = NOON + week
    lines = [
        line("3", "1", received_at=end),
        line("3", "1", received_at=end + microsecond),
    ]
    write_inbox_file(inbox, "feed_order_lines", lines)
    orders = [
        order("1", "1", received_at=end),
        order("2", "1", received_at=end + microsecond),
    ]
    write_inbox_file(order_inbox, "feed_orders", orders)
    matcher.close_until(end + microsecond)
    drain(matcher.follow, crash_first=True)
    assert values(matcher.read(), "line_row_id", "order_row_id", "lag_seconds") == [
        (1, 101, -604_800),
        (2, None, None),
        (101, 1, 604_800),
        (102, None, None),
    ]
    now = matcher.lines.clock()
    assert (
        len(
            {
                Path(file).parent
                for file in matcher.lines.within(Period(now, now)).inputFiles()
            }
        )
        == 1
    )


def test_arbitrarily_late_rows_are_matched_or_reported_unmatched(
    spark, inbox, target, drain
):
    order_inbox = f"{inbox}-orders"
    much_later = NOON + timedelta(days=60)
    matcher = OrderLineMatcher(spark, target, inbox, order_inbox)
    columns = ("line_row_id", "order_row_id")
    write_inbox_file(
        inbox,
        "feed_order_lines",
        [line("1", "1"), line("9", "1", received_at=much_later)],
    )
    write_inbox_file(
        order_inbox,
        "feed_orders",
        [order("2", "1"), order("9", "1", received_at=much_later)],
    )
    drain(matcher.follow)
    assert values(matcher.read(), *columns) == [(1, None), (2, 2)]

    two_hours_late = line("9", "1", received_at=much_later - timedelta(hours=2))
    write_inbox_file(
        inbox, "feed_order_lines", [two_hours_late, line("2", "1"), line("3", "1")]
    )
    write_inbox_file(order_inbox, "feed_orders", [order("1", "1")])
    drain(matcher.follow)
    assert values(matcher.read(), *columns) == [
        (1, 101),
        (2, 2),
        (101, 2),
        (102, 1),
        (103, None),
    ]


def test_unmatched_lines_are_found_without_shuffling_matches(
    spark, tmp_path, inbox, target, drain
):
    def received_on(day: int) -> dict:
        return {"received_at": NOON + timedelta(days=day)}

    order_inbox = f"{inbox}-orders"
    matcher = OrderLineMatcher(spark, target, inbox, order_inbox)
    boundary_lines = [line("1", "1", **received_on(day)) for day in (-8, -7, 9, 10, 11)]
    write_inbox_file(
        inbox, "feed_order_lines", boundary_lines + [line("1", "1")] * 2000
    )
    write_inbox_file(
        order_inbox,
        "feed_orders",
        [order("1", "1", **received_on(day)) for day in (0, 1, 2, 18)],
    )
    matcher.close_until(NOON + timedelta(days=18))
    with logged(spark, tmp_path) as log:
        drain(matcher.follow)
    assert values(matcher.read().filter("order_row_id IS NULL"), "line_row_id") == [
        (1,),
        (4,),
    ]
    # Each line is shuffled once, when it is written to its day partition.
    assert 2000 < sum(log.shuffled_rows()) < 2500


def test_buffered_rows_are_pruned_by_day_and_read_once_after_replay(
    spark, inbox, target, drain, monkeypatch
):
    def spy_finished_folders(session, folder, original=files.finished_folders):
        listed_folders.append(Path(folder).name)
        return original(session, folder)

    order_inbox = f"{inbox}-orders"
    much_later = NOON + timedelta(days=60)
    listed_folders = []
    matcher = OrderLineMatcher(spark, target, inbox, order_inbox)
    write_inbox_file(
        inbox,
        "feed_order_lines",
        [line("1", "1"), line("9", "1", received_at=much_later)],
    )
    write_inbox_file(order_inbox, "feed_orders", [order("1", "1")])
    drain(matcher.follow, crash_first=True)
    now = matcher.lines.clock()
    input_files = matcher.lines.within(Period(now, now)).inputFiles()
    assert values(spark.read.parquet(*input_files).select("row_id").distinct()) == [
        (2,)
    ]

    monkeypatch.setattr(files, "finished_folders", spy_finished_folders)
    write_inbox_file(
        order_inbox, "feed_orders", [order("9", "1", received_at=much_later)]
    )
    drain(matcher.follow)
    assert listed_folders == ["reports"]
    assert values(matcher.read(), "line_row_id", "order_row_id") == [(1, 1), (2, 101)]


def test_order_key_is_salted_when_it_becomes_skewed_in_later_batch(
    spark, inbox, target, drain, as_if_large, monkeypatch
):
    def spy_salt(hot_keys, *args, original=HotKeys.salt):
        salt_factors.extend(
            hot_keys.ways.values() if "line_row_id" in hot_keys.rows.columns else ()
        )
        return original(hot_keys, *args)

    order_inbox, salt_factors = f"{inbox}-orders", []
    matcher = OrderLineMatcher(spark, target, inbox, order_inbox)
    monkeypatch.setattr(HotKeys, "salt", spy_salt)
    write_inbox_file(
        inbox,
        "feed_order_lines",
        [line(str(order_id), "1") for order_id in range(2, 60)],
    )
    write_inbox_file(order_inbox, "feed_orders", [order("2", "1"), order("1", "1")])
    drain(matcher.follow)
    assert not salt_factors

    write_inbox_file(inbox, "feed_order_lines", [line("1", "1")] * 98)
    drain(matcher.follow)
    assert values(matcher.read().groupBy("order_row_id").count()) == [(1, 1), (2, 98)]
    assert salt_factors == [16]


def test_running_fact_stream_picks_up_orders_loaded_after_startup(
    spark, tmp_path, inbox, target
):
    data_dir = write_data_dir(
        tmp_path,
        dw_category=[stored_category("Toys")],
        dw_customer=[stored_customer(1)],
        dw_product=[stored_product(1)],
        feed_orders=[order("1", "1"), order("2", "1")],
    )
    warehouse = Warehouse(spark, target).start_from(data_dir)
    write_inbox_file(inbox, "feed_order_lines", [line("1", "1")])
    query = fact_load(
        spark, target, StreamSettings(str(tmp_path / "checkpoint"), "1 second"), inbox
    )
    try:
        query.processAllAvailable()
        load_delivery(
            warehouse, {"orders": ORDERS.valid(ORDERS.read(spark, data_dir))}, Load()
        )
        write_inbox_file(inbox, "feed_order_lines", [line("2", "1")])
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.facts.read(), "order_id") == [(2,)]
    assert values(recover_lines(warehouse, Load()), "order_id") == [(1,)]


def test_cli_stream_command_loads_warehouse(spark, tmp_path, inbox, target):
    data_dir = write_data_dir(
        tmp_path,
        dw_category=[stored_category("Toys")],
        dw_product=[stored_product(1)],
        feed_orders=[order("1", "7")],
    )
    warehouse = Warehouse(spark, target).start_from(data_dir)
    warehouse.staging.stage(
        {"orders": ORDERS.valid(ORDERS.read(spark, data_dir))}, Load()
    )
    write_inbox_file(f"{inbox}-customers", "feed_customers", [customer("7")])
    write_inbox_file(inbox, "feed_order_lines", [line("1", "1")])
    for stream_args in [
        ("customer_dimension", f"{inbox}-customers"),
        ("fact_load", inbox),
    ] * 2:
        assert main(["stream", *stream_args, "--target", target], spark) == 0
    assert values(warehouse.facts.read(), "order_id", "customer_key") == [(1, 1)]
