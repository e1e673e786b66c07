from decimal import Decimal

import pytest

from tests.builders import (
    customer,
    write_data_dir,
    line,
    order,
    stored_category,
    stored_product,
)
from tests.comparison import values
from tests.event_log import logged
from tests.sequential_replay import SequentialReplay
from tillstar.datasets import read_table
from tillstar.quality.feeds import read_feeds
from tillstar.staging.area import StagingArea
from tillstar.staging.batches import BatchStore
from tillstar.storage.tables import Load
from tillstar.warehouse.jobs import quarantine_replay
from tillstar.warehouse.loader import load_corrections
from tillstar.warehouse.star import Warehouse


def fix(
    round_no: int, row_id: int, replacement: dict | None = None, **overrides
) -> dict:
    """Build a correction that replaces a row, or withdraws it if no `replacement` is given."""
    return {
        "round_no": round_no,
        "row_id": row_id,
        "withdraw": not replacement,
        **(replacement or {}),
        **overrides,
    }


# Batch 1 loads. Batch 2 is blocked by both conflicting versions of customer 2 and an invalid date.
TABLES = {
    "dw_category": [stored_category("Toys")],
    "dw_product": [stored_product(1), stored_product(2)],
    "feed_customers": [
        customer("1"),
        customer("2", batch_id=2),
        customer("2", batch_id=2, city="B"),
    ],
    "feed_orders": [order("1", "1"), order("2", "2", batch_id=2, order_date="soon")],
    "feed_order_lines": [line("1", "1"), line("2", "x"), line("2", "1", batch_id=2)],
    "fix_customers": [fix(1, 3), fix(1, 1), fix(1, 99), fix(2, 3, customer("3"))],
    "fix_orders": [
        fix(1, 2, order("2", "2")),
        fix(1, 2, order("2", "2", status="x" * 51)),
        fix(2, 2, order("2", "2")),
        fix(3, 2, order("2", "1")),
    ],
    "fix_order_lines": [
        fix(1, 2, line("2", "2", quantity="2", total_price="9"), unit_price=""),
        fix(2, 2, line("2", "2", quantity="2", total_price="7"), unit_price="4"),
        fix(2, 3, line("2", "1", total_price="1"), unit_price="free"),
    ],
}
EXPECTED = [
    (1, 1, 1, 1, 3, False, 1, 1, 2, 1, Decimal(10), Decimal(10)),
    (2, 2, 0, 1, 1, True, 1, 2, 2, 3, Decimal(27), Decimal(24)),
    (3, 0, 0, 0, 1, True, 1, 2, 2, 3, Decimal(27), Decimal(24)),
]


def test_corrections_let_a_blocked_load_commit_exactly_once(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, **TABLES)
    target_dir = str(tmp_path / "warehouse")
    assert values(quarantine_replay(spark, data_dir, target_dir)) == EXPECTED

    warehouse = Warehouse(spark, target_dir)
    rejected_df = warehouse.staging.fixes.read().filter("reasons IS NOT NULL")
    assert values(rejected_df, "entity", "fix_id", "reasons.rule") == [
        ("customers", 2, ["already_processed"]),
        ("customers", 3, ["unknown_row"]),
        ("customers", 4, ["already_withdrawn"]),
        ("order_lines", 3, ["unreadable"]),
        ("orders", 1, ["later_fix"]),
        ("orders", 2, ["too_long"]),
        ("orders", 4, ["already_processed"]),
    ]
    versions_df = warehouse.staging.read("orders").filter("row_id = 2")
    assert values(versions_df, "source", "order_date") == [
        ("CSV", "soon"),
        ("FIX", "2026-01-15"),
    ]

    facts_before = values(warehouse.facts.read())
    fixes_df = read_table(spark, data_dir, "fix_orders")
    load_corrections(
        warehouse, {"orders": fixes_df.filter("round_no = 2")}, Load("fixes-2")
    )
    assert values(warehouse.facts.read()) == facts_before
    with pytest.raises(ValueError, match="new name"):
        load_corrections(warehouse, {"orders": fixes_df}, Load("fixes-2"))


def test_corrections_survive_interruption_before_being_applied(
    spark, tmp_path, monkeypatch
):
    def fail_on_second_round(
        staging, delivery, original_mark_pending=StagingArea.mark_pending
    ):
        if delivery.name == "fixes-2":
            raise InterruptedError
        original_mark_pending(staging, delivery)

    data_dir = write_data_dir(tmp_path, **TABLES)
    target_dir = str(tmp_path / "warehouse")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagingArea, "mark_pending", fail_on_second_round)
        quarantine_replay(spark, data_dir, target_dir)
    assert values(quarantine_replay(spark, data_dir, target_dir)) == EXPECTED


def test_sample_results_match_sequential_replay(spark, odd_sample):
    expected = list(SequentialReplay(odd_sample).outcomes())
    assert values(quarantine_replay(spark, odd_sample)) == expected


def test_retired_rows_are_broadcast_at_most_once_per_feed(spark, tmp_path):
    data_dir = write_data_dir(
        tmp_path / "data",
        feed_customers=[customer(str(customer_id)) for customer_id in range(1, 52)],
        fix_customers=[fix(1, row_id) for row_id in range(1, 51)],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).start_from(data_dir)
    list(BatchStore(warehouse.staging, read_feeds(spark, data_dir)).stage_in_turn())
    with logged(spark, tmp_path) as event_log:
        load_corrections(
            warehouse,
            {"customers": read_table(spark, data_dir, "fix_customers")},
            Load(),
        )
    assert values(warehouse.customers.read(), "customer_id") == [(51,)]
    assert sum(event_log.broadcast_rows("retires")) <= 50
