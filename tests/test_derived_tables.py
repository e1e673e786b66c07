"""Tests for the tables maintained alongside the star schema: inventory, master customers and the sales mart."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.builders import write_data_dir, fact_row, product, stored_customer
from tests.comparison import values
from tillstar.storage.tables import Table
from tillstar.warehouse import jobs, mart
from tillstar.warehouse.people import MergedCustomers


def stock_snapshot(stock: int, month: int, day: int, row_id: int) -> dict:
    return product(
        "1", stock=str(stock), received_at=datetime(2026, month, day, 23), row_id=row_id
    )


def test_stock_is_carried_forward_and_closed_months_are_not_rewritten(spark, tmp_path):
    def update_inventory(name: str, *rows: dict) -> list[tuple]:
        data_dir = write_data_dir(tmp_path / name, feed_products=list(rows))
        snapshots_df = jobs.inventory_snapshot(spark, data_dir, str(tmp_path))
        return values(
            snapshots_df, "snapshot_date", "stock_value", "age_days", "stock_change"
        )

    closed_months = [(date(2026, 1, 31), 70, 0, None), (date(2026, 2, 28), 70, 28, 0)]
    first_run = update_inventory(
        "first",
        stock_snapshot(5, 1, 31, 1),
        stock_snapshot(7, 1, 31, 2),
        stock_snapshot(4, 3, 1, 3),
    )
    assert first_run == [*closed_months, (date(2026, 3, 31), 40, 30, -3)]
    second_run = update_inventory(
        "later",
        stock_snapshot(9, 1, 31, 4),
        stock_snapshot(2, 3, 30, 5),
        stock_snapshot(3, 4, 30, 6),
    )
    assert second_run == [
        *closed_months,
        (date(2026, 3, 31), 20, 1, -5),
        (date(2026, 4, 30), 30, 0, 1),
    ]
    assert update_inventory("nothing") == second_run
    assert (
        spark.read.parquet(str(tmp_path / "inventory"))
        .filter("month(snapshot_date) < 3")
        .count()
        == 2
    )


@pytest.mark.parametrize(
    "last_written", ["retired_customers", "merged_facts", "merged_customers"]
)
def test_rerun_after_interrupted_merge_produces_same_master_records(
    spark, tmp_path, monkeypatch, last_written
):
    def write_then_fail(table, *args, original_write=Table.write):
        original_write(table, *args)
        if table.path.endswith(last_written):
            raise InterruptedError

    customers = [
        stored_customer(10, email="a@shop.example", city="Alba", country=" "),
        stored_customer(20, email="A@shop.example ", phone="555-0100", city="Bruma"),
        stored_customer(30, email="none", phone="(555) 0100", city=" "),
        stored_customer(40, email="none"),
    ]
    facts = [fact_row(1, customer_key=key) for key in (1, 3, 3, 9)]
    data_dir = write_data_dir(tmp_path, dw_customer=customers, dw_fact=facts)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "write", write_then_fail)
        jobs.merge_duplicate_customers(spark, data_dir, data_dir)
    assert values(
        jobs.merge_duplicate_customers(spark, data_dir, data_dir).drop(
            "full_name", "segment"
        )
    ) == [
        (1, 10, "A@shop.example ", "(555) 0100", "Bruma", " ", 2, 2, 3, 30),
        (4, 40, "none", None, None, None, 0, 0, 0, 0),
    ]
    merged = MergedCustomers(spark, data_dir)
    assert values(merged.facts.read(), "fact_key", "customer_key") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 9),
    ]
    assert values(merged.retired.read(), "customer_id", "survivor_key") == [
        (20, 1),
        (30, 1),
    ]


def test_mart_republishes_selected_months_and_checks_control_totals(
    spark, tmp_path, monkeypatch
):
    def write_facts(total: str) -> str:
        facts = [fact_row(1, total, date_key=day) for day in (1, 32, 2**31 - 1)]
        return write_data_dir(tmp_path / total, dw_fact=facts)

    target_dir = str(tmp_path)
    jobs.publish_sales_mart(spark, write_facts("1"), target_dir)
    published_df = jobs.publish_sales_mart(
        spark, write_facts("2"), target_dir, months=[(2023, 2), (None, None)]
    )
    rows = values(published_df, "month", "line_total", "full_name")
    assert rows == [(None, 2, None), (1, 1, None), (2, 2, None)]
    assert (
        spark.read.parquet(
            str(Path(target_dir, "sales_mart", "year=2023", "month=1"))
        ).count()
        == 1
    )

    original_with_dimensions = mart._with_dimensions
    monkeypatch.setattr(
        mart,
        "_with_dimensions",
        lambda *args: original_with_dimensions(*args).filter("month = 2"),
    )
    with pytest.raises(mart.ControlTotalError):
        jobs.publish_sales_mart(spark, write_facts("3"), target_dir)
