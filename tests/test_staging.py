from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import NOON, customer, write_data_dir, line, product
from tests.comparison import values
from tillstar.operators.frames import local_frame
from tillstar.quality.feeds import CUSTOMERS, PRODUCTS, read_feeds, validate_feeds
from tillstar.staging.area import StagingArea
from tillstar.storage.tables import Load


@pytest.fixture
def area(spark, tmp_path) -> StagingArea:
    return StagingArea(spark, str(tmp_path / "staging"))


def test_rows_are_staged_as_normalized_strings_or_quarantined_with_reasons(
    spark, area, tmp_path
):
    data_dir = write_data_dir(
        tmp_path,
        feed_customers=[customer("1", phone="5" * 101)],
        feed_products=[product(" 0", product_name="", category=None, price="1,50")],
        feed_order_lines=[line("007", "+2.0", quantity=" 2", total_price="2.005")] * 2,
    )
    valid, invalid = validate_feeds(read_feeds(spark, data_dir))
    area.stage(valid, Load("first", NOON), invalid)

    columns = (
        "order_id",
        "product_id",
        "total_price",
        "unit_price",
        "source",
        "loaded_at",
    )
    lines = values(area.read("order_lines"), *columns)
    assert lines == [("7", "2", "2.01", "1.01", "CSV", NOON)] * 2
    invalid_customer, invalid = values(
        area.quarantine.read(), "entity", "reasons", "record"
    )
    assert invalid_customer[:2] == ("customers", [("phone", "too_long")])
    assert dict(invalid[1]) == {
        "product_id": "out_of_range",
        "product_name": "too_short",
        "category": "missing",
        "price": "unreadable",
    }
    assert [invalid[2][name] for name in PRODUCTS.names] == [
        " 0",
        "",
        None,
        "1,50",
        "5",
    ]


def test_deliveries_are_pending_until_processed_and_load_ids_are_unique(
    spark, area, tmp_path
):
    data_dir = write_data_dir(tmp_path, feed_customers=[customer("1"), customer("1")])
    valid = {"customers": CUSTOMERS.valid(CUSTOMERS.read(spark, data_dir))}
    for name in ("a", "b", "b"):
        area.stage(valid, Load(name))
    assert area.pending_deliveries() == ["a", "b"]
    area.mark_processed(["a"])

    reopened = StagingArea(spark, str(tmp_path / "staging"))
    assert reopened.pending_deliveries() == ["b"]
    staged_df = reopened.read("customers")
    assert (
        values(staged_df, "delivery", "processed")
        == [("a", True)] * 2 + [("b", False)] * 2
    )
    assert staged_df.select("load_id").distinct().count() == 4


def test_partially_written_delivery_is_not_pending(spark, area, tmp_path):
    data_dir = write_data_dir(
        tmp_path, feed_customers=[customer("1")], feed_products=[product("1")]
    )
    valid, _ = validate_feeds(read_feeds(spark, data_dir, [CUSTOMERS, PRODUCTS]))
    failing = valid | {
        "products": valid["products"].withColumn("stock", F.raise_error("lost"))
    }
    with pytest.raises(PySparkException):
        area.stage(failing, Load("a"))
    assert area.pending_deliveries() == []
    area.stage(valid, Load("a"))
    assert area.read("customers").count() == area.read("products").count() == 1


def test_arbitrary_table_can_be_conformed_to_feed_schema(spark, area):
    rows = [(7, 8, "Kite", Decimal("1.5")), (9, 9, None, Decimal(2))]
    schema = "product_id int, ProductID int, ProductName string, Price decimal(3,1)"
    source_df = local_frame(spark, rows, schema)
    load = Load()
    raw_df = PRODUCTS.conform(source_df, F.col("product_id"), "catalog.sql", load)
    area.stage({"products": PRODUCTS.valid(raw_df)}, load, source="SQL")
    staged = values(area.read("products"), *PRODUCTS.names, "source", "source_file")
    assert staged == [("7", "Kite", "", "1.50", "0", "SQL", "catalog.sql")]
