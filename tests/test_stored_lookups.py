"""Test lookups against existing dimension tables during batch loads."""

import os

from tests.builders import (
    customer,
    write_data_dir,
    line,
    order,
    stored_category,
    stored_customer,
    stored_product,
)
from tests.comparison import values
from tests.event_log import logged
from tillstar.datasets import table_path
from tillstar.quality.feeds import read_feeds
from tillstar.warehouse.loader import load_batches
from tillstar.warehouse.star import Warehouse


def test_large_dimension_ids_are_not_broadcast(spark, tmp_path, configure):
    data_dir = write_data_dir(
        tmp_path / "data",
        dw_category=[stored_category("Toys")],
        dw_product=[stored_product(1)],
        dw_customer=[stored_customer(customer_id) for customer_id in range(1, 5001)],
        feed_customers=[customer("7"), customer("9000")],
        feed_orders=[order("1", "7"), order("2", "9000"), order("3", "9001")],
        feed_order_lines=[line("1", "1"), line("2", "1"), line("3", "1")],
    )
    broadcast_threshold = os.path.getsize(table_path(data_dir, "dw_customer")) // 2
    configure({"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)})
    warehouse = Warehouse(spark, str(tmp_path / "warehouse")).start_from(data_dir)
    with logged(spark, tmp_path) as log:
        load_batches(warehouse, read_feeds(spark, data_dir))
    assert values(warehouse.facts.read(), "order_id", "customer_key") == [
        (1, 7),
        (2, 5001),
    ]
    assert max(log.broadcast_rows("customer_id")) < 5000
