from tests.builders import customer, write_data_dir, line, order, product
from tests.comparison import values
from tillstar.normalized.jobs import load_normalized
from tillstar.normalized.store import NormalizedStore


def test_keeps_first_valid_row_per_key_and_never_updates_existing_rows(spark, tmp_path):
    target = str(tmp_path / "store")
    too_long = "5" * 51
    first_batch_dir = write_data_dir(
        tmp_path / "first",
        feed_customers=[
            customer("1"),
            *(customer(customer_id, phone=too_long) for customer_id in "12"),
        ],
        feed_products=[product("1", category="\tToys"), product("2", category=" ")],
        feed_orders=[
            order("1", "9"),
            order("1", "1"),
            order("1", "1", status="Lost"),
            order("2", "2"),
        ],
        feed_order_lines=[
            line("1", "1"),
            line("1", "1"),
            line("1", "2"),
            line("2", "1"),
        ],
    )
    assert values(load_normalized(spark, first_batch_dir, target)) == [
        ("categories", 1, 1, 0, 0),
        ("customers", 3, 1, 1, 1),
        ("order_lines", 4, 1, 1, 2),
        ("orders", 4, 1, 1, 2),
        ("products", 2, 1, 0, 1),
    ]
    store = NormalizedStore(spark, target)
    assert values(store.quarantine.read(), "entity", "row_id", "reasons") == [
        ("customers", 3, [("phone", "too_long")]),
        ("order_lines", 3, [("product_id", "unknown_parent")]),
        ("order_lines", 4, [("order_id", "unknown_parent")]),
        ("orders", 1, [("customer_id", "unknown_parent")]),
        ("orders", 4, [("customer_id", "unknown_parent")]),
        ("products", 2, [("category", "missing")]),
    ]
    before = {name: values(table.read()) for name, table in store.tables.items()}
    assert (
        values(load_normalized(spark, first_batch_dir, target), "inserted")
        == [(0,)] * 5
    )

    second_batch_dir = write_data_dir(
        tmp_path / "second",
        feed_customers=[customer("1", city="Bruma")],
        feed_products=[product("2", category="Audio"), product("3", category="TOYS")],
        feed_orders=[order("1", "9", order_date="soon")],
        feed_order_lines=[line("1", "2"), line("1", "1", quantity="5")],
    )
    assert (
        values(load_normalized(spark, second_batch_dir, target), "rejected")
        == [(0,)] * 5
    )
    after = {name: table.read() for name, table in store.tables.items()}
    assert all(values(after[name])[0] == rows[0] for name, rows in before.items())
    categories = values(after["categories"], "category_id", "category_name")
    assert categories == [(1, "Toys"), (2, "Audio")]
    assert values(after["products"], "product_id", "category_id") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert values(after["order_lines"], "product_id", "quantity") == [(1, 1), (2, 1)]
