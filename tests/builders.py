"""Builders for test rows and data directories. All names, addresses and numbers are fictitious."""

import json
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillstar.datasets import SCHEMAS, table_path
from tillstar.operators.frames import parse_schema

NOON = datetime(2026, 1, 15, 12)


def _feed_row(source_file: str, fields: dict, overrides: dict) -> dict:
    return (
        {"batch_id": 1, "received_at": NOON, "source_file": source_file}
        | fields
        | overrides
    )


def customer(customer_id: str | None, **overrides) -> dict:
    identity = {"first_name": "Ana", "last_name": "Sol", "email": "ana@shop.example"}
    contact = {"phone": "", "city": "Alba", "country": "Norland"}
    return _feed_row(
        "customers.csv", {"customer_id": customer_id, **identity, **contact}, overrides
    )


def product(product_id: str | None, **overrides) -> dict:
    fields = {
        "product_name": "Kite",
        "category": "Toys",
        "price": "10.00",
        "stock": "5",
    }
    return _feed_row("products.csv", {"product_id": product_id, **fields}, overrides)


def order(order_id: str | None, customer_id: str | None, **overrides) -> dict:
    fields = {
        "customer_id": customer_id,
        "order_date": "2026-01-15",
        "status": "Shipped",
    }
    return _feed_row("orders.csv", {"order_id": order_id, **fields}, overrides)


def line(order_id: str | None, product_id: str | None, **overrides) -> dict:
    fields = {"product_id": product_id, "quantity": "1", "total_price": "10.00"}
    return _feed_row("order_details.csv", {"order_id": order_id, **fields}, overrides)


def api_response(
    fetch_id: int, endpoint: str, body: list | str | None, **overrides
) -> dict:
    payload = json.dumps(body) if isinstance(body, list) else body
    response = {"attempt": 1, "fetched_at": NOON, "http_status": 200, "body": payload}
    return {"fetch_id": fetch_id, "endpoint": endpoint, **response} | overrides


def stored_category(name: str, **overrides) -> dict:
    return {"category_name": name, "loaded_at": NOON} | overrides


def stored_customer(customer_id: int, **overrides) -> dict:
    fields = {
        "full_name": "Ana Sol",
        "segment": "General",
        "active": True,
        "loaded_at": NOON,
    }
    return {"customer_id": customer_id, **fields} | overrides


def stored_product(product_id: int, **overrides) -> dict:
    fields = {
        "product_name": "Kite",
        "category": "Toys",
        "price": Decimal(10),
        "status": "Activo",
    }
    return {"product_id": product_id, "loaded_at": NOON, **fields} | overrides


def fact_row(order_id: int, line_total: str = "10.00", **overrides) -> dict:
    keys = {"customer_key": 1, "product_key": 1, "date_key": 1, "category_key": 1}
    measures = {
        "quantity": 1,
        "unit_price": Decimal(10),
        "line_total": Decimal(line_total),
    }
    metadata = {"order_status": "Shipped", "loaded_at": NOON}
    return {"order_id": order_id, **keys, **measures, **metadata} | overrides


def arrow_table(table_name: str, rows: list[dict], first_key: int = 1) -> pa.Table:
    """Build an Arrow table with the named schema. The first column defaults to a sequential key."""
    schema = to_arrow_schema(parse_schema(SCHEMAS[table_name]))
    keyed_rows = [
        {schema.names[0]: key} | row for key, row in enumerate(rows, first_key)
    ]
    return pa.Table.from_pylist(keyed_rows, schema)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Tables that are not provided are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.pop(name, [])), table_path(str(data_dir), name)
        )
    assert not tables
    return str(data_dir)
