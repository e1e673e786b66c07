"""Synthetic, deliberately corrupted test rows that cover the boundary cases of every rule."""

from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    NOON,
    arrow_table,
    customer,
    fact_row,
    line,
    order,
    product,
    api_response,
    stored_category,
    stored_customer,
    stored_product,
)
from tillstar.datasets import SCHEMAS, table_path

# Starting key for each table's edge-case rows, well above the keys in the sample data.
KEY = 10**15

MAX_LONG = str(2**63 - 1)
SPECIAL_CHARS_TEXT = ' a,"b" \\ é\r\n😀\t'
WEEK = timedelta(days=7)

_USER = {"id": 1, "name": "", "username": "ana", "email": " TWIN@shop.example"}
_COMMENT = {"id": 1, "postId": -5, "name": "", "email": "", "body": SPECIAL_CHARS_TEXT}

EDGE_CASE_ROWS = {
    "feed_customers": [
        *(
            customer(text)
            for text in (None, "", "0", "-1", "7.5", "1e3", "７", str(2**63))
        ),
        customer(MAX_LONG, first_name=" ", last_name=SPECIAL_CHARS_TEXT, segment=""),
        customer("900001", first_name=None, last_name="", email=None),
        customer("900001", first_name="x" * 100, last_name="y" * 100),
        customer("+0900001.00", phone="5" * 51),
        customer("900001", phone="5" * 51, city="ALBA  "),
        customer("900002", batch_id=3, city="Bruma"),
        customer("900002", batch_id=2, received_at=NOON - WEEK),
        customer("900002", batch_id=4, received_at=NOON + WEEK),
        customer("900003", first_name="😀" * 100),
        customer("900004", segment="s" * 51),
        customer("900010", email="twin@shop.example", received_at=datetime(1969, 1, 1)),
    ],
    "feed_products": [
        *(
            product("900001", price=text)
            for text in (None, "", "-0.005", ".5", "1e2", "1" * 17)
        ),
        product("900001", price="99999999.995"),
        product("900001", price="-0.004", stock="2147483648"),
        product("900001", price="1.005", category="\xa0Toys\t"),
        product("900002", category=" "),
        product("900003", category="Kites", batch_id=3),
        product(
            "900004",
            category=" KITES ",
            product_name=SPECIAL_CHARS_TEXT,
            stock=MAX_LONG,
        ),
        product("900005", category=" " + "c" * 100),
        product("900006", price="9" * 16, product_name="#1"),
        product("900007", category="Late shelf", batch_id=2),
        product("900010", product_name="KITE ", price="10.01"),
    ],
    "feed_orders": [
        order(None, None, order_date=None, status=None),
        order("900001", "899999"),
        order("900001", "900003", order_date="\t12/31/2026 ", status=""),
        order("900001", "900003", order_date="20230101", status="SHIPPED "),
        *(
            order("900002", "900003", order_date=text)
            for text in (
                "2026-02-29",
                "0000-01-01",
                "2026-1-5",
                "0001-01-01",
                "9999-12-31",
            )
        ),
        order("900003", "900002"),
        order("900004", "900010", status="😀" * 50),
        order("900004", "900010", status="late" + " " * 47),
        order("900004", "900010", batch_id=2, received_at=datetime(2026, 3, 8, 2, 30)),
        order("900005", "900003", received_at=datetime(1970, 1, 1)),
    ],
    "feed_order_lines": [
        line("900001", "900001", quantity="2", total_price="2.01"),
        line("900001", "900001", quantity="2", total_price="2.01"),
        line("900001", "900001", batch_id=2),
        line("900001", "900002"),
        line("900001", "900003", received_at=NOON + WEEK),
        line("900001", "900004", received_at=NOON + WEEK + timedelta(microseconds=1)),
        line("900001", "900006", quantity=MAX_LONG, total_price="9" * 16),
        line("900001", "900010", quantity="2147483648"),
        line("900001", "900010", quantity="1000", total_price="10000000000"),
        line("900001", "900010", total_price="100000000"),
        line(
            "900001",
            "900010",
            quantity="2147483647",
            total_price="9999999999.99",
            batch_id=3,
        ),
        line("900002", "900001", received_at=NOON - timedelta(seconds=1.5)),
        line("900003", "900001"),
        line("900004", "900010"),
        line("900004", "900011", received_at=datetime(2026, 3, 8, 3, 15)),
        line("900005", "900001", received_at=datetime(1969, 12, 31)),
        line("899999", "899999", total_price="0"),
    ],
    "api_responses": [
        *(
            api_response(KEY + offset, "/odd\\bodies", body)
            for offset, body in enumerate(
                (
                    None,
                    "",
                    "null",
                    "[]",
                    " [ {} ] ",
                    "[{}] x",
                    "[{}]]",
                    "[null]",
                    '["{}"]',
                    "{}",
                )
            )
        ),
        api_response(KEY, "/users", [_USER], attempt=0),
        api_response(KEY, "/users", [_USER], attempt=4),
        api_response(
            KEY + 1,
            "/users",
            [_USER | {"id": -(2**63)}, _USER | {"id": 2**63}],
            attempt=3,
        ),
        api_response(KEY + 1, "/users", [], attempt=3),
        api_response(
            KEY + 2, "/users", [_USER | {"id": True}, _USER | {"phone": False}, _USER]
        ),
        api_response(
            KEY,
            "/posts",
            [{"id": "-5.0", "user_id": 1, "title": "", "body": SPECIAL_CHARS_TEXT}],
        ),
        api_response(
            KEY, "/comments", [_COMMENT, _COMMENT | {"postId": None, "post_id": 3}]
        ),
        api_response(
            KEY + 1,
            "/comments",
            [_COMMENT | {"name": "😀" * size} for size in (500, 501)],
        ),
    ],
    "dw_category": [
        stored_category("TOYS "),
        stored_category("Toys"),
        stored_category("Refunds"),
    ],
    "dw_customer": [
        stored_customer(900010, email="Twin@shop.example ", phone="(999) 000-1"),
        stored_customer(900010, full_name="ANA SOL ", phone="9990001", country=""),
        stored_customer(
            900011,
            full_name="ana sol",
            email="twin@shop.example",
            city=SPECIAL_CHARS_TEXT,
        ),
    ],
    "dw_product": [
        stored_product(900010),
        stored_product(900010, category="", price=Decimal(-1)),
        stored_product(900011, category="Late shelf", product_name=""),
    ],
    "dw_fact": [
        *(fact_row(1, date_key=key) for key in (-(2**31), 0, 1461, 1462, 2**31 - 1)),
        fact_row(2, customer_key=-1, product_key=-1, category_key=-1),
        fact_row(
            900004,
            "9999999999.99",
            customer_key=KEY,
            product_key=KEY,
            quantity=2**31 - 1,
        ),
        fact_row(
            900004,
            "9999999999.99",
            customer_key=KEY + 2,
            product_key=KEY,
            quantity=2**31 - 1,
        ),
        fact_row(
            3,
            "9999999999.99",
            customer_key=KEY + 1,
            category_key=KEY + 1,
            order_status="",
        ),
        *(
            fact_row(4, total, category_key=KEY + 2, quantity=-1)
            for total in ("-0.01", "-0.01", "0")
        ),
    ],
}

EDGE_CASE_FILES = {
    "a+b [1] 100%.csv": ["x,x,", "1,2,3", "", '"",NULL,""""', "1,2"],
    "back\\slash orders.csv": ["\ufeffStatus,order_id,OrderID", "new,1,2"],
    "_products.csv": [
        '"ProductID",ProductName,Category,Price,Stock',
        '900001,"a\n\n""b""",x,1,1',
    ],
    "more orders.csv": ["OrderID,Note,Note,Price", "1,a,b,2"],
    "ORDERS.CSV": ["OrderID", "1"],
    "ñ.csv": ["one", '""', " "],
}


def write_with_edge_cases(sample_dir: str, output_dir: Path) -> str:
    """Copy the sample tables to `output_dir`, appending the edge-case rows."""
    csv_records = [
        {"file_name": name, "record_no": 10 * index - 5, "record_text": text}
        for name, texts in EDGE_CASE_FILES.items()
        for index, text in enumerate(texts)
    ]
    rows_by_table = EDGE_CASE_ROWS | {"csv_records": csv_records}
    for name in SCHEMAS:
        edge_cases = arrow_table(name, rows_by_table.get(name, []), KEY)
        combined = pa.concat_tables(
            [
                pq.read_table(table_path(sample_dir, name)).cast(edge_cases.schema),
                edge_cases,
            ]
        )
        pq.write_table(combined, table_path(str(output_dir), name))
    return str(output_dir)
