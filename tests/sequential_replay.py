"""Reference implementation of strict loading with corrections.

Fixes are applied one at a time, and each load runs in DuckDB SQL.
"""

from collections import Counter
from collections.abc import Iterator

import duckdb
import pyarrow.parquet as pq

from tests.builders import arrow_table
from tillstar.datasets import SCHEMAS, table_path
from tillstar.quality.expected_sql import FEED_CTES, amount
from tillstar.warehouse.expected_sql import SINGLE_RUN_CTES, STRICT_RUNS

ENTITIES = ("customers", "products", "orders", "order_lines")

_PRICED_RUN_SQL = SINGLE_RUN_CTES.replace(
    "FROM staged_order_lines line",
    f"""FROM (SELECT * REPLACE (coalesce({amount("stated")}, unit_price) AS unit_price)
        FROM staged_order_lines LEFT JOIN prices USING (row_id)) line""",
)
_NEXT_STAR_SQL = {
    "dw_category": "SELECT category_key, category_name FROM all_categories",
    "dw_customer": "SELECT customer_key, customer_id FROM all_customers",
    "dw_product": "SELECT product_key, product_id, category FROM all_products",
    "dw_fact": """SELECT order_id, customer_key, product_key, category_key, unit_price, line_total
        FROM (FROM dw_fact UNION ALL BY NAME FROM pairs WHERE reason IS NULL)""",
}
_STAR_ROW_COUNTS_SQL = """SELECT (SELECT count(*) FROM dw_category), (SELECT count(*) FROM dw_customer),
    (SELECT count(*) FROM dw_product), count(*), sum(line_total), sum(unit_price) FROM dw_fact"""


class SequentialReplay:
    def __init__(self, data_dir: str):
        self.tables = {
            name: pq.read_table(table_path(data_dir, name)) for name in SCHEMAS
        }
        self.db = duckdb.connect()
        for name in _NEXT_STAR_SQL:
            self.db.register(name, self.tables[name])
        self.pending, self.closed = {}, set()

    def outcomes(self) -> Iterator[tuple]:
        rows = self._read("feed", "row_id")
        fixes = self._read("fix", "fix_id")
        staged_keys = self._stageable(rows)
        valid_fix_keys = self._stageable(fixes)
        for batch_id in sorted({row["batch_id"] for row in rows.values()}):
            self.pending |= {
                key: rows[key]
                for key in staged_keys
                if rows[key]["batch_id"] == batch_id
            }
            self._run()
        for round_no in sorted({fix["round_no"] for fix in fixes.values()}):
            round_fix_keys = sorted(
                key for key, fix in fixes.items() if fix["round_no"] == round_no
            )
            counts = Counter()
            for row_key, fix_key in {
                (key[0], fixes[key]["row_id"]): key for key in round_fix_keys
            }.items():
                if row_key not in rows or row_key in self.closed:
                    continue
                if fixes[fix_key]["withdraw"]:
                    counts["withdrawn"] += 1
                    self.closed.add(row_key)
                    self.pending.pop(row_key, None)
                elif fix_key in valid_fix_keys:
                    counts["replaced"] += 1
                    self.pending[row_key] = fixes[fix_key]
                else:
                    counts["refused"] += 1
            outcome_counts = [
                counts[outcome] for outcome in ("replaced", "withdrawn", "refused")
            ]
            committed, (star_totals,) = (
                self._run(),
                self.db.sql(_STAR_ROW_COUNTS_SQL).fetchall(),
            )
            yield round_no, *outcome_counts, len(round_fix_keys) - sum(
                outcome_counts
            ), committed, *star_totals

    def _read(self, table_prefix: str, key_column: str) -> dict[tuple, dict]:
        tables = {
            entity: self.tables[f"{table_prefix}_{entity}"].to_pylist()
            for entity in ENTITIES
        }
        return {
            (entity, row[key_column]): row
            for entity, rows in tables.items()
            for row in rows
        }

    def _offer(self, rows: dict[tuple, dict]) -> None:
        """Register `rows` as the DuckDB feed tables, all in a single batch."""
        feeds = {entity: [] for entity in ENTITIES}
        for (entity, row_id), row in rows.items():
            feeds[entity].append(row | {"row_id": row_id, "batch_id": 1})
        for entity, entity_rows in feeds.items():
            self.db.register(
                f"feed_{entity}", arrow_table(f"feed_{entity}", entity_rows)
            )
        unit_prices = arrow_table("fix_order_lines", feeds["order_lines"]).select(
            ["row_id", "unit_price"]
        )
        self.db.register("prices", unit_prices.rename_columns(["row_id", "stated"]))

    def _stageable(self, rows: dict[tuple, dict]) -> set[tuple]:
        self._offer(rows)
        staged_sql = " UNION ".join(
            f"SELECT '{entity}', row_id FROM staged_{entity}" for entity in ENTITIES
        )
        invalid_price_sql = f"""SELECT 'order_lines', row_id FROM prices
            WHERE stated <> '' AND ({amount("stated")} >= 0) IS NOT TRUE"""
        return set(
            self.db.sql(
                f"WITH {FEED_CTES} {staged_sql} EXCEPT {invalid_price_sql}"
            ).fetchall()
        )

    def _run(self) -> bool:
        self._offer(self.pending)
        if not all(
            committed for _, committed, *_ in self.db.sql(STRICT_RUNS).fetchall()
        ):
            return False
        star_tables = {
            name: self.db.sql(f"WITH {_PRICED_RUN_SQL} {query}").to_arrow_table()
            for name, query in _NEXT_STAR_SQL.items()
        }
        for name, table in star_tables.items():
            self.db.register(name, table)
        self.closed |= self.pending.keys()
        self.pending = {}
        return True
