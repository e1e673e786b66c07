"""Schemas and readers for a data directory's Parquet tables: raw feeds, corrections, warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillstar.storage import files

# Lineage columns of a feed row. `row_id` is unique within a feed and defines the read order.
LINEAGE_SCHEMA = (
    "row_id bigint, batch_id int, received_at timestamp_ntz, source_file string"
)
LINEAGE_COLUMNS = ("row_id", "batch_id", "received_at", "source_file")

# Leading columns of every correction table. Corrections arrive in numbered rounds.
_FIX_SCHEMA = "fix_id bigint, round_no int, row_id bigint, withdraw boolean"

_ENTITY_SCHEMAS = {
    "customers": """customer_id string, first_name string, last_name string, email string,
        phone string, city string, country string, segment string""",
    "products": """product_id string, product_name string, category string, price string,
        stock string""",
    "orders": "order_id string, customer_id string, order_date string, status string",
    "order_lines": "order_id string, product_id string, quantity string, total_price string",
}

SCHEMAS = {
    **{
        f"feed_{entity}": f"{LINEAGE_SCHEMA}, {fields}"
        for entity, fields in _ENTITY_SCHEMAS.items()
    },
    **{
        f"fix_{entity}": f"{_FIX_SCHEMA}, {fields}"
        for entity, fields in _ENTITY_SCHEMAS.items()
    },
    "fix_order_lines": f"{_FIX_SCHEMA}, {_ENTITY_SCHEMAS['order_lines']}, unit_price string",
    "csv_records": "file_name string, record_no bigint, record_text string",
    "api_responses": """response_id bigint, fetch_id bigint, endpoint string, attempt int,
        fetched_at timestamp_ntz, http_status int, body string""",
    "dw_category": """category_key bigint, category_name string, description string,
        loaded_at timestamp_ntz""",
    "dw_customer": """customer_key bigint, customer_id bigint, full_name string, email string,
        phone string, city string, country string, segment string, registered_on date,
        active boolean, loaded_at timestamp_ntz""",
    "dw_product": """product_key bigint, product_id bigint, product_name string, category string,
        price decimal(10,2), status string, loaded_at timestamp_ntz""",
    "dw_fact": """fact_key bigint, customer_key bigint, product_key bigint, date_key int,
        category_key bigint, quantity int, unit_price decimal(10,2), line_total decimal(12,2),
        order_id bigint, order_status string, loaded_at timestamp_ntz""",
}


def table_path(data_dir: str, name: str) -> str:
    return files.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        files.literal(table_path(data_dir, name))
    )
