"""DuckDB reference queries that give the tests the expected output of the staging jobs."""

from tillstar.quality.expected_sql import FEED_CTES, RESOURCE_CTES


def _staging_counts_sql(entity: str, source: str, id_column: str) -> str:
    return f"""
SELECT '{entity}' AS table_name, '{source}' AS source,
    (SELECT count(*) FROM valid_{entity}) AS offered, count(*) AS staged,
    (SELECT count(*) FROM valid_{entity}) - count(*) AS refused,
    count(DISTINCT {id_column}) AS distinct_ids
FROM staged_{entity}"""


STAGING_COUNTS = f"""WITH {FEED_CTES}, {RESOURCE_CTES}
{_staging_counts_sql("customers", "CSV", "customer_id")}
UNION ALL {_staging_counts_sql("products", "CSV", "product_id")}
UNION ALL {_staging_counts_sql("orders", "CSV", "order_id")}
UNION ALL {_staging_counts_sql("order_lines", "CSV", "order_id")}
UNION ALL {_staging_counts_sql("comments", "API", "comment_id")}"""

STAGED_CUSTOMERS = f"""WITH {FEED_CTES}
SELECT row_id, customer_id::VARCHAR AS customer_id, first_name, last_name, email, phone, city,
    country, segment, 'CSV' AS source, false AS processed
FROM staged_customers"""

STAGED_PRODUCTS = f"""WITH {FEED_CTES}
SELECT row_id, product_id::VARCHAR AS product_id, product_name, category, price::VARCHAR AS price,
    stock::VARCHAR AS stock, 'CSV' AS source, false AS processed
FROM staged_products"""

STAGED_ORDERS = f"""WITH {FEED_CTES}
SELECT row_id, order_id::VARCHAR AS order_id, customer_id::VARCHAR AS customer_id, order_date,
    status, 'CSV' AS source, false AS processed
FROM staged_orders"""

STAGED_ORDER_LINES = f"""WITH {FEED_CTES}
SELECT row_id, order_id::VARCHAR AS order_id, product_id::VARCHAR AS product_id,
    quantity::VARCHAR AS quantity, total_price::VARCHAR AS total_price,
    unit_price::VARCHAR AS unit_price, 'CSV' AS source, false AS processed
FROM staged_order_lines"""

STAGED_COMMENTS = f"""WITH {RESOURCE_CTES}
SELECT fetch_id, item_no, comment_id::VARCHAR AS comment_id, post_id::VARCHAR AS post_id, name,
    email, body, 'API' AS source, false AS processed
FROM staged_comments"""
