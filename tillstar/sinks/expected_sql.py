"""Expected export job results as DuckDB SQL, used as the reference in tests."""

from tillstar.quality.expected_sql import FEED_CTES

EXPORTED_CUSTOMERS = """
SELECT * REPLACE (registered_on::VARCHAR AS registered_on,
    strftime(loaded_at, '%Y-%m-%dT%H:%M:%S.%f') AS loaded_at)
FROM dw_customer"""

EXPORTED_PRODUCTS = """
SELECT row_id, coalesce(product_id, '') AS product_id, coalesce(product_name, '') AS product_name,
    coalesce(category, '') AS category, coalesce(price, '') AS price, coalesce(stock, '') AS stock
FROM feed_products"""

EXPORTED_ORDERS = r"""
SELECT row_id, order_id, customer_id, order_date, status,
    'csv_' || translate(source_file, '/\', '__') AS export_group
FROM feed_orders"""

APPENDED_ORDERS = f"""WITH {FEED_CTES}
SELECT row_id, order_id, customer_id, order_date, status FROM staged_orders"""
