"""DuckDB SQL for the output of the normalised loads, used as expected test results."""

from tillstar.quality.expected_sql import FEED_CTES

_SPACE = r"[\t-\r\x{85}\p{Z}]+"


def _stored_cte(table: str, key: str) -> str:
    return f"""stored_{table} AS (
    FROM offered_{table} WHERE acceptable
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_id) = 1)"""


def _load_summary_sql(table: str, key: str) -> str:
    return f"""
SELECT '{table}' AS table_name, count(*) AS offered,
    count(*) FILTER (offer.row_id = winner.row_id) AS inserted,
    count(*) FILTER (offer.row_id > winner.row_id) AS skipped,
    count(*) FILTER (winner.row_id IS NULL OR offer.row_id < winner.row_id) AS rejected
FROM offered_{table} offer LEFT JOIN stored_{table} winner USING ({key})"""


# Common table expressions: violations, offered_* (with `acceptable`) and stored_*.
NORMALIZED_TABLES = f"""
named_products AS (
    SELECT *, regexp_replace(category, '^{_SPACE}|{_SPACE}$', '', 'g') AS category_name,
        lower(category_name) AS folded
    FROM valid_products),
violations AS (
    SELECT feed, row_id, found[1] AS field, found[2] AS rule
    FROM (
        SELECT 'feed_customers' AS feed, row_id, unnest([
            if(length(first_name) > 100, ['first_name', 'too_long'], NULL),
            if(length(last_name) > 100, ['last_name', 'too_long'], NULL),
            if(length(email) > 200, ['email', 'too_long'], NULL),
            if(length(phone) > 50, ['phone', 'too_long'], NULL),
            if(length(city) > 100, ['city', 'too_long'], NULL),
            if(length(country) > 100, ['country', 'too_long'], NULL),
            if(length(segment) > 50, ['segment', 'too_long'], NULL)]) AS found
        FROM valid_customers
        UNION ALL SELECT 'feed_products', row_id, unnest([
            if(length(product_name) > 200, ['product_name', 'too_long'], NULL),
            if(length(category_name) > 100, ['category', 'too_long'], NULL),
            if(category_name = '', ['category', 'missing'], NULL),
            if(price >= 100000000, ['price', 'overflow'], NULL),
            if(stock > 2147483647, ['stock', 'overflow'], NULL)])
        FROM named_products
        UNION ALL SELECT 'feed_orders', row_id, unnest([
            if(order_day IS NULL, ['order_date', 'bad_date'], NULL),
            if(length(status) > 50, ['status', 'too_long'], NULL)])
        FROM valid_orders
        UNION ALL SELECT 'feed_order_lines', row_id, unnest([
            if(quantity > 2147483647, ['quantity', 'overflow'], NULL),
            if(total_price >= 10000000000, ['total_price', 'overflow'], NULL),
            if(unit_price >= 100000000, ['unit_price', 'overflow'], NULL)])
        FROM valid_order_lines)
    WHERE found IS NOT NULL),
offered_customers AS (
    SELECT *, row_id NOT IN (SELECT row_id FROM violations WHERE feed = 'feed_customers')
        AS acceptable
    FROM valid_customers),
{_stored_cte("customers", "customer_id")},
offered_categories AS (
    SELECT *, length(category_name) <= 100 AS acceptable
    FROM named_products WHERE category_name <> ''),
{_stored_cte("categories", "folded")},
offered_products AS (
    SELECT *, row_id NOT IN (SELECT row_id FROM violations WHERE feed = 'feed_products')
        AS acceptable
    FROM named_products),
{_stored_cte("products", "product_id")},
offered_orders AS (
    SELECT *, row_id NOT IN (SELECT row_id FROM violations WHERE feed = 'feed_orders')
        AND customer_id IN (SELECT customer_id FROM stored_customers) AS acceptable
    FROM valid_orders),
{_stored_cte("orders", "order_id")},
offered_order_lines AS (
    SELECT *, row_id NOT IN (SELECT row_id FROM violations WHERE feed = 'feed_order_lines')
        AND order_id IN (SELECT order_id FROM stored_orders)
        AND product_id IN (SELECT product_id FROM stored_products) AS acceptable
    FROM valid_order_lines),
{_stored_cte("order_lines", "order_id, product_id")},
category_ids AS (
    SELECT folded, row_number() OVER (ORDER BY row_id) AS category_id FROM stored_categories)"""

_WITH_CLAUSE = f"WITH {FEED_CTES}, {NORMALIZED_TABLES}"

STORED_CUSTOMERS = f"""{_WITH_CLAUSE}
SELECT customer_id, first_name, last_name, email, phone, city, country, segment, true AS active,
    row_id
FROM stored_customers"""

STORED_CATEGORIES = f"""{_WITH_CLAUSE}
SELECT category_id, category_name, NULL::VARCHAR AS description, row_id AS first_row_id
FROM stored_categories JOIN category_ids USING (folded)"""

STORED_PRODUCTS = f"""{_WITH_CLAUSE}
SELECT product_id, product_name, category_id, price::DECIMAL(10,2) AS price, stock::INT AS stock,
    'Activo' AS status, row_id
FROM stored_products JOIN category_ids USING (folded)"""

STORED_ORDERS = f"""{_WITH_CLAUSE}
SELECT order_id, customer_id, order_day AS order_date, status, row_id FROM stored_orders"""

STORED_ORDER_LINES = f"""{_WITH_CLAUSE}
SELECT order_id, product_id, quantity::INT AS quantity, unit_price::DECIMAL(10,2) AS unit_price,
    total_price::DECIMAL(12,2) AS line_total, row_id
FROM stored_order_lines"""

LOAD_SUMMARY = f"""{_WITH_CLAUSE}
{_load_summary_sql("customers", "customer_id")}
UNION ALL {_load_summary_sql("categories", "folded")}
UNION ALL {_load_summary_sql("products", "product_id")}
UNION ALL {_load_summary_sql("orders", "order_id")}
UNION ALL {_load_summary_sql("order_lines", "order_id, product_id")}"""

VIOLATIONS = f"{_WITH_CLAUSE} SELECT * FROM violations"
