"""DuckDB SQL queries that define the expected results of the warehouse jobs for the tests."""

from tillstar.normalized.expected_sql import NORMALIZED_TABLES
from tillstar.quality.expected_sql import FEED_CTES, integer
from tillstar.reports.expected_sql import DUPLICATE_GROUPS

_CUSTOMER_COLUMNS = "full_name, email, phone, city, country, segment"
_CUSTOMER_VERSION = (
    f"list_transform([{_CUSTOMER_COLUMNS}], lambda text: lower(rtrim(text, ' ')))"
)
_PRODUCT_COLUMNS = "product_name, category, price::VARCHAR"
_PRODUCT_VERSION = (
    f"list_transform([{_PRODUCT_COLUMNS}], lambda text: lower(rtrim(text, ' ')))"
)


def build_star_ctes(order_by: str) -> str:
    """Build the CTEs for a star schema load that keeps the first row per id by `order_by`.

    The CTEs include new_categories, new_customers, new_products and the validated line-order pairs.
    A pair's `known_from` is the latest batch that inserted one of its dimension rows. New surrogate
    keys do not collide with keys referenced by existing facts.
    """

    def max_key_sql(entity: str) -> str:
        fact_keys_sql = f"SELECT {entity}_key FROM dw_fact"
        used_keys_sql = (
            f"SELECT {entity}_key AS taken FROM dw_{entity} UNION ALL {fact_keys_sql}"
        )
        return f"(SELECT coalesce(max(taken), 0) FROM ({used_keys_sql}))"

    return f"""{FEED_CTES},
clean_customers AS (
    SELECT *, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name
    FROM staged_customers),
clean_products AS (
    SELECT * REPLACE (trim(product_name, ' ') AS product_name, trim(category, ' ') AS category)
    FROM staged_products),
customer_candidates AS (
    FROM clean_customers ANTI JOIN dw_customer USING (customer_id) WHERE length(full_name) <= 200),
product_candidates AS (
    FROM clean_products ANTI JOIN dw_product USING (product_id) WHERE price < 100000000),
new_categories AS (
    SELECT lower(category) AS folded, min(category) AS category_name, min(batch_id) AS batch_id
    FROM clean_products
    WHERE category <> ''
        AND folded NOT IN (SELECT lower(rtrim(category_name, ' ')) FROM dw_category)
    GROUP BY folded),
new_customers AS (
    FROM customer_candidates
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {order_by}) = 1),
new_products AS (
    FROM product_candidates
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {order_by}) = 1),
all_categories AS (
    SELECT *, lower(rtrim(category_name, ' ')) AS folded FROM dw_category
    UNION ALL BY NAME
    SELECT *, {max_key_sql("category")}
        + row_number() OVER (ORDER BY folded) AS category_key
    FROM new_categories),
all_customers AS (
    FROM dw_customer UNION ALL BY NAME
    SELECT *, {max_key_sql("customer")}
        + row_number() OVER (ORDER BY row_id) AS customer_key
    FROM new_customers),
all_products AS (
    FROM dw_product UNION ALL BY NAME
    SELECT *, {max_key_sql("product")}
        + row_number() OVER (ORDER BY row_id) AS product_key
    FROM new_products),
pairs AS (
    SELECT line.row_id AS line_row_id, header.row_id AS order_row_id, line.batch_id,
        header.batch_id AS order_batch_id, line.order_id, header.customer_id, line.product_id,
        customer.customer_key, product.product_key, shelf.category_key, product.category,
        (order_day - DATE '2022-12-31')::INT AS date_key,
        try_cast(line.quantity AS INT) AS quantity,
        try_cast(line.unit_price AS DECIMAL(10,2)) AS unit_price, total_price,
        try_cast(total_price AS DECIMAL(12,2)) AS line_total, header.status AS order_status,
        greatest(customer.batch_id, product.batch_id, shelf.batch_id) AS known_from,
        CASE WHEN header.row_id IS NULL THEN 'no_order'
            WHEN customer.customer_key IS NULL THEN 'unknown_customer'
            WHEN product.product_key IS NULL THEN 'unknown_product'
            WHEN order_day IS NULL THEN 'bad_date'
            WHEN year(order_day) NOT BETWEEN 2023 AND 2026 THEN 'outside_calendar'
            WHEN shelf.category_key IS NULL THEN 'no_category'
            WHEN line.quantity > 2147483647 OR line.unit_price >= 100000000
                OR total_price >= 10000000000 THEN 'overflow'
            WHEN stored.order_id IS NOT NULL THEN 'already_loaded' END AS reason
    FROM staged_order_lines line
    LEFT JOIN staged_orders header ON header.order_id = line.order_id
    LEFT JOIN (SELECT DISTINCT ON (customer_id) * FROM all_customers ORDER BY customer_key) customer
        ON customer.customer_id = header.customer_id
    LEFT JOIN (SELECT DISTINCT ON (product_id) * FROM all_products ORDER BY product_key) product
        ON product.product_id = line.product_id
    LEFT JOIN (SELECT DISTINCT ON (folded) * FROM all_categories ORDER BY category_key) shelf
        ON shelf.folded = lower(rtrim(product.category, ' '))
    LEFT JOIN (SELECT DISTINCT order_id, product_key FROM dw_fact) stored
        ON stored.order_id = line.order_id AND stored.product_key = product.product_key)"""


SINGLE_RUN_CTES = build_star_ctes("row_id")

# The same CTEs for incremental loads (one run per batch); run_facts holds the facts they insert.
_INCREMENTAL_CTES = f"""{build_star_ctes("batch_id, row_id")},
run_facts AS (
    FROM pairs
    WHERE reason IS NULL AND batch_id = order_batch_id AND coalesce(known_from <= batch_id, true)
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY order_id, product_id))"""

CALENDAR_DAYS = """
SELECT date_key, calendar_date, year(calendar_date)::INT AS year,
    quarter(calendar_date)::INT AS quarter, month(calendar_date)::INT AS month,
    monthname(calendar_date) AS month_name, day(calendar_date)::INT AS day,
    dayofweek(calendar_date)::INT + 1 AS weekday, dayname(calendar_date) AS weekday_name,
    count(*) FILTER (dayofyear(calendar_date) = 1 OR dayofweek(calendar_date) = 0)
        OVER (PARTITION BY year(calendar_date) ORDER BY date_key)::INT AS week,
    isodow(calendar_date) > 5 AS is_weekend, coalesce(line_count, 0) AS line_count
FROM (SELECT range::INT AS date_key, DATE '2022-12-31' + date_key AS calendar_date
    FROM range(1, 1462))
LEFT JOIN (SELECT date_key, count(*) AS line_count FROM dw_fact GROUP BY ALL) USING (date_key)"""

NEW_CATEGORIES = f"""WITH {SINGLE_RUN_CTES}
SELECT category_name, category_key, 'Categoría importada desde staging' AS description
FROM all_categories WHERE batch_id IS NOT NULL"""

NEW_CUSTOMERS = f"""WITH {SINGLE_RUN_CTES}
SELECT customer_id, customer_key, {_CUSTOMER_COLUMNS}, true AS active
FROM all_customers WHERE batch_id IS NOT NULL"""

NEW_PRODUCTS = f"""WITH {SINGLE_RUN_CTES}
SELECT product_id, product_key, product_name, category, price::DECIMAL(10,2) AS price,
    'Activo' AS status
FROM all_products WHERE batch_id IS NOT NULL"""

CONFLICTS = f"""WITH {SINGLE_RUN_CTES}
SELECT entity, source_id, count(*) AS row_count, count(DISTINCT version) AS versions,
    min(row_id) AS first_row_id
FROM (
    SELECT 'customer' AS entity, customer_id AS source_id, row_id, {_CUSTOMER_VERSION} AS version
    FROM customer_candidates
    UNION ALL SELECT 'product', product_id, row_id, {_PRODUCT_VERSION} FROM product_candidates)
GROUP BY ALL HAVING versions > 1"""

# Excludes fact_key, whose values are arbitrary.
NEW_FACTS = f"""WITH {SINGLE_RUN_CTES}
SELECT line_row_id, order_row_id, order_id, customer_id, product_id, date_key, category, quantity,
    unit_price, line_total, order_status
FROM pairs WHERE reason IS NULL"""

DROPPED_LINES = f"""WITH {SINGLE_RUN_CTES}
SELECT line_row_id, order_row_id, order_id, product_id, total_price, reason
FROM pairs WHERE reason IS NOT NULL"""

MONTHLY_TOTALS = f"""WITH {SINGLE_RUN_CTES}
SELECT year(DATE '2022-12-31' + date_key)::INT AS year,
    month(DATE '2022-12-31' + date_key)::INT AS month, category_name, count(*) AS line_count,
    count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products,
    sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(22,2) AS revenue
FROM (FROM dw_fact WHERE date_key BETWEEN 1 AND 1461
    UNION ALL BY NAME FROM pairs WHERE reason IS NULL)
SEMI JOIN all_customers USING (customer_key) SEMI JOIN all_products USING (product_key)
JOIN all_categories USING (category_key)
GROUP BY ALL"""

INCREMENTAL_FACTS = f"""WITH {_INCREMENTAL_CTES}
SELECT line_row_id, order_row_id, batch_id, order_id, customer_id, product_id, date_key, quantity,
    line_total
FROM run_facts"""

INCREMENTAL_TABLE_STATS = f"""WITH {_INCREMENTAL_CTES}
SELECT 'dim_category' AS table_name, count(*) AS row_count, count(batch_id) AS rows_added,
    count(*) AS distinct_keys, NULL::DECIMAL(22,2) AS amount
FROM all_categories
UNION ALL SELECT 'dim_customer', count(*), count(batch_id), count(*), NULL FROM all_customers
UNION ALL
SELECT 'dim_product', count(*), count(batch_id), count(*), coalesce(sum(price), 0)::DECIMAL(22,2)
FROM all_products
UNION ALL
SELECT 'fact_sales', count(*), count(batch_id), count(*),
    coalesce(sum(line_total), 0)::DECIMAL(22,2)
FROM (FROM dw_fact UNION ALL BY NAME FROM run_facts)"""

STRICT_RUNS = f"""WITH {_INCREMENTAL_CTES},
faulty_batches AS (
    SELECT batch_id FROM staged_orders WHERE order_day IS NULL
    UNION ALL
    SELECT batch_id FROM customer_candidates SEMI JOIN new_customers USING (customer_id, batch_id)
    GROUP BY customer_id, batch_id HAVING count(DISTINCT {_CUSTOMER_VERSION}) > 1
    UNION ALL
    SELECT batch_id FROM product_candidates SEMI JOIN new_products USING (product_id, batch_id)
    GROUP BY product_id, batch_id HAVING count(DISTINCT {_PRODUCT_VERSION}) > 1
    UNION ALL
    SELECT batch_id FROM clean_customers delivered
    WHERE length(full_name) > 200 AND NOT EXISTS (
        FROM all_customers known WHERE known.customer_id = delivered.customer_id
            AND coalesce(known.batch_id < delivered.batch_id, true))),
runs AS (
    SELECT DISTINCT batch_id AS run, least(batch_id, (SELECT min(batch_id) - 1 FROM faulty_batches))
        AS loaded
    FROM checked_rows),
facts AS (FROM dw_fact UNION ALL BY NAME FROM run_facts)
SELECT run AS batch_id, run = loaded AS committed,
    (SELECT count(*) FROM all_categories WHERE coalesce(batch_id <= loaded, true)) AS categories,
    (SELECT count(*) FROM all_customers WHERE coalesce(batch_id <= loaded, true)) AS customers,
    (SELECT count(*) FROM all_products WHERE coalesce(batch_id <= loaded, true)) AS products,
    (SELECT count(*) FROM facts WHERE coalesce(batch_id <= loaded, true)) AS facts,
    (SELECT coalesce(sum(line_total), 0)::DECIMAL(22,2) FROM facts
        WHERE coalesce(batch_id <= loaded, true)) AS revenue
FROM runs"""

RECOVERED_LINES = f"""WITH {_INCREMENTAL_CTES}
SELECT order_id, product_id, line_row_id, order_row_id, customer_id, date_key, quantity, line_total,
    if(batch_id = order_batch_id, 'late_dimension', 'order_in_other_batch') AS cause
FROM (SELECT DISTINCT ON (order_id, product_id) * FROM pairs ORDER BY line_row_id, order_row_id)
ANTI JOIN run_facts USING (order_id, product_id)
WHERE reason IS NULL"""

MERGED_CUSTOMERS = f"""WITH {SINGLE_RUN_CTES},
known AS (
    SELECT DISTINCT ON (customer_id) *, {_CUSTOMER_VERSION} AS version
    FROM dw_customer ORDER BY customer_key),
latest AS (
    SELECT DISTINCT ON (customer_id) *, {_CUSTOMER_VERSION} AS version
    FROM clean_customers WHERE length(full_name) <= 200 ORDER BY row_id DESC),
changed AS (FROM latest ANTI JOIN known USING (customer_id, version))
SELECT customer_id, customer_key, customer_key AS stored_key, 'unchanged' AS action, {_CUSTOMER_COLUMNS}
FROM known ANTI JOIN changed USING (customer_id)
UNION ALL
SELECT customer_id, customer_key, customer_key, 'updated', {_CUSTOMER_COLUMNS}
FROM changed JOIN (SELECT customer_id, customer_key FROM known) USING (customer_id)
UNION ALL
SELECT customer_id,
    (SELECT coalesce(max(customer_key), 0) FROM (FROM dw_customer UNION ALL BY NAME FROM dw_fact))
    + row_number() OVER (ORDER BY customer_id), NULL, 'inserted', {_CUSTOMER_COLUMNS}
FROM changed ANTI JOIN known USING (customer_id)"""

CUSTOMER_VERSIONS = f"""WITH {SINGLE_RUN_CTES},
timeline AS (
    SELECT *, {_CUSTOMER_VERSION} AS version, coalesce(loaded_at, received_at) AS valid_from,
        row_number() OVER (PARTITION BY customer_id ORDER BY received_at NULLS FIRST, row_id)
            AS place
    FROM ((SELECT DISTINCT ON (customer_id) * FROM dw_customer ORDER BY customer_key)
        UNION ALL BY NAME FROM clean_customers))
SELECT customer_id, (row_number() OVER life)::INT AS version_no, {_CUSTOMER_COLUMNS}, valid_from,
    lead(valid_from) OVER life AS valid_to, lead(valid_from) OVER life IS NULL AS is_current
FROM (FROM timeline
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY customer_id ORDER BY place))
WINDOW life AS (PARTITION BY customer_id ORDER BY place)"""

STALE_ATTRIBUTES = f"""WITH {SINGLE_RUN_CTES},
compared AS (
    SELECT 'customer' AS entity, customer_id AS source_id,
        unnest(string_split('{_CUSTOMER_COLUMNS}', ', ')) AS field, unnest(old) AS stored_value,
        unnest(new) AS feed_value, row_id
    FROM (SELECT customer_id, arg_min([{_CUSTOMER_COLUMNS}], customer_key) AS old
        FROM dw_customer GROUP BY ALL)
    JOIN (SELECT customer_id, arg_max([{_CUSTOMER_COLUMNS}], row_id) AS new, max(row_id) AS row_id
        FROM clean_customers GROUP BY ALL) USING (customer_id)
    UNION ALL
    SELECT 'product', product_id, unnest(['product_name', 'category', 'price']), unnest(old),
        unnest(new), row_id
    FROM (SELECT product_id, arg_min([{_PRODUCT_COLUMNS}], product_key) AS old FROM dw_product GROUP BY ALL)
    JOIN (SELECT product_id, arg_max([{_PRODUCT_COLUMNS}], row_id) AS new, max(row_id) AS row_id
        FROM clean_products GROUP BY ALL) USING (product_id))
FROM compared
WHERE lower(rtrim(stored_value, ' ')) IS DISTINCT FROM lower(rtrim(feed_value, ' '))"""

STALE_FACTS = f"""WITH {FEED_CTES}
SELECT fact_key, order_id, product_id, order_status, delivered_status, quantity, delivered_quantity,
    line_total, delivered_total
FROM dw_fact
LEFT JOIN dw_product USING (product_key)
LEFT JOIN (SELECT order_id, arg_max(status, row_id) AS delivered_status
    FROM staged_orders GROUP BY ALL) USING (order_id)
LEFT JOIN (
    SELECT order_id, product_id, arg_max(quantity, row_id) AS delivered_quantity,
        arg_max(total_price, row_id) AS delivered_total
    FROM staged_order_lines GROUP BY ALL) USING (order_id, product_id)
WHERE lower(rtrim(order_status, ' ')) <> lower(rtrim(delivered_status, ' '))
    OR quantity <> delivered_quantity OR line_total <> delivered_total"""

DUPLICATE_SALES = """
SELECT order_id, product_key, min(fact_key) AS kept_fact_key, count(*) - 1 AS removed_lines,
    (sum(line_total) - arg_min(line_total, fact_key))::DECIMAL(22,2) AS removed_revenue,
    count(DISTINCT (customer_key, date_key, quantity, line_total, lower(rtrim(order_status, ' '))))
        > 1 AS conflicting
FROM dw_fact GROUP BY ALL HAVING count(*) > 1"""

MONTHLY_SUMMARY = """
SELECT year(DATE '2022-12-31' + date_key)::INT AS year,
    month(DATE '2022-12-31' + date_key)::INT AS month, category_key, count(*) AS line_count,
    sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(22,2) AS revenue,
    max(loaded_at) AS last_loaded_at
FROM dw_fact WHERE date_key BETWEEN 1 AND 1461 GROUP BY ALL"""


def _feed_orphans_sql(relation: str, child: str, parent: str, join_key: str) -> str:
    return f"""
SELECT '{relation}' AS relation, {join_key} AS parent_id, count(*) AS child_rows,
    if({join_key} IN (SELECT {integer(join_key)} FROM feed_{parent}), 'refused', 'absent') AS cause
FROM valid_{child} ANTI JOIN stored_{parent} USING ({join_key}) GROUP BY {join_key}"""


def _fact_orphans_sql(parent: str) -> str:
    return f"""
SELECT 'fact_{parent}', {parent}_key, count(*), 'absent'
FROM dw_fact ANTI JOIN dw_{parent} USING ({parent}_key) GROUP BY ALL"""


ORPHANS = f"""WITH {FEED_CTES}, {NORMALIZED_TABLES}
{_feed_orphans_sql("order_customer", "orders", "customers", "customer_id")}
UNION ALL {_feed_orphans_sql("line_order", "order_lines", "orders", "order_id")}
UNION ALL {_feed_orphans_sql("line_product", "order_lines", "products", "product_id")}
UNION ALL {_fact_orphans_sql("customer")}
UNION ALL {_fact_orphans_sql("product")}
UNION ALL {_fact_orphans_sql("category")}
UNION ALL SELECT 'fact_date', date_key, count(*), 'absent'
FROM dw_fact WHERE date_key NOT BETWEEN 1 AND 1461 GROUP BY ALL"""

ORDER_DIFFERENCES = f"""WITH {SINGLE_RUN_CTES}, {NORMALIZED_TABLES}
SELECT order_id,
    if(star.lines IS NULL, 'only_normalized', if(copy.lines IS NULL, 'only_star', 'differs'))
        AS kind,
    coalesce(copy.lines, 0) AS normalized_lines, coalesce(star.lines, 0) AS star_lines,
    coalesce(copy.total, 0)::DECIMAL(22,2) AS normalized_total,
    coalesce(star.total, 0)::DECIMAL(22,2) AS star_total,
    order_id IN (SELECT order_id FROM dw_fact) AS in_stored_fact
FROM (SELECT order_id, count(*) AS lines, sum(total_price) AS total
    FROM stored_order_lines GROUP BY ALL) copy
FULL JOIN (SELECT order_id, count(*) AS lines, sum(total_price) AS total
    FROM pairs WHERE reason IS NULL GROUP BY ALL) star USING (order_id)
WHERE normalized_lines <> star_lines OR normalized_total <> star_total"""

REVENUE_BRIDGE = f"""WITH {SINGLE_RUN_CTES},
loaded AS (FROM pairs WHERE reason IS NULL)
SELECT batch_id, step, sum(sign)::BIGINT AS lines,
    coalesce(sum(sign * total_price::DECIMAL(28,2)), 0)::DECIMAL(28,2) AS amount
FROM (
    SELECT batch_id, 'delivered' AS step, 1 AS sign, total_price FROM checked_order_lines
    UNION ALL SELECT batch_id, 'invalid', -1, total_price FROM checked_order_lines WHERE NOT valid
    UNION ALL SELECT batch_id, reason, -1, total_price
        FROM pairs ANTI JOIN loaded USING (line_row_id)
        QUALIFY row_number() OVER (PARTITION BY line_row_id ORDER BY order_row_id) = 1
    UNION ALL SELECT batch_id, 'repeated_order', 1, total_price FROM loaded
        QUALIFY row_number() OVER (PARTITION BY line_row_id) > 1
    UNION ALL SELECT batch_id, 'loaded', 1, total_price FROM loaded)
GROUP BY ALL"""

MONTH_END_STOCK = f"""WITH {FEED_CTES},
months AS (
    SELECT product_id, last_day(unnest(generate_series(date_trunc('month', min(received_at)),
        (SELECT max(received_at) FROM valid_products), INTERVAL 1 MONTH))) AS snapshot_date
    FROM valid_products GROUP BY product_id),
states AS (
    SELECT DISTINCT ON (product_id, snapshot_date) *
    FROM months JOIN valid_products USING (product_id)
    WHERE received_at::DATE <= snapshot_date ORDER BY received_at DESC, row_id DESC)
SELECT product_id, snapshot_date, row_id, stock, price,
    (stock * price::DECIMAL(38,2))::DECIMAL(38,2) AS stock_value,
    (snapshot_date - received_at::DATE)::INT AS age_days,
    stock - lag(stock) OVER (PARTITION BY product_id ORDER BY snapshot_date) AS stock_change
FROM states"""


def _latest_value_sql(column: str, valid_condition: str) -> str:
    return f"""coalesce(
        first({column} ORDER BY loaded_at DESC, customer_key DESC) FILTER ({valid_condition}),
        first({column} ORDER BY customer_key)) AS {column}"""


MASTER_RECORDS = f"""
SELECT min(customer_key) AS customer_key, arg_min(customer_id, customer_key) AS customer_id,
    arg_min(full_name, customer_key) AS full_name, {_latest_value_sql("email", "contains(email, '@')")},
    {_latest_value_sql("phone", "len(regexp_extract_all(phone, '[0-9]')) >= 7")},
    {_latest_value_sql("city", "trim(city, ' ') <> ''")}, {_latest_value_sql("country", "trim(country, ' ') <> ''")},
    arg_min(segment, customer_key) AS segment, count(*) - 1 AS merged_rows,
    coalesce(sum(lines) FILTER (customer_key <> group_key), 0)::BIGINT AS facts_moved,
    coalesce(sum(lines), 0)::BIGINT AS line_count, any_value(group_revenue) AS revenue
FROM dw_customer JOIN ({DUPLICATE_GROUPS}) USING (customer_key)
LEFT JOIN (SELECT customer_key, count(*) AS lines FROM dw_fact GROUP BY ALL) USING (customer_key)
GROUP BY group_key"""

WIDE_SALES = """
SELECT fact_key, order_id, order_status,
    DATE '2022-12-31' + if(date_key BETWEEN 1 AND 1461, date_key, NULL) AS calendar_date,
    year(calendar_date)::INT AS year, quarter(calendar_date)::INT AS quarter,
    month(calendar_date)::INT AS month, isodow(calendar_date) > 5 AS is_weekend, customer_id,
    full_name, city, country, segment, product_id, product_name, price AS list_price, category_name,
    quantity, unit_price, line_total
FROM dw_fact LEFT JOIN dw_customer USING (customer_key) LEFT JOIN dw_product USING (product_key)
LEFT JOIN dw_category USING (category_key)"""
