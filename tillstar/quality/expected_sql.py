"""DuckDB reference queries that compute the expected validation job results for tests."""

from tillstar.sources.expected_sql import API_CTES

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def integer(expr: str) -> str:
    pattern = rf"^{_WHITESPACE_PATTERN}([+-]?[0-9]+)(\.0+)?{_WHITESPACE_PATTERN}$"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS BIGINT)"


def amount(expr: str) -> str:
    pattern = rf"^{_WHITESPACE_PATTERN}([+-]?[0-9]+(\.[0-9]+)?){_WHITESPACE_PATTERN}$"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS DECIMAL(18,2))"


def day(expr: str) -> str:
    date_formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{8}": "%Y%m%d",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    }
    parse_exprs = ", ".join(
        f"try_strptime(regexp_extract({expr}, '^{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}$', 1), '{date_format}')"
        for pattern, date_format in date_formats.items()
    )
    return f"list_filter([{parse_exprs}], lambda found: year(found) >= 1)[1]::DATE"


def _json_text_sql(key: str) -> str:
    return f"CASE WHEN json_type(record, '$.{key}') = 'VARCHAR' THEN record ->> '$.{key}' END"


def _json_integer_sql(key: str) -> str:
    return integer(f"(record ->> '$.{key}')")


# Common table expressions: valid_users, valid_posts, valid_comments and staged_comments.
RESOURCE_CTES = f"""{API_CTES},
valid_users AS (
    SELECT fetch_id, item_no, {_json_integer_sql("id")} AS user_id, {_json_text_sql("name")} AS name,
        {_json_text_sql("username")} AS username, {_json_text_sql("email")} AS email,
        {_json_text_sql("phone")} AS phone, {_json_text_sql("website")} AS website
    FROM api_records
    WHERE endpoint = '/users' AND (user_id || name || username || email) IS NOT NULL
        AND coalesce(json_type(record, '$.phone'), 'NULL') IN ('NULL', 'VARCHAR')
        AND coalesce(json_type(record, '$.website'), 'NULL') IN ('NULL', 'VARCHAR')),
valid_posts AS (
    SELECT fetch_id, item_no, {_json_integer_sql("id")} AS post_id,
        if(json_exists(record, '$.userId'), {_json_integer_sql("userId")}, {_json_integer_sql("user_id")})
            AS user_id,
        {_json_text_sql("title")} AS title, {_json_text_sql("body")} AS body
    FROM api_records
    WHERE endpoint = '/posts' AND (title || body || post_id || user_id) IS NOT NULL),
valid_comments AS (
    SELECT fetch_id, item_no, {_json_integer_sql("id")} AS comment_id,
        if(json_exists(record, '$.postId'), {_json_integer_sql("postId")}, {_json_integer_sql("post_id")})
            AS post_id,
        {_json_text_sql("name")} AS name, {_json_text_sql("email")} AS email, {_json_text_sql("body")} AS body
    FROM api_records
    WHERE endpoint = '/comments' AND (name || email || body || comment_id || post_id) IS NOT NULL),
staged_comments AS (FROM valid_comments WHERE length(name) <= 500 AND length(email) <= 200)"""

# Common table expressions: checked_* (all rows, typed, with validation flags), valid_*, staged_*.
FEED_CTES = f"""
checked_customers AS (
    SELECT *, bad_fields = '' AS valid,
        length(first_name) <= 100 AND length(last_name) <= 100 AND length(email) <= 200
            AND length(phone) <= 100 AND length(city) <= 100 AND length(country) <= 100
            AND length(segment) <= 50 AS fits
    FROM (
        SELECT *, concat_ws(',', if(customer_id > 0, NULL, 'customer_id'),
            if(first_name <> '', NULL, 'first_name'), if(last_name <> '', NULL, 'last_name'),
            if(email IS NULL, 'email', NULL), if(phone IS NULL, 'phone', NULL),
            if(city IS NULL, 'city', NULL), if(country IS NULL, 'country', NULL)) AS bad_fields
        FROM (
            SELECT * REPLACE ({integer("customer_id")} AS customer_id,
                    coalesce(segment, 'General') AS segment),
                (customer_id || first_name || last_name) IS NOT NULL AS lenient
            FROM feed_customers))),
checked_products AS (
    SELECT *, bad_fields = '' AS valid,
        length(product_name) <= 200 AND length(category) <= 100 AS fits
    FROM (
        SELECT *, concat_ws(',', if(product_id > 0, NULL, 'product_id'),
            if(product_name <> '', NULL, 'product_name'), if(category IS NULL, 'category', NULL),
            if(price >= 0, NULL, 'price'), if(stock >= 0, NULL, 'stock')) AS bad_fields
        FROM (
            SELECT * REPLACE ({integer("product_id")} AS product_id, {amount("price")} AS price,
                    {integer("stock")} AS stock),
                (product_id || product_name || price) IS NOT NULL AS lenient
            FROM feed_products))),
checked_orders AS (
    SELECT *, bad_fields = '' AS valid, length(order_date) <= 50 AND length(status) <= 50 AS fits,
        {day("order_date")} AS order_day
    FROM (
        SELECT *, concat_ws(',', if(order_id > 0, NULL, 'order_id'),
            if(customer_id > 0, NULL, 'customer_id'), if(order_date IS NULL, 'order_date', NULL),
            if(status IS NULL, 'status', NULL)) AS bad_fields
        FROM (
            SELECT * REPLACE ({integer("order_id")} AS order_id,
                    {integer("customer_id")} AS customer_id),
                (order_id || customer_id || order_date) IS NOT NULL AS lenient
            FROM feed_orders))),
checked_order_lines AS (
    SELECT *, bad_fields = '' AS valid, true AS fits
    FROM (
        SELECT *, concat_ws(',', if(order_id > 0, NULL, 'order_id'),
            if(product_id > 0, NULL, 'product_id'), if(quantity > 0, NULL, 'quantity'),
            if(total_price >= 0, NULL, 'total_price')) AS bad_fields
        FROM (
            SELECT * REPLACE ({integer("order_id")} AS order_id,
                    {integer("product_id")} AS product_id, {integer("quantity")} AS quantity,
                    {amount("total_price")} AS total_price),
                (order_id || product_id || quantity || total_price) IS NOT NULL AS lenient
            FROM feed_order_lines))),
checked_rows AS (
    SELECT 'feed_customers' AS feed, * FROM checked_customers
    UNION ALL BY NAME SELECT 'feed_products' AS feed, * FROM checked_products
    UNION ALL BY NAME SELECT 'feed_orders' AS feed, * FROM checked_orders
    UNION ALL BY NAME SELECT 'feed_order_lines' AS feed, * FROM checked_order_lines),
valid_customers AS (FROM checked_customers WHERE valid),
valid_products AS (FROM checked_products WHERE valid),
valid_orders AS (FROM checked_orders WHERE valid),
valid_order_lines AS (
    SELECT *, ((((total_price::DECIMAL(30,2) * 200)::HUGEINT + quantity)
        // (2 * quantity::HUGEINT))::DECIMAL(20,0) * 0.01)::DECIMAL(18,2) AS unit_price
    FROM checked_order_lines WHERE valid),
staged_customers AS (FROM valid_customers WHERE fits),
staged_products AS (FROM valid_products WHERE fits),
staged_orders AS (FROM valid_orders WHERE fits),
staged_order_lines AS (FROM valid_order_lines WHERE fits)"""

VALID_CUSTOMERS = f"""WITH {FEED_CTES}
SELECT row_id, customer_id, first_name, last_name, email, phone, city, country, segment, source_file
FROM valid_customers"""

VALID_PRODUCTS = f"""WITH {FEED_CTES}
SELECT row_id, product_id, product_name, category, price, stock, source_file FROM valid_products"""

VALID_ORDERS = f"""WITH {FEED_CTES}
SELECT row_id, order_id, customer_id, order_date, status, source_file FROM valid_orders"""

VALID_ORDER_LINES = f"""WITH {FEED_CTES}
SELECT row_id, order_id, product_id, quantity, total_price, unit_price, source_file
FROM valid_order_lines"""

VALID_USERS = f"WITH {RESOURCE_CTES} SELECT * FROM valid_users"

VALID_POSTS = f"WITH {RESOURCE_CTES} SELECT * FROM valid_posts"

VALID_COMMENTS = f"WITH {RESOURCE_CTES} SELECT * FROM valid_comments"

INVALID_ROWS = f"""WITH {FEED_CTES}
SELECT feed, row_id, batch_id, source_file, len(string_split(bad_fields, ','))::INT AS error_count,
    bad_fields
FROM checked_rows WHERE NOT valid"""

LENIENT_COUNTS = f"""WITH {FEED_CTES}
SELECT feed, batch_id, count(*) FILTER (lenient) AS passed, count(*) FILTER (NOT lenient) AS failed,
    count(*) FILTER (lenient AND NOT valid) AS passed_but_invalid
FROM checked_rows GROUP BY ALL"""

AUDIT_COUNTS = f"""WITH {FEED_CTES}
SELECT feed, batch_id, source_file, count(*) AS rows_read, count(*) FILTER (valid) AS rows_valid,
    count(*) FILTER (NOT valid) AS rows_invalid, count(*) FILTER (valid AND fits) AS rows_staged,
    count(*) FILTER (valid AND NOT fits) AS rows_refused, max(received_at) AS last_received_at
FROM checked_rows GROUP BY ALL"""

_UNPIVOTED_FIELDS = " UNION ALL ".join(
    f"""SELECT '{table}' AS feed, row_id, field, text FROM {table} UNPIVOT INCLUDE NULLS (
        text FOR field IN (COLUMNS(* EXCLUDE (row_id, batch_id, received_at, source_file))))"""
    for table in ("feed_customers", "feed_products", "feed_orders", "feed_order_lines")
)

FIELD_PROFILE = f"""WITH {FEED_CTES}
SELECT feed, batch_id, field, count(*) AS rows_read, count(*) - count(text) AS missing,
    count(*) FILTER (text = '') AS empty,
    count(*) FILTER (field IN string_split(bad_fields, ',')) AS invalid,
    count(*) FILTER (length(text) > CASE WHEN field IN ('email', 'product_name') THEN 200
        WHEN field IN ('first_name', 'last_name', 'phone', 'city', 'country', 'category') THEN 100
        WHEN field IN ('segment', 'order_date', 'status') THEN 50 END) AS too_long,
    max(length(text))::INT AS max_length
FROM ({_UNPIVOTED_FIELDS}) JOIN checked_rows USING (feed, row_id) GROUP BY ALL"""

ORDER_LAGS = f"""WITH {FEED_CTES}
SELECT batch_id, source_file, count(*) AS order_count, count(*) FILTER (days IS NULL) AS undated,
    count(*) FILTER (days < 0) AS dated_ahead, count(*) FILTER (days IN (0, 1)) AS by_next_day,
    count(*) FILTER (days BETWEEN 2 AND 7) AS within_week, count(*) FILTER (days > 7) AS later
FROM (
    SELECT batch_id, source_file, received_at::DATE - {day("order_date")} AS days FROM valid_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at, row_id) = 1)
GROUP BY ALL"""
