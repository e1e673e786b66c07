"""Expected report results as DuckDB SQL, used as the reference in tests."""

from tillstar.normalized.expected_sql import NORMALIZED_TABLES
from tillstar.quality.expected_sql import FEED_CTES, RESOURCE_CTES

_LINE_COUNT = "count(*) AS line_count"
_UNITS = "coalesce(sum(quantity), 0)::BIGINT AS units"
_REVENUE = "coalesce(sum(line_total), 0)::DECIMAL(22,2) AS revenue"

DATED_FACTS_CTE = """dated AS (
    SELECT *, DATE '2022-12-31' + date_key AS calendar_date, year(calendar_date)::INT AS year,
        quarter(calendar_date)::INT AS quarter, month(calendar_date)::INT AS month,
        monthname(calendar_date) AS month_name
    FROM dw_fact WHERE date_key BETWEEN 1 AND 1461)"""

_DAILY_GRID_CTES = f"""{DATED_FACTS_CTE},
daily AS (
    SELECT category_key, DATE '2022-12-31' + date_key::INT AS calendar_date, {_REVENUE}
    FROM (SELECT category_key, unnest((SELECT range(min(date_key), max(date_key) + 1) FROM dated))
            AS date_key
        FROM (SELECT DISTINCT category_key FROM dated))
    LEFT JOIN dated USING (category_key, date_key) GROUP BY category_key, date_key)"""

_BASKETS_CTE = (
    "members AS (SELECT DISTINCT order_id, product_key FROM dw_fact WHERE quantity > 0)"
)


def _normalize_text_sql(expr: str) -> str:
    return f"lower(rtrim({expr}, ' '))"


def _mean_sql(column: str) -> str:
    scaled_mean = f"(sum({column}) * 1000000)::HUGEINT // count(*)"
    return f"coalesce(({scaled_mean})::DECIMAL(24,0) * 0.000001, 0)::DECIMAL(18,6)"


def _top(
    entity: str, text_cols: list[str], metrics: str, rank_by: str, price: bool = False
) -> str:
    group_keys = [_normalize_text_sql(col) for col in text_cols] + ["price"] * price
    select_exprs = [f"min({col}) AS {col}" for col in text_cols] + ["price"] * price
    order_by = ", ".join(
        [f"sum({rank_by}) DESC", *(f"{key} NULLS FIRST" for key in group_keys)]
    )
    return f"""
SELECT (row_number() OVER (ORDER BY {order_by}))::INT AS rank_no, {", ".join(select_exprs)}, {metrics}
FROM dw_fact JOIN dw_{entity} USING ({entity}_key) GROUP BY {", ".join(group_keys)}
ORDER BY rank_no LIMIT 10"""


HEADLINE_KPIS = f"""
SELECT {_LINE_COUNT}, count(DISTINCT customer_key) AS customers, count(DISTINCT product_key) AS products,
    {_REVENUE}, {_mean_sql("line_total")} AS avg_line_total, {_UNITS}
FROM dw_fact"""

MONTHLY_SALES = f"""WITH {DATED_FACTS_CTE}
SELECT year, month, month_name, month_name || ' ' || year AS period, {_LINE_COUNT}, {_REVENUE}
FROM dated GROUP BY ALL ORDER BY year, month"""

MONTHLY_METRICS = f"""WITH {DATED_FACTS_CTE}
SELECT year, month, month_name, {_LINE_COUNT}, {_UNITS}, {_REVENUE},
    {_mean_sql("line_total")} AS avg_line_total
FROM dated GROUP BY ALL ORDER BY year, month"""

QUARTERLY_SALES = f"""WITH {DATED_FACTS_CTE}
SELECT year, quarter, 'Q' || quarter || ' ' || year AS period, {_LINE_COUNT}, {_REVENUE}
FROM dated GROUP BY ALL ORDER BY year, quarter"""

QUARTERLY_METRICS = f"""WITH {DATED_FACTS_CTE}
SELECT year, quarter, {_REVENUE}, {_UNITS} FROM dated GROUP BY ALL ORDER BY year, quarter"""

DAY_TYPE_SALES = f"""WITH {DATED_FACTS_CTE}
SELECT if(isodow(calendar_date) > 5, 'Fin de Semana', 'Día Laboral') AS day_type, {_LINE_COUNT},
    {_REVENUE}
FROM dated GROUP BY ALL"""

_RANKED_CATEGORIES = """
    (row_number() OVER (ORDER BY sum(line_total) DESC, category_name))::INT AS rank_no
FROM dw_fact JOIN dw_category USING (category_key) GROUP BY category_name ORDER BY rank_no"""

CATEGORY_SALES = f"""
SELECT category_name, {_LINE_COUNT}, {_REVENUE}, {_mean_sql("line_total")} AS avg_line_total,
    {_RANKED_CATEGORIES}"""

CATEGORY_METRICS = f"""
SELECT category_name, {_LINE_COUNT}, {_UNITS}, {_REVENUE}, {_mean_sql("unit_price")} AS avg_unit_price,
    {_RANKED_CATEGORIES}"""

TOP_CUSTOMERS = _top(
    "customer", ["full_name", "country"], f"{_LINE_COUNT}, {_REVENUE}", "line_total"
)

TOP_CUSTOMERS_BY_SEGMENT = _top(
    "customer",
    ["full_name", "country", "segment"],
    f"{_LINE_COUNT}, {_REVENUE}",
    "line_total",
)

TOP_PRODUCTS = _top(
    "product", ["product_name", "category"], f"{_UNITS}, {_REVENUE}", "quantity"
)

TOP_PRODUCTS_BY_PRICE = _top(
    "product",
    ["product_name", "category"],
    f"{_UNITS}, {_REVENUE}",
    "quantity",
    price=True,
)

PANELS = f"""
SELECT panel, row_no::INT AS row_no, label, detail, line_count, customers, products, units, revenue,
    avg_line_total
FROM (
    SELECT 'kpi_summary' AS panel, 1 AS row_no, 'total' AS label, * FROM ({HEADLINE_KPIS})
    UNION ALL BY NAME SELECT 'sales_by_month' AS panel, period AS label,
        row_number() OVER (ORDER BY year, month) AS row_no, * FROM ({MONTHLY_SALES})
    UNION ALL BY NAME SELECT 'sales_by_quarter' AS panel, period AS label,
        row_number() OVER (ORDER BY year, quarter) AS row_no, * FROM ({QUARTERLY_SALES})
    UNION ALL BY NAME SELECT 'sales_by_day_type' AS panel, day_type AS label,
        row_number() OVER (ORDER BY day_type) AS row_no, * FROM ({DAY_TYPE_SALES})
    UNION ALL BY NAME SELECT 'sales_by_category' AS panel, category_name AS label,
        rank_no AS row_no, * FROM ({CATEGORY_SALES})
    UNION ALL BY NAME SELECT 'top_customers' AS panel, full_name AS label, country AS detail,
        rank_no AS row_no, * FROM ({TOP_CUSTOMERS})
    UNION ALL BY NAME SELECT 'top_products' AS panel, product_name AS label, category AS detail,
        rank_no AS row_no, * FROM ({TOP_PRODUCTS}))"""

CUBE = f"""WITH {DATED_FACTS_CTE}
SELECT grouping(year, country, segment, category_name)::INT AS rolled_up, year, country, segment,
    category_name, {_LINE_COUNT}, count(DISTINCT customer_key) AS customers, {_UNITS}, {_REVENUE}
FROM dated JOIN dw_category USING (category_key)
JOIN (SELECT customer_key, {_normalize_text_sql("country")} AS country, {_normalize_text_sql("segment")} AS segment
    FROM dw_customer) USING (customer_key)
GROUP BY CUBE (year, country, segment, category_name) HAVING count(*) > 0"""

MONTHLY_GROWTH = f"""WITH {DATED_FACTS_CTE},
named AS (
    SELECT category_name, year * 12 + month - 1 AS month_no, line_total
    FROM dated JOIN dw_category USING (category_key)),
months AS (
    SELECT category_name, month_no, {_REVENUE}
    FROM (SELECT category_name, unnest((SELECT range(min(month_no), max(month_no) + 1) FROM named))
            AS month_no
        FROM (SELECT DISTINCT category_name FROM named))
    LEFT JOIN named USING (category_name, month_no) GROUP BY ALL)
SELECT category_name, (month_no // 12)::INT AS year, (month_no % 12 + 1)::INT AS month, revenue,
    lag(revenue) OVER series AS previous_month_revenue,
    lag(revenue, 12) OVER series AS previous_year_revenue,
    CASE WHEN previous_year_revenue > 0
        THEN (revenue - previous_year_revenue)::DOUBLE / previous_year_revenue END AS yoy_growth,
    (sum(revenue) OVER (PARTITION BY category_name, month_no // 12 ORDER BY month_no))
        ::DECIMAL(22,2) AS ytd_revenue
FROM months WINDOW series AS (PARTITION BY category_name ORDER BY month_no)"""

MOVING_AVERAGES = f"""WITH {_DAILY_GRID_CTES}
SELECT *, avg(revenue) OVER (days ROWS 6 PRECEDING)::DOUBLE AS mean_7d,
    avg(revenue) OVER (days ROWS 27 PRECEDING)::DOUBLE AS mean_28d,
    (sum(revenue) OVER days)::DECIMAL(22,2) AS running_revenue
FROM daily WINDOW days AS (PARTITION BY category_key ORDER BY calendar_date)"""

SEASONAL_PATTERN = f"""WITH {_DAILY_GRID_CTES}
SELECT *, CASE WHEN sum(revenue) OVER own > 0 THEN
    (revenue::DOUBLE / days) / ((sum(revenue) OVER own)::DOUBLE / sum(days) OVER own) END
    AS seasonal_index
FROM (SELECT category_key, month(calendar_date)::INT AS month, count(*)::INT AS days,
        sum(revenue)::DECIMAL(22,2) AS revenue
    FROM daily GROUP BY ALL)
WINDOW own AS (PARTITION BY category_key)"""

ORDER_VALUES = f"""
SELECT year(DATE '2022-12-31' + date_key)::INT AS year, status, count(*) AS order_count,
    sum(lines)::BIGINT AS line_count, {_REVENUE}, {_mean_sql("line_total")} AS avg_order_value,
    list_sort(list(line_total))[(count(*) + 1) // 2]::DECIMAL(22,2) AS median_order_value
FROM (SELECT arg_min(date_key, fact_key) AS date_key, count(*) AS lines,
        {_normalize_text_sql("arg_min(order_status, fact_key)")} AS status, sum(line_total) AS line_total
    FROM dw_fact GROUP BY order_id)
WHERE date_key BETWEEN 1 AND 1461 GROUP BY ALL"""

RFM_METRICS = f"""
SELECT customer_key, (SELECT max(date_key) FROM dw_fact)::BIGINT - max(date_key) AS recency_days,
    count(DISTINCT order_id) AS order_count, {_REVENUE}
FROM dw_fact GROUP BY customer_key"""

RFM_SCORES = f"""
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY -recency_days) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS monetary_score
FROM ({RFM_METRICS})"""

COHORTS = f"""WITH {DATED_FACTS_CTE},
firsts AS (
    SELECT customer_key, date_trunc('month', min(calendar_date))::DATE AS cohort_month
    FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, calendar_date)::INT AS months_since,
    cohort_size, count(DISTINCT customer_key) AS active_customers, {_REVENUE},
    active_customers / cohort_size AS retention
FROM dated JOIN firsts USING (customer_key)
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM firsts GROUP BY ALL) USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size"""

DUPLICATE_GROUPS = f"""WITH RECURSIVE
contacts AS (
    SELECT customer_key, lower(trim(email, ' ')) AS contact FROM dw_customer WHERE email LIKE '%@%'
    UNION ALL
    SELECT customer_key, regexp_replace(phone, '[^0-9]', '', 'g') AS contact
    FROM dw_customer WHERE length(contact) >= 7),
links AS (
    SELECT unnest([customer_key, hub]) AS one, unnest([hub, customer_key]) AS other
    FROM (SELECT customer_key, min(customer_key) OVER (PARTITION BY contact) AS hub FROM contacts)),
reached AS (
    SELECT customer_key, customer_key AS origin FROM dw_customer
    WHERE customer_key NOT IN (SELECT one FROM links WHERE other < one)
    UNION SELECT other, origin FROM reached JOIN links ON one = customer_key WHERE other > origin)
SELECT customer_key, group_key, count(*) OVER own AS group_size,
    coalesce(sum(revenue) OVER own, 0)::DECIMAL(22,2) AS group_revenue
FROM (SELECT customer_key, min(origin) AS group_key FROM reached GROUP BY ALL)
LEFT JOIN (SELECT customer_key, {_REVENUE} FROM dw_fact GROUP BY ALL) USING (customer_key)
WINDOW own AS (PARTITION BY group_key)"""

API_ACTIVITY = f"""WITH {RESOURCE_CTES},
people AS (SELECT DISTINCT ON (user_id) * FROM valid_users ORDER BY fetch_id DESC, item_no DESC),
texts AS (SELECT DISTINCT ON (post_id) * FROM valid_posts ORDER BY fetch_id DESC, item_no DESC),
replies AS (
    SELECT DISTINCT ON (comment_id) * FROM staged_comments ORDER BY fetch_id DESC, item_no DESC),
matches AS (
    SELECT user_id, customer_key FROM people JOIN dw_customer buyer
    ON lower(trim(people.email, ' ')) = lower(trim(buyer.email, ' ')) AND buyer.email LIKE '%@%')
SELECT user_id, username, (SELECT count(*) FROM texts WHERE user_id = people.user_id) AS posts,
    (SELECT count(*) FROM texts JOIN replies USING (post_id) WHERE user_id = people.user_id)
        AS comments_received,
    (SELECT count(*) FROM matches WHERE user_id = people.user_id) AS matched_customers,
    (SELECT {_REVENUE} FROM matches JOIN dw_fact USING (customer_key)
        WHERE user_id = people.user_id) AS revenue
FROM people"""

ABC_CLASSES = f"""
SELECT product_key, revenue, row_number() OVER best AS rank_no,
    row_number() OVER (PARTITION BY shelf ORDER BY revenue DESC, product_key) AS category_rank,
    (sum(revenue) OVER best)::DECIMAL(22,2) AS cumulative_revenue,
    CASE WHEN revenue <= 0 THEN 'C'
        WHEN 100 * (sum(earned) OVER best - earned) < 80 * sum(earned) OVER () THEN 'A'
        WHEN 100 * (sum(earned) OVER best - earned) < 95 * sum(earned) OVER () THEN 'B'
        ELSE 'C' END AS abc_class
FROM (SELECT product_key, {_normalize_text_sql("category")} AS shelf, {_REVENUE}, greatest(revenue, 0) AS earned
    FROM dw_product LEFT JOIN dw_fact USING (product_key) GROUP BY product_key, shelf)
WINDOW best AS (ORDER BY revenue DESC, product_key)"""

PRICE_OUTLIERS = """
SELECT fact_key, product_key, unit_price, median_price, priced_lines,
    if(unit_price > median_price, 'high', 'low') AS direction
FROM dw_fact JOIN (
    SELECT product_key, list_sort(list(unit_price))[(count(*) + 1) // 2] AS median_price,
        count(*) AS priced_lines
    FROM dw_fact WHERE unit_price > 0 GROUP BY ALL) USING (product_key)
WHERE unit_price > 0 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)"""

DISCOUNTS = f"""WITH {FEED_CTES}
SELECT line.row_id, line.product_id, quantity, total_price, listed.row_id AS price_row_id,
    price AS list_price, (price::DECIMAL(38,2) * quantity - total_price)::DECIMAL(38,2) AS discount
FROM valid_order_lines line
ASOF LEFT JOIN (
    SELECT DISTINCT ON (product_id, received_at) * FROM valid_products ORDER BY row_id DESC) listed
ON line.product_id = listed.product_id AND line.received_at >= listed.received_at"""

DAYS_OF_COVER = f"""WITH {FEED_CTES}, {NORMALIZED_TABLES}
SELECT product_id, stock, coalesce(units, 0) AS units_sold,
    stock::DOUBLE * 90 / units AS days_of_cover
FROM (SELECT product_id, arg_max(stock, row_id) AS stock FROM valid_products GROUP BY ALL)
LEFT JOIN (
    SELECT product_id, {_UNITS} FROM stored_order_lines JOIN stored_orders USING (order_id)
    WHERE order_day BETWEEN '2026-10-03' AND '2026-12-31' GROUP BY ALL) USING (product_id)"""

PRODUCT_PAIRS = f"""WITH {_BASKETS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_key) AS baskets FROM members)
SELECT a.product_key AS product_a, b.product_key AS product_b, count(*) AS together,
    a.baskets AS baskets_a, b.baskets AS baskets_b, together / baskets_a AS confidence_ab,
    together / baskets_b AS confidence_ba,
    together * (SELECT count(DISTINCT order_id) FROM members) / (baskets_a * baskets_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_key < b.product_key
GROUP BY product_a, product_b, baskets_a, baskets_b HAVING together >= 3"""

FREQUENT_ITEMSETS = f"""WITH RECURSIVE {_BASKETS_CTE},
found AS (
    SELECT order_id, [product_key] AS product_keys FROM members
    UNION ALL
    SELECT order_id, list_append(product_keys, product_key) AS longer
    FROM found JOIN members USING (order_id) WHERE product_key > product_keys[-1]
    QUALIFY count(*) OVER (PARTITION BY longer) >= 20)
SELECT product_keys, len(product_keys)::INT AS set_size, count(*) AS baskets,
    baskets / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM found WHERE len(product_keys) > 1 GROUP BY product_keys"""
