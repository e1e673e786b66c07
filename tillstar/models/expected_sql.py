"""The fixed parts of the models' results, stated in DuckDB SQL for the tests to compare with."""

from tillstar.models.recommendations import PRIOR_PURCHASES

FORECAST_DAYS = """
SELECT category_key, DATE '2022-12-31' + date_key::INT AS calendar_date,
    coalesce(sum(line_total), 0)::DECIMAL(22,2) AS actual, baseline
FROM (
    SELECT category_key, unnest(range(1005, 1097)) AS date_key,
        coalesce(sum(line_total) FILTER (dw_fact.date_key > 976), 0)::DOUBLE / 28 AS baseline
    FROM dw_fact WHERE dw_fact.date_key BETWEEN 1 AND 1004 GROUP BY category_key)
LEFT JOIN dw_fact USING (category_key, date_key)
GROUP BY ALL"""

CHURN_OUTCOMES = """
SELECT customer_key, 912 - max(date_key)::BIGINT AS recency_days,
    count(DISTINCT order_id) AS order_count,
    customer_key NOT IN (SELECT customer_key FROM dw_fact WHERE date_key BETWEEN 913 AND 1096)
        AS churned
FROM dw_fact WHERE date_key <= 912 GROUP BY customer_key"""

LATER_ORDERS = """
SELECT order_id, arg_min(customer_key, fact_key) AS customer_key,
    sum(line_total)::DECIMAL(22,2) AS order_value,
    lower(rtrim(arg_min(order_status, fact_key), ' ')) = 'cancelled' AS cancelled
FROM dw_fact GROUP BY order_id HAVING arg_min(date_key, fact_key) > 912"""

PRODUCTS_TO_CATEGORISE = """
SELECT product_key, min(category_key) AS known_category_key
FROM dw_product
LEFT JOIN dw_category ON lower(rtrim(category, ' ')) = lower(rtrim(category_name, ' '))
GROUP BY product_key, product_id HAVING known_category_key IS NULL OR product_id % 5 = 0"""

# Scores every product for every customer, which is what the job avoids.
RECOMMENDATIONS = f"""WITH
purchases AS (FROM dw_fact WHERE quantity > 0 AND date_key <= 912),
catalog AS (
    SELECT *, sum(buyers) OVER (PARTITION BY shelf) AS shelf_buyers, sum(buyers) OVER () AS everyone
    FROM (SELECT product_key, min(category_key) AS shelf, count(DISTINCT customer_key) AS buyers
        FROM purchases GROUP BY ALL)),
tastes AS (
    SELECT customer_key, shelf, count(DISTINCT product_key) AS owned
    FROM purchases JOIN catalog USING (product_key) GROUP BY ALL),
scored AS (
    SELECT customer_key, product_key,
        buyers * (coalesce(owned, 0) / shelf_buyers + {PRIOR_PURCHASES}::DOUBLE / everyone) AS score
    FROM (SELECT customer_key, unnest((SELECT list(product_key) FROM catalog)) AS product_key
        FROM tastes GROUP BY customer_key)
    ANTI JOIN purchases USING (customer_key, product_key)
    JOIN catalog USING (product_key) LEFT JOIN tastes USING (customer_key, shelf))
SELECT customer_key,
    (row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, product_key))::INT
        AS rank_no,
    product_key, score
FROM scored QUALIFY rank_no <= 10"""
