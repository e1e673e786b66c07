"""Expected source job results as DuckDB SQL, used as the reference in tests."""


def entity(file_name: str) -> str:
    return f"""CASE WHEN contains(lower({file_name}), 'customer') THEN 'customers'
        WHEN contains(lower({file_name}), 'product') THEN 'products'
        WHEN contains(lower({file_name}), 'order_detail') THEN 'order_lines'
        WHEN contains(lower({file_name}), 'order') THEN 'orders' END"""


# CTEs defining `fetches` (one row per fetch and endpoint) and `api_records`.
API_CTES = """
api_answers AS (
    SELECT fetch_id, endpoint, attempt, CASE WHEN json_valid(body) THEN body END::JSON AS document
    FROM api_responses WHERE http_status = 200 AND attempt BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY fetch_id, endpoint ORDER BY attempt, response_id) = 1),
fetches AS (
    SELECT fetch_id, endpoint, attempt,
        CASE WHEN json_type(document) = 'ARRAY'
            AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_extract(document, '$[*]') END AS records
    FROM (SELECT DISTINCT fetch_id, endpoint FROM api_responses)
    LEFT JOIN api_answers USING (fetch_id, endpoint)),
api_records AS (
    SELECT fetch_id, endpoint, generate_subscripts(records, 1)::INT AS item_no,
        unnest(records) AS record
    FROM fetches)"""

FETCH_OUTCOMES = f"""WITH {API_CTES}
SELECT fetch_id, endpoint,
    if(attempt IS NULL, 'failed', if(records IS NULL, 'unusable', 'ok')) AS outcome,
    coalesce(attempt, 3) AS attempts_used, [0, 2, 6][coalesce(attempt, 3)] AS wait_seconds,
    coalesce(len(records), 0) AS record_count
FROM fetches"""

FILE_ROUTES = f"""
SELECT delivered_as, source_file, count(*) AS row_count, {entity("source_file")} AS entity,
    entity IS DISTINCT FROM delivered_as AS misrouted
FROM (SELECT 'customers' AS delivered_as, source_file FROM feed_customers
    UNION ALL SELECT 'products', source_file FROM feed_products
    UNION ALL SELECT 'orders', source_file FROM feed_orders
    UNION ALL SELECT 'order_lines', source_file FROM feed_order_lines)
GROUP BY delivered_as, source_file"""
