"""DuckDB reference query that computes the expected REST ingestion result for tests."""

from tillstar.quality.expected_sql import RESOURCE_CTES

ENDPOINT_REPORT = rf"""WITH {RESOURCE_CTES},
endpoints AS (
    SELECT endpoint, count(*) AS fetches, count(*) - count(attempt) AS failed_fetches,
        coalesce(sum(len(records)), 0)::BIGINT AS records_read
    FROM fetches GROUP BY endpoint),
checked AS (
    SELECT '/users' AS endpoint, count(*) AS passed FROM valid_users
    UNION ALL SELECT '/posts', count(*) FROM valid_posts
    UNION ALL SELECT '/comments', count(*) FROM valid_comments)
SELECT endpoint, 'api_' || translate(endpoint, '/\', '__') AS group_name, fetches, failed_fetches,
    records_read, coalesce(passed, records_read) AS records_valid,
    records_read - records_valid AS records_invalid
FROM endpoints LEFT JOIN checked USING (endpoint)"""
