"""Test approximate report error bounds and report behavior on small or empty fact tables."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests.builders import write_data_dir, fact_row, stored_customer
from tests.comparison import connect, values
from tillstar.reports import jobs
from tillstar.reports.expected_sql import DATED_FACTS_CTE


def query(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).execute(f"WITH {DATED_FACTS_CTE} {sql}").fetchall()


@pytest.fixture(params=["odd_sample", "large_sample"])
def sample(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, sample):
    exact_rows = query(
        sample,
        """SELECT period, count(*), count(DISTINCT customer_key), count(DISTINCT product_key),
            count(DISTINCT order_id)
        FROM (SELECT *, unnest([strftime(calendar_date, '%Y-%m'), year || '-Q' || quarter,
            year::VARCHAR, 'all']) AS period FROM dated)
        GROUP BY period ORDER BY period""",
    )
    approx_rows = values(jobs.approx_distinct_kpis(spark, sample))
    for approx_row, exact_row in zip(approx_rows, exact_rows, strict=True):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, sample):
    groups = query(
        sample, "SELECT (category_key, year), list(line_total) FROM dated GROUP BY ALL"
    )
    totals = {group: sorted(amounts) for group, amounts in groups}
    rows = values(jobs.approx_line_total_quantiles(spark, sample))
    expected = [
        (*group, pct) for group in sorted(totals) for pct in (25, 50, 75, 90, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for category, year, percentile, count, value in rows:
        amounts = totals[category, year]
        rank = count * percentile / 100
        tol = 0.001 * count + 1
        assert count == len(amounts) and value in amounts
        assert (
            bisect_left(amounts, value) - tol
            <= rank
            <= bisect_right(amounts, value) + tol
        )


def test_heavy_hitters_include_all_frequent_keys_and_no_rare_keys(spark, sample):
    counts = dict(
        query(
            sample,
            """SELECT ('product', product_key), count(*) FROM dw_fact GROUP BY ALL
            UNION ALL SELECT ('customer', customer_key), count(*) FROM dw_fact GROUP BY ALL""",
        )
    )
    num_lines = sum(counts.values()) // 2
    rows = values(jobs.approx_heavy_hitters(spark, sample))
    assert {key for key, n in counts.items() if n >= 0.001 * num_lines} <= {
        row[:2] for row in rows
    }
    for entity, key, estimate, total in rows:
        assert total == num_lines and counts[entity, key] >= 0.0005 * num_lines
        assert abs(estimate - counts[entity, key]) <= 0.0005 * num_lines


def test_centrality_matches_exact_pagerank_on_full_graph(spark, odd_sample):
    edges = query(
        odd_sample,
        """SELECT a.product_key, b.product_key, count(DISTINCT order_id)
        FROM dw_fact a JOIN dw_fact b USING (order_id)
        WHERE a.quantity > 0 AND b.quantity > 0 AND a.product_key <> b.product_key GROUP BY ALL""",
    )
    node_index = {
        key: index for index, key in enumerate(sorted({edge[0] for edge in edges}))
    }
    weights = np.zeros((len(node_index), len(node_index)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weight
    coefficients = np.eye(len(node_index)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(
        coefficients, np.full(len(node_index), 0.15 / len(node_index))
    )

    rows = values(jobs.product_centrality(spark, odd_sample))
    assert [row[:3] for row in rows] == list(
        zip(node_index, (weights > 0).sum(0), weights.sum(0))
    )
    assert [row[3] for row in rows] == pytest.approx(exact_scores, rel=1e-3)


def test_reports_are_sorted_by_period_or_rank(spark, small_sample):
    months = [
        (row.year, row.month)
        for row in jobs.sales_by_month(spark, small_sample).collect()
    ]
    assert months == sorted(months)
    ranks = [row.rank_no for row in jobs.top_products(spark, small_sample).collect()]
    assert ranks == list(range(1, 11))


def test_top_customers_merges_matching_names_and_breaks_ties_by_name_nulls_first(
    spark, tmp_path
):
    customers = [("b", "X"), ("B ", "x"), ("a", ""), ("a", None)]
    data_dir = write_data_dir(
        tmp_path,
        dw_customer=[
            stored_customer(1, full_name=name, country=country)
            for name, country in customers
        ],
        dw_fact=[
            fact_row(1, total, customer_key=key)
            for key, total in enumerate("1122", start=1)
        ],
    )
    assert values(jobs.top_customers(spark, data_dir)) == [
        (1, "a", None, 1, 2),
        (2, "a", "", 1, 2),
        (3, "B ", "X", 2, 2),
    ]


def test_dashboard_returns_zeros_for_empty_warehouse(spark, tmp_path):
    panels = values(jobs.dashboard_refresh(spark, write_data_dir(tmp_path)))
    assert panels == [("kpi_summary", 1, "total", None, 0, 0, 0, 0, 0, 0)]


@pytest.mark.parametrize(
    "job",
    [
        jobs.daily_revenue_trend,
        jobs.customer_rfm,
        jobs.customer_duplicate_groups,
        jobs.frequent_baskets,
        jobs.product_centrality,
        jobs.approx_heavy_hitters,
    ],
)
def test_report_returns_no_rows_for_empty_warehouse(spark, tmp_path, job):
    assert job(spark, write_data_dir(tmp_path)).collect() == []
