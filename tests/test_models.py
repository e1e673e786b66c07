"""Test each model on held-out data and with insufficient training data."""

from collections import defaultdict
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import write_data_dir, fact_row, stored_category, stored_product
from tests.comparison import assert_matches_sql, connect, values
from tillstar.models import expected_sql, jobs
from tillstar.models.cancellation import predict_cancellation_risk
from tillstar.models.churn import predict_churn
from tillstar.models.forecast import forecast_revenue
from tillstar.reports.expected_sql import RFM_METRICS
from tillstar.warehouse.star import StarSnapshot, read_star

CUT_OFF = 912


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    assert scores.between(0, 1).all()
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def test_segments_have_low_within_cluster_variance(spark, large_sample):
    result_df = jobs.customer_segments(spark, large_sample)
    assert_matches_sql(result_df.drop("segment_no"), RFM_METRICS, large_sample)
    pdf = result_df.toPandas()
    log_rfm = np.log1p(
        pdf[["recency_days", "order_count", "revenue"]].astype(float).clip(lower=0)
    )
    points = ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).to_numpy()
    labels = pdf.segment_no.to_numpy()
    assert set(labels) == set(range(5))
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert distances[np.arange(len(labels)), labels].sum() <= 0.35 * (points**2).sum()
    assert (distances.argmin(axis=1) == labels).mean() >= 0.95


def test_forecast_beats_recent_mean_baseline(spark, large_sample):
    result_df = jobs.revenue_forecast(spark, large_sample)
    assert_matches_sql(
        result_df.drop("forecast"), expected_sql.FORECAST_DAYS, large_sample
    )
    pdf = result_df.toPandas().astype({"actual": float})
    assert np.isfinite(pdf.forecast).all() and (pdf.forecast >= 0).all()
    assert (pdf.forecast - pdf.actual).abs().sum() < (
        pdf.baseline - pdf.actual
    ).abs().sum()


def test_churn_model_meets_auc_threshold(spark, large_sample):
    result_df = jobs.customer_churn(spark, large_sample)
    assert_matches_sql(
        result_df.drop("churn_probability"), expected_sql.CHURN_OUTCOMES, large_sample
    )
    pdf = result_df.toPandas()
    assert area_under_curve(pdf.churn_probability, pdf.churned) >= 0.8


def test_cancellation_model_meets_auc_threshold(spark, large_sample):
    result_df = jobs.order_cancellation_risk(spark, large_sample)
    assert_matches_sql(
        result_df.drop("cancel_probability"), expected_sql.LATER_ORDERS, large_sample
    )
    pdf = result_df.toPandas()
    assert area_under_curve(pdf.cancel_probability, pdf.cancelled) >= 0.68


def test_category_model_meets_holdout_accuracy_threshold(spark, large_sample):
    result_df = jobs.product_category_fill(spark, large_sample)
    products_df = result_df.select("product_key", "known_category_key")
    assert_matches_sql(products_df, expected_sql.PRODUCTS_TO_CATEGORISE, large_sample)
    pdf = result_df.toPandas()
    assert pdf.confidence.between(0, 1).all()
    held_out = pdf.dropna()
    assert (
        held_out.predicted_category_key == held_out.known_category_key
    ).mean() >= 0.8


def test_recommendations_beat_bestseller_baseline(spark, large_sample):
    past_items = defaultdict(set)
    future_items = defaultdict(set)
    buyer_counts = defaultdict(int)
    purchases_sql = f"""SELECT DISTINCT customer_key, product_key, date_key <= {CUT_OFF}
        FROM dw_fact WHERE quantity > 0"""
    for buyer, item, is_past in connect(large_sample).execute(purchases_sql).fetchall():
        (past_items if is_past else future_items)[buyer].add(item)
        buyer_counts[item] += is_past
    bestsellers = sorted(buyer_counts, key=lambda item: (-buyer_counts[item], item))
    baseline_hits = sum(
        item in future_items[buyer]
        for buyer, purchased in past_items.items()
        for item in islice(
            (candidate for candidate in bestsellers if candidate not in purchased), 10
        )
    )
    recommendations = jobs.product_recommendations(spark, large_sample).collect()
    assert len(recommendations) == 10 * len(past_items)
    assert (
        sum(
            row.product_key in future_items[row.customer_key] for row in recommendations
        )
        > baseline_hits
    )


def test_recommendations_match_full_catalog_scoring(spark, odd_sample):
    recommendations_df = jobs.product_recommendations(spark, odd_sample)
    assert_matches_sql(recommendations_df, expected_sql.RECOMMENDATIONS, odd_sample)


@pytest.mark.parametrize(
    "estimate",
    [
        lambda star: predict_churn(star.facts, CUT_OFF, 184).drop("churned"),
        lambda star: forecast_revenue(star, CUT_OFF, 1096).drop("actual"),
        lambda star: predict_cancellation_risk(star, CUT_OFF).drop("cancelled"),
    ],
    ids=["churn", "forecast", "cancellation"],
)
def test_future_outcomes_do_not_leak_into_predictions(spark, small_sample, estimate):
    star = read_star(spark, small_sample)
    after_cutoff = F.col("date_key") > CUT_OFF
    altered_facts_df = star.facts.withColumns(
        {
            "date_key": F.when(after_cutoff, 1400).otherwise(F.col("date_key")),
            "order_status": F.when(after_cutoff, "cancelled").otherwise(
                F.col("order_status")
            ),
        }
    )
    altered_star = StarSnapshot(
        altered_facts_df, star.categories, star.customers, star.products
    )
    expected, actual = (
        [row[-1] for row in values(estimate(snapshot))]
        for snapshot in (star, altered_star)
    )
    assert expected and actual == pytest.approx(expected, rel=1e-6)


@pytest.mark.parametrize(
    "job, column, expected",
    [
        (jobs.customer_segments, "segment_no", {0}),
        (jobs.revenue_forecast, "forecast", {0}),
        (jobs.customer_churn, "churn_probability", {0.5}),
        (jobs.order_cancellation_risk, "cancel_probability", {1 / 3}),
        (jobs.product_recommendations, "product_key", set()),
        (jobs.product_category_fill, "predicted_category_key", {None}),
    ],
)
def test_model_handles_insufficient_training_data(
    spark, tmp_path, job, column, expected
):
    facts = [fact_row(1, "-5", date_key=900), fact_row(2, date_key=1050)]
    data_dir = write_data_dir(tmp_path, dw_fact=facts, dw_product=[stored_product(1)])
    assert {row[column] for row in job(spark, data_dir).collect()} == expected


def test_single_known_category_is_predicted_for_any_name(spark, tmp_path):
    products = [stored_product(1), stored_product(2, product_name="", category="")]
    data_dir = write_data_dir(
        tmp_path, dw_product=products, dw_category=[stored_category("TOYS ")]
    )
    assert values(jobs.product_category_fill(spark, data_dir)) == [(2, None, 1, 1.0)]


def test_rarest_of_many_categories_affects_cancellation_risk(spark, tmp_path):
    history = [(key, "Shipped", 1) for key in range(1, 40) for _ in range(12)]
    history += [(40, "Cancelled", 1)] * 8 + [(key, "", CUT_OFF + 1) for key in (40, 41)]
    facts = [
        fact_row(index, category_key=key, order_status=status, date_key=day)
        for index, (key, status, day) in enumerate(history)
    ]
    risks_df = jobs.order_cancellation_risk(
        spark, write_data_dir(tmp_path, dw_fact=facts)
    )
    (_, rare_risk), (_, unseen_risk) = values(
        risks_df, "order_id", "cancel_probability"
    )
    assert rare_risk > 0.5 > unseen_risk
