"""Customer segmentation using k-means on recency, frequency and monetary (RFM) metrics."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.models.probability import log_size
from tillstar.operators.concurrency import run_concurrently
from tillstar.reports.customers import compute_rfm_metrics

_SEEDS = (1, 2, 3)


def cluster_customers(facts_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster buyers on their standardised log recency, frequency and spend.

    k-means can converge to a poor local optimum, so it is fitted with several seeds and the model
    with the lowest training cost is used.
    """
    rfm_df = compute_rfm_metrics(facts_df)
    features = [log_size(name) for name in ("recency_days", "order_count", "revenue")]
    stats = rfm_df.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in features)
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm_df.withColumn("segment_no", F.lit(0))
    scaled_features = (
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(features, stats, strict=True)
    )
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )

    def fit(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, tol=1e-2, predictionCol="segment_no"
        ).fit(features_df)

    models = run_concurrently(
        facts_df.sparkSession, *(partial(fit, seed) for seed in _SEEDS)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")
