"""Product recommendations based on category affinity and product popularity within a category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.joins import lookup_join
from tillstar.operators.ordered import group_sum, with_window_measures, row_number
from tillstar.storage.scratch import materialize

# Smooth each customer's category affinity with this many purchases by the average customer.
PRIOR_PURCHASES = 5.0

_RANKING_KEYS = ["overall", "chart"]
_RANKS_PER_BLOCK = 1024


def recommend(purchases_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each buyer's `top_n` highest-scoring products, excluding those already purchased.

    The score is the customer's category affinity times the product's share of that category's
    buyers. Product order is therefore the same for all customers within a category, and likewise
    across the categories a customer has never bought from. The exact top N can be found near the
    top of a few shared popularity rankings, which avoids a cross join with the full catalog.
    """
    category = F.min("category_key").alias("category_key")
    buyers = F.count("*").alias("buyers")
    purchased_df = materialize(
        purchases_df.groupBy("customer_key", "product_key").agg(category)
    )
    products_df = materialize(purchased_df.groupBy("product_key").agg(category, buyers))
    total_buyers = products_df.agg(F.sum("buyers")).first()[0] or 1
    rankings_df = materialize(
        with_window_measures(
            _explode_rankings(products_df),
            _RANKING_KEYS,
            [F.desc("buyers"), "product_key"],
            place=row_number(),
            chart_buyers=group_sum(F.col("buyers")),
        )
    )

    history_df = lookup_join(
        purchased_df.drop("category_key"), products_df, ["product_key"], "customer_key"
    )
    affinity_df = (
        _explode_rankings(history_df)
        .groupBy("customer_key", *_RANKING_KEYS)
        .agg(F.count("*").alias("owned"))
    )
    # Fetch one extra rank per purchased product so that `top_n` remain after the anti join.
    max_rank = f"owned + {top_n}"
    block_size = _RANKS_PER_BLOCK
    candidate_ranks_df = affinity_df.selectExpr(
        "*", f"explode(sequence(1L, {max_rank}, {block_size})) AS start"
    ).selectExpr(
        *affinity_df.columns,
        f"explode(sequence(start, least(start + {block_size - 1}, {max_rank}))) AS place",
    )
    candidates_df = lookup_join(
        candidate_ranks_df, rankings_df, [*_RANKING_KEYS, "place"], "customer_key"
    )

    category_weight = F.when(F.col("overall"), 0.0).otherwise(
        F.col("owned") / F.col("chart_buyers")
    )
    score = F.col("buyers") * (category_weight + PRIOR_PURCHASES / total_buyers)
    join_keys = ["customer_key", "product_key"]
    unpurchased_df = (
        candidates_df.groupBy(*join_keys)
        .agg(F.max(score).alias("score"))
        .join(purchased_df, join_keys, "anti")
    )
    # Spark also applies the rank limit before the shuffle, so tasks receive few rows per customer.
    score_window = Window.partitionBy("customer_key").orderBy(
        F.desc("score"), "product_key"
    )
    ranked_df = unpurchased_df.withColumn("rank_no", F.row_number().over(score_window))
    top_df = ranked_df.filter(F.col("rank_no") <= top_n)
    return top_df.select("customer_key", "rank_no", "product_key", "score")


def _explode_rankings(df: DataFrame) -> DataFrame:
    """Emit each row twice: once for its category ranking and once for the overall ranking."""
    stack_expr = "stack(2, false, category_key, true, 0L) AS (overall, chart)"
    return df.selectExpr("*", stack_expr).drop("category_key")
