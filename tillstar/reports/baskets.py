"""Market basket analysis. A basket is the set of products with a positive quantity in an order."""

from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.concurrency import run_concurrently
from tillstar.operators.frames import union_all
from tillstar.operators.graphs import basket_pagerank
from tillstar.operators.itemsets import Baskets
from tillstar.operators.joins import lookup_join


def find_product_pairs(facts_df: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs in at least `min_baskets` baskets, with lift and both confidences."""
    baskets = _build_baskets(facts_df)
    single_items_df, pair_itemsets_df = islice(baskets.frequent_sets(min_baskets), 2)
    pairs_df = pair_itemsets_df.selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS together"
    )
    for side, other_side in ("ab", "ba"):
        counts_df = single_items_df.selectExpr(
            f"items[0] AS product_{side}", f"baskets AS baskets_{side}"
        )
        pairs_df = lookup_join(
            pairs_df, counts_df, [f"product_{side}"], f"product_{other_side}"
        )
    return pairs_df.selectExpr(
        "product_a",
        "product_b",
        "together",
        "baskets_a",
        "baskets_b",
        "together / baskets_a AS confidence_ab",
        "together / baskets_b AS confidence_ba",
        f"double(together) * {baskets.sizes.count()} / (double(baskets_a) * baskets_b) AS lift",
    )


def find_frequent_itemsets(facts_df: DataFrame, min_baskets: int = 20) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least `min_baskets` baskets."""
    baskets = _build_baskets(facts_df)
    itemsets_df = union_all(islice(baskets.frequent_sets(min_baskets), 1, None))
    return itemsets_df.select(
        F.col("items").alias("product_keys"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(baskets.sizes.count())).alias("support"),
    )


def compute_product_centrality(facts_df: DataFrame) -> DataFrame:
    """Compute each product's degree, weighted degree and PageRank in the co-purchase graph."""
    baskets = _build_baskets(facts_df)
    scores_df, degrees_df = run_concurrently(
        facts_df.sparkSession, lambda: basket_pagerank(baskets), baskets.partner_counts
    )
    return scores_df.join(degrees_df, "item").selectExpr(
        "item AS product_key", "partners AS neighbours", "strength", "score"
    )


def _build_baskets(facts_df: DataFrame) -> Baskets:
    return Baskets.of(facts_df.filter("quantity > 0"), "order_id", "product_key")
