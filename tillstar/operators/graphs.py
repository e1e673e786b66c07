"""Connected components and PageRank. Each iteration starts from a materialized table."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.operators.frames import union_all
from tillstar.operators.itemsets import Baskets
from tillstar.operators.joins import skew_join, lookup_join
from tillstar.storage.scratch import materialize

# Aggregating a block of this many members uses about 200 MB of memory.
_MEMBERS_PER_BLOCK = 4_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` of a two-column edge list to its component's smallest node, `root`.

    Root nodes are excluded. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge
    count, and the number of iterations is logarithmic in the path length.
    """
    src, dst = (F.col(name) for name in edges.columns)
    oriented_edges = edges.filter(src != dst).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current_edges = materialize(oriented_edges.distinct())
    while not _is_star_forest(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)).distinct())
    return current_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (centre, neighbour)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(edges)
    roots = adjacency.groupBy("centre").agg(
        F.least(F.min("neighbour"), "centre").alias("root")
    )
    joined = lookup_join(
        adjacency.filter("neighbour > centre"), roots, ["centre"], "neighbour"
    )
    return joined.selectExpr("neighbour AS node", "root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    joined = lookup_join(edges, min_neighbours, ["node"], "root")
    return joined.selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    by_node = _symmetrize_edges(edges).groupBy("centre")
    degrees = by_node.agg(
        F.count("*").alias("links"), F.min("neighbour").alias("lowest")
    )
    return degrees.filter("lowest < centre AND links > 1").isEmpty()


def basket_pagerank(
    baskets: Baskets, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank of items, where an edge's weight is the number of shared baskets.

    Returns the `strength` and `score` of each `item` that has an edge. Edges are never enumerated:
    each iteration sums values per basket and distributes the sum to its items, so the cost is
    linear in the number of members. Baskets are partitioned into blocks once and persisted, so an
    iteration shuffles only one value per item to and from each block that contains it. Large
    baskets are aggregated with joins instead, which can split them across tasks.

    With x = score / strength, PageRank solves (strength - damping * weights) x = teleport. That
    matrix is symmetric positive definite, so the conjugate gradient method applies and needs far
    fewer iterations than power iteration. Its inverse is non-negative, so bounding the residuals
    by a fraction of the teleport term bounds each score's relative error by the same fraction.
    """
    large_members = materialize(
        skew_join(baskets.members, baskets.large, baskets.hot_baskets)
    )
    with _persist_basket_blocks(baskets) as (basket_blocks, num_blocks):
        small_members = basket_blocks.selectExpr(
            "block", "size", "explode(items) AS item"
        )
        items = union_all([small_members, large_members]).groupBy("item")
        items = materialize(items.agg(F.sum(F.col("size") - 1).alias("strength")))
        routing = small_members.select("item", "block").distinct().groupBy("item")
        routing = materialize(
            routing.agg(F.sort_array(F.collect_list("block")).alias("blocks"))
        )
        has_large_baskets = not large_members.isEmpty()

        def sum_neighbours(values: DataFrame) -> DataFrame:
            sums = _neighbour_sums_by_block(
                basket_blocks, num_blocks, values.join(routing.hint("merge"), "item")
            )
            if has_large_baskets:
                sums = sums.union(
                    _neighbour_sums_by_join(baskets, large_members, values)
                )
            return sums.groupBy("item").agg(F.sum("value").alias("neighbour_sum"))

        return _solve_conjugate_gradient(items, sum_neighbours, damping, tolerance)


def _solve_conjugate_gradient(
    items: DataFrame,
    sum_neighbours: Callable[[DataFrame], DataFrame],
    damping: float,
    tolerance: float,
) -> DataFrame:
    """Solve for the PageRank scores with the conjugate gradient method.

    `sum_neighbours` multiplies the items' `value` vector by the weight matrix.
    """
    num_items, total_strength = items.agg(F.count("*"), F.sum("strength")).first()
    if not num_items:
        return items.withColumn("score", F.lit(0.0))

    teleport = (1 - damping) / num_items
    strength, x, residual, direction, matvec = map(
        F.col, ("strength", "x", "residual", "direction", "image")
    )
    # Initialize scores in proportion to strength, so the first residual has a closed form.
    state = items.withColumns(
        {
            "x": F.lit(1 / total_strength),
            "residual": teleport - strength * ((1 - damping) / total_strength),
            "direction": F.lit(0.0),
        }
    )
    prev_sq_norm = float("inf")
    while True:
        sq_norm, max_residual, score_sum = state.agg(
            F.sum(residual * residual / strength),
            F.max(F.abs(residual)),
            F.sum(x * strength),
        ).first()
        # Normalizing the scores to sum to 1 can double the error.
        if max_residual <= teleport * tolerance / 3:
            return state.select(
                "item", "strength", (x * strength / score_sum).alias("score")
            )
        next_direction = residual / strength + sq_norm / prev_sq_norm * direction
        state = state.withColumn("direction", next_direction)
        sums = sum_neighbours(state.select("item", direction.alias("value")))
        # Force a sort-merge join: a broadcast would collect all items on the driver each iteration.
        state = materialize(
            state.join(sums.hint("merge"), "item")
            .withColumn(
                "image", strength * direction - damping * F.col("neighbour_sum")
            )
            .drop("neighbour_sum")
        )
        step = sq_norm / state.agg(F.sum(direction * matvec)).first()[0]
        state = state.withColumns(
            {"x": x + step * direction, "residual": residual - step * matvec}
        )
        prev_sq_norm = sq_norm


@contextmanager
def _persist_basket_blocks(baskets: Baskets) -> Iterator[tuple[DataFrame, int]]:
    """Yield the `items` of single-tile baskets, persisted by `block`, and the number of blocks."""
    members = baskets.with_tiles(baskets.members).filter(
        "tiles = 1 AND basket IS NOT NULL"
    )
    parallelism = members.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        parallelism, math.ceil(baskets.members.count() / _MEMBERS_PER_BLOCK)
    )
    basket_blocks = (
        members.select(
            "basket", "item", F.pmod(F.hash("basket"), F.lit(num_blocks)).alias("block")
        )
        .repartitionById(num_blocks, F.col("block"))
        .groupBy("block", "basket")
        .agg(
            F.count("*").alias("size"),
            F.collect_list(F.struct("item"))["item"].alias("items"),
        )
        .filter("size > 1")
        .drop("basket")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        # Spark only reuses a cache's partitioning once the cache is populated.
        basket_blocks.count()
        yield basket_blocks, num_blocks
    finally:
        basket_blocks.unpersist()


def _neighbour_sums_by_block(
    basket_blocks: DataFrame, num_blocks: int, values: DataFrame
) -> DataFrame:
    """For each item and block, sum `value` over the other members of the item's baskets."""

    def sum_block(baskets: pa.Table, lookup: pa.Table) -> pa.Table:
        # Null items have no value, so map them to an extra index past the end.
        indices = pc.index_in(
            pc.list_flatten(baskets["items"]), lookup["item"]
        ).fill_null(len(lookup))
        indices = indices.to_numpy()
        sizes = baskets["size"].to_numpy()
        member_values = np.append(lookup["value"].to_numpy(), 0)[indices]
        neighbour_sums = (
            np.repeat(np.add.reduceat(member_values, np.cumsum(sizes) - sizes), sizes)
            - member_values
        )
        item_sums = np.bincount(indices, neighbour_sums, len(lookup) + 1)
        return pa.table({"item": lookup["item"], "value": item_sums[:-1]})

    block_values = values.select(F.explode("blocks").alias("block"), "item", "value")
    block_values = block_values.repartitionById(num_blocks, F.col("block"))
    cogrouped = basket_blocks.groupBy("block").cogroup(block_values.groupBy("block"))
    return cogrouped.applyInArrow(sum_block, block_values.drop("block").schema)


def _neighbour_sums_by_join(
    baskets: Baskets, members: DataFrame, values: DataFrame
) -> DataFrame:
    """For each row of `members`, sum `value` over the other members of its basket."""
    member_values = skew_join(members, values, baskets.hot_items)
    basket_sums = member_values.groupBy("basket").agg(
        F.sum("value").alias("basket_sum")
    )
    joined = skew_join(member_values, basket_sums, baskets.hot_baskets)
    return joined.selectExpr("item", "basket_sum - value AS value")
