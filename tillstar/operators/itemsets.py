"""Exact item co-occurrence counts, for baskets that may contain much of the catalog.

Pair generation is quadratic in the basket size, so it is avoided where possible:

- Items, and then itemsets, below the minimum support are pruned first.
- An itemset with support t occurs in a basket that is not among the t - 1 largest of any of its
  items. Each item can therefore skip pair generation in that many large baskets. These deferred
  baskets are checked afterwards, and only for candidates generated from the other baskets.
- When counting co-occurring items, those in the same large baskets are paired as a single group.
- The rest of a large basket is split into tiles, and tile pairs are distributed across the cluster.

The remaining pairs are generated and counted in fixed-size batches (`lot`), one task per batch.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.operators.frames import union_all
from tillstar.operators.joins import HotKeys, skew_join, lookup_join
from tillstar.storage.scratch import materialize

TILE_SIZE = 256
PAIRS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Baskets:
    """Distinct (basket, item) rows in `members`, with the `size` of each basket in `sizes`."""

    members: DataFrame
    sizes: DataFrame
    hot_baskets: HotKeys
    hot_items: HotKeys
    tile_size: int = TILE_SIZE
    pairs_per_task: int = PAIRS_PER_TASK

    @classmethod
    def of(
        cls, df: DataFrame, basket_col: str, item_col: str, tile_size: int = TILE_SIZE
    ) -> "Baskets":
        members = materialize(
            df.select(basket_col, item_col).toDF("basket", "item").distinct()
        )
        sizes = materialize(members.groupBy("basket").agg(F.count("*").alias("size")))
        hot_baskets = HotKeys(members, ["basket"], ["item"])
        return cls(
            members,
            sizes,
            hot_baskets,
            HotKeys(members, ["item"], ["basket"]),
            tile_size,
        )

    def frequent_sets(self, min_support: int) -> Iterator[DataFrame]:
        """Yield the itemsets in at least `min_support` baskets: single items, then pairs, etc.

        Each DataFrame has the sorted `items` and their support in `baskets`. The last one is empty.
        """
        item_counts = self.members.groupBy("item").agg(F.count("*").alias("baskets"))
        frequent_items = materialize(
            item_counts.filter(F.col("baskets") >= min_support)
        )
        yield frequent_items.select(F.array("item").alias("items"), "baskets")

        members = self.with_tiles(
            skew_join(self.members, frequent_items, self.hot_items, "semi")
        )
        large_members = materialize(members.filter("tiles > 1"))
        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("tiles"), "basket")
        )
        largest = large_members.withColumn("place", rank).filter(
            F.col("place") < min_support
        )
        deferred = materialize(
            largest.groupBy("item").agg(F.collect_list("basket").alias("spared"))
        )
        empty_array = F.array().cast("array<bigint>")
        occurrences = (
            skew_join(members, deferred, self.hot_items, "left")
            .withColumns(
                {"spared": F.coalesce("spared", empty_array), "prefix": empty_array}
            )
            .filter("NOT array_contains(spared, basket)")
        )
        while True:
            # Generate candidates from frequent itemsets in a basket that differ only in the last item.
            pairs, num_batches = self._combine(occurrences, ["prefix"], "spared")
            candidates = pairs.selectExpr(
                "lot",
                "basket",
                "tiles",
                "concat(prefix, array(low.item)) AS prefix",
                "high.item AS item",
                "array_union(low.spared, high.spared) AS spared",
            )
            counts = _count_baskets(candidates, num_batches, "prefix", "item", "spared")
            viable = materialize(
                counts.filter(F.col("baskets") + F.size("spared") >= min_support)
            )
            frequent = _add_deferred_counts(viable, large_members).filter(
                F.col("baskets") >= min_support
            )
            yield frequent.selectExpr("concat(prefix, array(item)) AS items", "baskets")
            if frequent.isEmpty():
                return
            hot_itemsets = HotKeys(
                candidates, ["prefix", "item"], ["basket"], exploded=True
            )
            occurrences = skew_join(candidates, frequent, hot_itemsets, "semi")

    def partner_counts(self) -> DataFrame:
        """Count the distinct other items that share a basket with each `item`, as `partners`."""
        members = self.with_tiles(self.members)
        large_members = members.filter("tiles > 1")
        # Items in the same large baskets form one group (`kind`), identified by two checksums.
        checksums = (F.bit_xor(F.xxhash64(F.lit(seed), "basket")) for seed in (1, 2))
        item_groups = materialize(
            large_members.groupBy("item").agg(F.struct(*checksums).alias("kind"))
        )
        group_sizes = materialize(
            item_groups.groupBy("kind").agg(F.count("*").alias("n"))
        )
        basket_groups = skew_join(large_members, item_groups, self.hot_items)
        basket_groups = basket_groups.selectExpr(
            "basket", "tiles", "kind AS item"
        ).distinct()
        pairs, num_batches = self._combine(basket_groups, [])
        pairs = pairs.selectExpr("lot", "low.item AS low", "high.item AS high")
        group_pairs = _count_baskets(pairs, num_batches, "low", "high")
        group_pairs = materialize(
            group_pairs.selectExpr("stack(2, low, high, high, low) AS (own, kind)")
        )
        neighbour_sizes = lookup_join(group_pairs, group_sizes, ["kind"], "own").select(
            "own", "n"
        )
        by_group = (
            group_sizes.selectExpr("kind", "n - 1 AS n")
            .union(neighbour_sizes)
            .groupBy("kind")
        )
        large_basket_counts = lookup_join(
            item_groups, by_group.agg(F.sum("n").alias("n")), ["kind"], "item"
        )

        small_members = skew_join(
            members.filter("tiles = 1"), item_groups, self.hot_items, "left"
        )
        pairs, num_batches = self._combine(small_members, [], "kind")
        pairs = pairs.selectExpr(
            "lot",
            "low.item AS low",
            "high.item AS high",
            "low.kind AS own",
            "high.kind AS kind",
        )
        cross_group_pairs = _count_baskets(
            pairs.filter("own != kind"), num_batches, "low", "high", "own", "kind"
        )
        hot_group_pairs = HotKeys(
            cross_group_pairs, ["own", "kind"], ["low", "high"], exploded=True
        )
        new_pairs = _count_baskets(
            pairs.filter("own IS NULL OR kind IS NULL"), num_batches, "low", "high"
        )
        if not item_groups.isEmpty():
            new_pairs = new_pairs.union(
                skew_join(
                    cross_group_pairs, group_pairs, hot_group_pairs, "anti"
                ).select(*new_pairs.columns)
            )
        partial_counts = (
            self.members.selectExpr("item", "0L AS n")
            .union(large_basket_counts.select("item", "n"))
            .union(new_pairs.selectExpr("explode(array(low, high))", "1L"))
        )
        return partial_counts.groupBy("item").agg(F.sum("n").alias("partners"))

    def with_tiles(self, members: DataFrame) -> DataFrame:
        """Add the number of `tiles` in each member's basket. Large baskets have more than one."""
        num_tiles = F.ceil(F.col("size") / self.tile_size).cast("int")
        tile_counts = self.large.select("basket", num_tiles.alias("tiles"))
        return skew_join(members, tile_counts, self.hot_baskets, "left").fillna(
            {"tiles": 1}
        )

    @cached_property
    def large(self) -> DataFrame:
        """The `sizes` of multi-tile baskets, materialized so a small result can be broadcast."""
        return materialize(self.sizes.filter(F.col("size") > self.tile_size))

    def _combine(
        self, members: DataFrame, group_cols: list[str], *payload_cols: str
    ) -> tuple[DataFrame, int]:
        """Generate all (`low`, `high`) pairs of members that share a basket and `group_cols`.

        Returns the pairs, partitioned by batch (`lot`), and the number of batches.
        """
        keys = ["basket", "tiles", *group_cols]
        tiled = members.groupBy(
            *keys, F.pmod(F.hash("item"), F.col("tiles")).alias("tile")
        ).agg(
            F.sort_array(F.collect_list(F.struct("item", *payload_cols))).alias(
                "members"
            )
        )
        tiled = tiled.withColumn("size", F.size("members").cast("bigint"))
        tiles = materialize(tiled.filter("size > 1 OR tiles > 1"))
        large_basket_tiles = tiles.filter("tiles > 1")
        right_tiles = large_basket_tiles.selectExpr(
            *keys, "tile AS later_tile", "members AS others"
        )
        left_tiles = large_basket_tiles.filter("tile < tiles - 1").selectExpr(
            "*", "explode(sequence(tile + 1, tiles - 1)) AS later_tile"
        )
        tile_pairs = union_all(
            [tiles, left_tiles.join(right_tiles, [*keys, "later_tile"])]
        )

        # These rows are small until exploded, so size tasks by pair count rather than by bytes.
        [pair_count] = tiles.selectExpr("sum(size * (size * tiles - 1) / 2)").first()
        parallelism = members.sparkSession.sparkContext.defaultParallelism
        num_batches = max(
            parallelism, math.ceil((pair_count or 0) / self.pairs_per_task)
        )
        batch_id = F.pmod(F.hash(*keys, "tile", "later_tile"), F.lit(num_batches))
        partners_expr = "coalesce(others, slice(members, place + 2, size(members)))"
        pairs = (
            tile_pairs.select(*keys, "members", "others", batch_id.alias("lot"))
            .repartitionById(num_batches, F.col("lot"))
            .selectExpr("*", "posexplode(members) AS (place, one)")
            .selectExpr("lot", *keys, "one", f"explode({partners_expr}) AS other")
        )
        low = "if(one.item < other.item, one, other)"
        high = "if(one.item < other.item, other, one)"
        return (
            pairs.selectExpr("lot", *keys, f"{low} AS low", f"{high} AS high"),
            num_batches,
        )


def _count_baskets(pairs: DataFrame, num_batches: int, *keys: str) -> DataFrame:
    """Count the `baskets` for each distinct value of `keys`. No task holds much over one batch.

    Batches are pre-aggregated locally, so even the most common pair is shuffled once per batch.
    """
    partial_counts = pairs.groupBy("lot", *keys).count().drop("lot")
    return (
        partial_counts.repartition(num_batches, *keys)
        .groupBy(*keys)
        .agg(F.sum("count").alias("baskets"))
    )


def _add_deferred_counts(itemsets: DataFrame, large_members: DataFrame) -> DataFrame:
    """Add the deferred (`spared`) baskets that contain a whole itemset to its `baskets` count."""
    counts = itemsets.drop("spared")
    pending = itemsets.filter("size(spared) > 0")
    if pending.isEmpty():
        return counts
    probes = pending.selectExpr(
        "prefix", "item AS last", "explode(spared) AS basket"
    ).selectExpr("*", "explode(concat(prefix, array(last))) AS item")
    hot_members = HotKeys(probes, ["basket", "item"], ["prefix", "last"], exploded=True)
    matches = skew_join(probes, large_members, hot_members, "semi").groupBy(
        "prefix", "last", "basket"
    )
    full_matches = (
        matches.count()
        .filter("count = size(prefix) + 1")
        .selectExpr("prefix", "last", "1L")
    )
    totals = (
        counts.union(full_matches)
        .groupBy("prefix", "item")
        .agg(F.sum("baskets").alias("baskets"))
    )
    return materialize(totals)
