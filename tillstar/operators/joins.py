"""Skew-aware equi-joins that distribute hot keys across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
and never splits the right side of an outer join. That excludes the most common warehouse joins,
such as facts against a per-product aggregate, so hot keys are detected with a sketch and salted.
"""

import heapq
import math
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.sizes import (
    fits_broadcast,
    fits_single_partition,
    estimate_input_bytes,
    is_small,
    get_shuffle_partitions,
)
from tillstar.operators.sketches import find_frequent_values

# Minimum fraction of rows for a key to count as hot. This caps a table at 4,000 hot keys.
MIN_HOT_KEY_SHARE = 0.0005

# Below this fraction of the other side's size, a table is cheaper to join than to prune.
_PRUNING_THRESHOLD = 0.2


def find_hot_keys(rows: DataFrame, *keys: Column) -> list[dict[int, int]]:
    """For each of `keys`, map the values too frequent for one partition to their salt counts."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    # Target half a partition per salt, leaving room for the other keys in the same task.
    min_share = max(1 / (2 * num_partitions), MIN_HOT_KEY_SHARE)
    salt_counts = [{} for _ in keys]
    stacked = rows.select(F.posexplode(F.array(*keys)).alias("place", "key"))
    frequent = find_frequent_values(stacked, "key", min_share, ["place"])
    for key_index, value, estimate, total in frequent.collect():
        if (num_salts := math.ceil(2 * num_partitions * estimate / total)) > 1:
            salt_counts[key_index][value] = num_salts
    return salt_counts


class HotKeys:
    """Lazily detects and salts the keys that have too many rows for one task.

    `salt_cols` distinguish rows with the same key. Salts are a hash of these columns, so they are
    deterministic across task retries. `within` optionally gives the hot values of a subset of the
    key columns; if there are none, detection is skipped. It is also skipped if the input files of
    `rows` are small, unless the rows are `exploded` and may be much larger than their input.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        salt_cols: Sequence[str],
        within: "HotKeys | None" = None,
        exploded: bool = False,
    ):
        self.rows = rows
        self.keys = list(keys)
        self._spread_by = list(salt_cols)
        self._within = within
        self.exploded = exploded

    @classmethod
    def of_each(
        cls, rows: DataFrame, keys: Sequence[str], salt_col: str
    ) -> list["HotKeys"]:
        """Eagerly detect the hot values of several key columns in a single scan."""
        instances = [cls(rows, [key], [salt_col]) for key in keys]
        if not fits_single_partition(rows):
            detected = find_hot_keys(
                rows, *(instance._hash() for instance in instances)
            )
            for instance, salt_counts in zip(instances, detected, strict=True):
                instance.ways = salt_counts
        return instances

    @cached_property
    def ways(self) -> dict[int, int]:
        """The number of salts for each hot key, indexed by the key's hash."""
        if self._within and not self._within.ways:
            return {}
        if fits_single_partition(self.rows) and not self.exploded:
            return {}
        return find_hot_keys(self.rows, self._hash())[0]

    @cached_property
    def parts(self) -> Column:
        """A column with the number of salts for each row's key."""
        entries = ", ".join(f"{key}L, {count}" for key, count in self.ways.items())
        # Spark map lookups are linear, so rule out non-hot keys with a set membership test first.
        is_hot = self._hash().isin(*self.ways)
        return F.when(is_hot, F.expr(f"map({entries})")[self._hash()]).otherwise(1)

    def salt(
        self, skewed: DataFrame, other: DataFrame, salt_name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Assign each `skewed` row a salt and replicate each `other` row for all its key's salts."""
        row_salt = F.pmod(F.hash(*self._spread_by), self.parts)
        all_salts = F.explode(F.sequence(F.lit(0), self.parts - 1))
        return skewed.withColumn(salt_name, row_salt), other.withColumn(
            salt_name, all_salts
        )

    def _hash(self) -> Column:
        """Hash the key as its type in `rows`: hashes are type-dependent and join sides may differ."""
        types = dict(self.rows.dtypes)
        return F.xxhash64(*(F.col(key).try_cast(types[key]) for key in self.keys))


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    hot_keys: HotKeys,
    how: str = "inner",
    other_hot_keys: HotKeys | None = None,
    may_broadcast: bool = True,
) -> DataFrame:
    """Join on `hot_keys.keys` with salting. Equivalent to a plain inner, left, semi or anti join.

    `hot_keys` describes `rows` and may be computed on any cheaper DataFrame with the same keys. For
    inner and left joins, `other_hot_keys` does the same for an `other` with duplicate keys. If
    `other` is within the broadcast threshold, Spark does not shuffle `rows` and nothing is salted.
    If `may_broadcast` is false, both sides are shuffled regardless of size.
    """
    if how not in (
        ("inner", "left") if other_hot_keys else ("inner", "left", "semi", "anti")
    ):
        raise ValueError(f"a {how} join cannot be salted this way")
    if not may_broadcast:
        rows = rows.hint("merge")
    is_small_input = not (
        other_hot_keys or hot_keys.exploded
    ) and fits_single_partition(rows)
    if is_small_input or (may_broadcast and fits_broadcast(other)):
        return rows.join(other, hot_keys.keys, how)
    salt_names = []
    if hot_keys.ways:
        rows, other = hot_keys.salt(rows, other, "_salt")
        salt_names.append("_salt")
    if not (other_hot_keys and other_hot_keys.ways):
        return rows.join(other, hot_keys.keys + salt_names, how).drop(*salt_names)
    other, rows = other_hot_keys.salt(
        other.withColumn("_matched", F.lit(True)), rows, "_other_salt"
    )
    salt_names.append("_other_salt")
    # A key that is hot in `other` always has a match, so drop its unmatched replicas.
    joined = rows.join(other, hot_keys.keys + salt_names, how)
    filtered = joined.filter(
        F.col("_matched").isNotNull() | (other_hot_keys.parts == 1)
    )
    return filtered.drop("_matched", *salt_names)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Join possibly skewed `rows` to a lookup `table` with few rows per key."""
    return salted_join(
        rows, prune_by_keys_if_large(table, rows, keys[0]), keys, salt_col, how
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Like `lookup_join`, for a `table` that is derived from `rows` and so has nothing to prune."""
    return skew_join(rows, table, HotKeys(rows, keys, [salt_col]), how)


def lookup_join_stored(
    rows: DataFrame,
    stored: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    how: str = "inner",
) -> DataFrame:
    """Like `lookup_join`, for a table joined on every run; see `disable_broadcast_if_large`."""
    pruned = prune_by_keys_if_large(stored, rows, keys[0])
    hot_keys = HotKeys(rows, keys, [salt_col])
    return skew_join(rows, pruned, hot_keys, how, may_broadcast=is_small(stored))


def disable_broadcast_if_large(table: DataFrame) -> DataFrame:
    """Prevent the next join from broadcasting `table`, unless its total input size is small.

    Spark estimates a projection's size from its share of the row width. IDs compress far less than
    text columns, so Spark would collect millions of them on the driver for every join.
    """
    return table if is_small(table) else table.hint("merge")


def anti_join_stored(
    rows: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `rows` whose key is not in `stored`. Expects one row per key in `rows`."""
    existing_keys = prune_by_keys_if_large(stored.select(*keys), rows, keys[0])
    return rows.join(disable_broadcast_if_large(existing_keys), list(keys), "anti")


def prune_by_keys(table: DataFrame, probe: DataFrame, key: str) -> DataFrame:
    """Filter `table` at scan time, ahead of a join to `probe`.

    This keeps a small batch from reading and shuffling the whole warehouse. Where keys increase
    over time, range predicates on the probe keys let Parquet skip files from other periods.
    If there are few keys, a semi join keeps only the exact matches.
    """
    if _PRUNING_THRESHOLD * estimate_input_bytes(probe) > estimate_input_bytes(table):
        return table
    keys = probe.select(key)
    if dict(keys.dtypes)[key] in ("int", "bigint") and not is_small(table):
        predicates = (
            f"`{key}` BETWEEN {low} AND {high}" for low, high in key_ranges(keys, key)
        )
        table = table.filter(" OR ".join(predicates) or "false")
    return table.join(keys, key, "semi") if is_small(keys) else table


def prune_by_keys_if_large(table: DataFrame, probe: DataFrame, key: str) -> DataFrame:
    """Apply `prune_by_keys`, unless joining the whole table is cheaper than recomputing `probe`."""
    return table if fits_single_partition(table) else prune_by_keys(table, probe, key)


def key_ranges(rows: DataFrame, key: str, most: int = 16) -> list[tuple[int, int]]:
    """Return up to `most` ranges that tightly cover all values of an integer `key`.

    One mistyped ID could stretch a single range over the whole table. Values are instead grouped
    into buckets about 1% wide (roughly 8,000 for 64-bit keys) and split at the widest gaps.
    """
    value = F.col(key).cast("double")
    bucket = F.round(F.signum(value) * F.log1p(F.abs(value)) * 100)
    buckets = sorted(
        rows.dropna(subset=key).groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    )
    if not buckets:
        return []
    bucket_ids, lows, highs = zip(*buckets, strict=True)
    gaps = (
        (curr - prev, index)
        for index, (prev, curr) in enumerate(pairwise(bucket_ids), 1)
    )
    split_points = sorted(
        index for width, index in heapq.nlargest(most - 1, gaps) if width > 1
    )
    segments = pairwise([0, *split_points, len(buckets)])
    return [(lows[start], highs[end - 1]) for start, end in segments]
