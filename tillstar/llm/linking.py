"""Connected components within groups under a pairwise predicate, without enumerating all pairs.

Within a block, one member at a time is tested against the unvisited members, so a block of mutual
duplicates needs one comparison per member. Groups too large for one block are split. A few members,
the anchors, are replicated to every block, which connects their matches across blocks. Only the
remaining unmatched members (flagged `stray`) still need to be compared with other blocks.

In a sparse group, such as a long chain of revisions, nearly all members are unmatched. Such a group
can be searched again within the small neighbourhoods it was built from.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.operators.graphs import connected_components
from tillstar.operators.joins import salted_join
from tillstar.storage.scratch import materialize

# Takes two arrays of row indices and returns a boolean mask of the pairs that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_EDGE_SCHEMA = "group long, node long, root long, split boolean, stray boolean"

_NUM_ANCHORS = 8

# A group is sparse if its unmatched members fill more blocks than this. Block pairing replicates
# each member once per such block, and a member can belong to about this many neighbourhoods, so
# regrouping isn't worthwhile for fewer blocks.
_FEW_STRAY_BLOCKS = 16


def assign_blocks(
    memberships: DataFrame, block_size: int, weight: Column | None = None
) -> DataFrame:
    """Return `group` and `node` for non-singleton groups, with their `members` and `blocks` counts.

    Each block holds about `block_size` members, or that much total `weight` if a weight is given.
    """
    group_size = F.count("*") if weight is None else F.sum(weight)
    num_blocks = F.least(
        F.ceil(group_size / block_size), F.ceil(F.count("*") / _NUM_ANCHORS)
    )
    group_sizes = memberships.groupBy("group").agg(
        F.count("*").alias("members"), num_blocks.alias("blocks")
    )
    multi_member_groups = materialize(group_sizes.filter("members > 1"))
    return salted_join(
        memberships.select("group", "node"), multi_member_groups, ["group"], "node"
    )


def find_spanning_edges(
    members: DataFrame,
    test_for: Callable[[pa.Table], PairPredicate],
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return (`node`, `root`) edges with the same connectivity as all matching pairs within groups.

    `members` is the output of `assign_blocks` plus any columns the predicate needs. It is read
    again if there are unmatched members. An edge is flagged `split` if its group spans several
    blocks.

    `regroup` receives the `group` and `node` of every member of the sparse groups. It must reassign
    them to smaller groups such that every matching pair shares at least one group.
    """
    blocks = F.col("blocks")
    anchor_interval = F.ceil(F.col("members") / _NUM_ANCHORS)
    is_anchor = (blocks > 1) & (
        F.pmod(F.xxhash64("group", "node"), anchor_interval) == 0
    )
    block_ids = F.when(F.col("anchor"), _all_block_ids(blocks)).otherwise(
        F.array(_hash_block_id(blocks))
    )
    blocked_members = members.withColumn("anchor", is_anchor).withColumn(
        "block", F.explode(block_ids)
    )
    first_pass = materialize(_connect(blocked_members, test_for))
    edges = first_pass.select("node", "root", "split")

    unmatched = first_pass.filter("stray").select("group", "node")
    if unmatched.isEmpty():
        return edges
    pending_members = _with_unmatched_block_counts(members, unmatched)
    if regroup:
        is_sparse = F.col("stray_blocks") > _FEW_STRAY_BLOCKS
        sparse_members = pending_members.filter(is_sparse).select("group", "node")
        if not sparse_members.isEmpty():
            edges = edges.union(find_spanning_edges(regroup(sparse_members), test_for))
            pending_members = pending_members.filter(~is_sparse)
    cross_block_edges = materialize(
        _connect(_build_block_pairs(pending_members, unmatched), test_for)
    )
    return edges.union(cross_block_edges.select("node", "root", F.lit(True)))


def split_into_neighbourhoods(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Split a subset of `assign_components(edges)` into overlapping groups that cover every match.

    Matching nodes compared in a single block have the same root, so the nodes of each root form a
    neighbourhood. Nodes of a split group may never have been compared, so they stay together.
    """
    # Node ids are non-negative, so the two kinds of neighbourhood id never collide.
    neighbourhood_id = F.when(F.col("split"), -1 - F.col("group")).otherwise(
        F.col("root")
    )
    endpoints = F.explode(F.array("node", "root"))
    return (
        edges.join(members, "node")
        .select(neighbourhood_id, endpoints)
        .toDF("group", "node")
        .distinct()
    )


def assign_components(edges: DataFrame, edges_per_task: int = 250_000) -> DataFrame:
    """Label each `node` from `find_spanning_edges` with its connected component, as `group`.

    Overlapping groups produce many redundant edges, so each node is first merged into its lowest
    root, its leader. Each task then contracts its partition of the edges between leaders into star
    graphs, and only those go through the iterative connected components algorithm.
    """
    edges = materialize(edges.select("node", "root").distinct())
    edges_by_node = edges.union(edges.select("root", "root")).groupBy("node")
    leaders = materialize(edges_by_node.agg(F.min("root").alias("leader")))
    edges_with_leaders = salted_join(
        edges, leaders.toDF("root", "other"), ["root"], "node"
    ).join(leaders, "node")
    leader_edges = materialize(
        edges_with_leaders.select("leader", "other").filter("leader != other")
    )
    partitioned_edges = leader_edges.repartition(
        leader_edges.count() // edges_per_task + 1
    )
    components = connected_components(
        partitioned_edges.mapInArrow(_contract_to_stars, "node long, root long")
    )
    labelled_nodes = salted_join(
        leaders, components.toDF("leader", "lowest"), ["leader"], "node", "left"
    )
    return labelled_nodes.select("node", F.coalesce("lowest", "leader").alias("group"))


def find_block_roots(
    block: np.ndarray, rows: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """For each of `rows`, return the first row of its connected component within its `block`.

    Runs a breadth-first search over all blocks at once. Each block's rows must be contiguous.
    """
    root = np.full(len(block), -1)
    pending = rows
    while len(pending):
        block_starts = np.flatnonzero(np.diff(block[pending], prepend=-1))
        # Each block expands an already visited row if it has one, or else starts a new component.
        priority = np.arange(len(pending)) + len(pending) * (root[pending] < 0)
        probes = pending[np.minimum.reduceat(priority, block_starts) % len(pending)]
        root[probes] = np.where(root[probes] < 0, probes, root[probes])
        probe_per_row = np.repeat(probes, np.diff(block_starts, append=len(pending)))
        is_unvisited = root[pending] < 0
        left = probe_per_row[is_unvisited]
        right = pending[is_unvisited]
        is_match = predicate(left, right)
        root[right[is_match]] = root[left[is_match]]
        pending = pending[
            (pending != probe_per_row)
            & np.isin(block[pending], block[right[~is_match]])
        ]
    return root[rows]


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the lowest node it is connected to within this partition."""
    if not (edge_arrays := [np.vstack([batch[0], batch[1]]) for batch in batches]):
        return
    nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
    root = np.arange(len(nodes))
    while (
        endpoints := root[endpoints][:, root[endpoints[0]] != root[endpoints[1]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "root": nodes[root]})


def _hash_block_id(blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), blocks)


def _all_block_ids(blocks: Column) -> Column:
    return F.sequence(F.lit(0), blocks - 1)


def _with_unmatched_block_counts(members: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Return the members of groups with unmatched nodes, adding how many blocks those nodes fill."""
    unmatched_counts = materialize(unmatched.groupBy("group").count())
    members_with_counts = salted_join(
        members.filter("blocks > 1"), unmatched_counts, ["group"], "node"
    )
    return members_with_counts.withColumn(
        "stray_blocks", F.expr("ceil(count / members * blocks)")
    )


def _build_block_pairs(members: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Pair every block of a group's unmatched nodes with every block of its members."""
    blocks = F.col("blocks")
    unmatched_blocks = F.col("stray_blocks")
    member_pair_ids = F.transform(
        _all_block_ids(unmatched_blocks), lambda i: i * blocks + _hash_block_id(blocks)
    )
    unmatched_pair_ids = F.transform(
        _all_block_ids(blocks), lambda j: _hash_block_id(unmatched_blocks) * blocks + j
    )
    pair_ids = F.when(
        F.col("stray"), F.array_union(member_pair_ids, unmatched_pair_ids)
    ).otherwise(member_pair_ids)
    return (
        members.join(
            unmatched.withColumn("stray", F.lit(True)), ["group", "node"], "left"
        )
        .withColumn("block", F.explode(pair_ids))
        .withColumns({"anchor": F.lit(False), "blocks": F.lit(1)})
    )


def _connect(
    dealt: DataFrame, test_for: Callable[[pa.Table], PairPredicate]
) -> DataFrame:
    def find_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, block in _rebatch_by_block(batches):
            predicate = test_for(rows)
            row_indices = np.arange(len(block))
            root = find_block_roots(block, row_indices, predicate)
            is_anchor = rows["anchor"].to_numpy()
            is_split = rows["blocks"].to_numpy() > 1
            hub = _select_hubs(block, np.flatnonzero(is_anchor), predicate)[block]
            is_unmatched = is_split & ~is_anchor & ((hub < 0) | (root != root[hub]))
            edges = rows.select(["group", "node"]).append_column(
                "root", rows["node"].take(root)
            )
            edges = edges.append_column("split", [is_split]).append_column(
                "stray", [is_unmatched]
            )
            yield from edges.filter(is_unmatched | (root != row_indices)).to_batches()

    # Range partitioning balances rows across tasks; hash partitioning would skew on large blocks.
    partitioned = dealt.repartitionByRange("group", "block")
    sorted_members = partitioned.sortWithinPartitions("group", "block", "node")
    return sorted_members.mapInArrow(find_partition_edges, _EDGE_SCHEMA)


def _select_hubs(
    block: np.ndarray, anchors: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """For each block, return an anchor from the largest anchor-only component, or -1 if none.

    The same member is selected in every block of a group.
    """
    hubs = np.full(block[-1] + 1, -1)
    roots, sizes = np.unique(
        find_block_roots(block, anchors, predicate), return_counts=True
    )
    largest_first = roots[np.argsort(-sizes, kind="stable")]
    block_ids, first_indices = np.unique(block[largest_first], return_index=True)
    hubs[block_ids] = largest_first[first_indices]
    return hubs


def _rebatch_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted rows so that no block spans two batches, and yield them with block indices."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        group_ids = rows["group"].to_numpy()
        block_ids = rows["block"].to_numpy()
        block_indices = np.cumsum(
            np.append(
                False,
                (group_ids[1:] != group_ids[:-1]) | (block_ids[1:] != block_ids[:-1]),
            )
        )
        if last_block_start := int(np.searchsorted(block_indices, block_indices[-1])):
            yield rows.slice(0, last_block_start), block_indices[:last_block_start]
        buffered = rows.slice(last_block_start).to_batches()
    if buffered:
        rows = pa.Table.from_batches(buffered)
        yield rows, np.zeros(len(rows), int)
