"""Match 64-bit fingerprints within a Hamming distance using a self-join on their binary trie.

The trie is traversed in node pairs. Each pair tracks the Hamming distance between its two prefixes and is pruned as
soon as that exceeds the distance budget. Spark expands the upper levels until both subtrees of a pair are small
enough for a single task, so dense regions of the trie are split at a greater depth.

For any matching pair, one of the two 32-bit halves contains at most half of the differing bits. The trie is therefore
built for two rotations (the `turn` column), one with each half first, and the top 32 levels get only half the budget.
This prunes much earlier than a single trie with the full budget, without missing any matches.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.batches import configure_arrow_batch_size
from namelink.llm.documents import store
from namelink.operators.graph import DisjointSets
from namelink.operators.sizing import repartition_fully
from namelink.operators.skew import lookup_join

# Maximum number of fingerprints in a subtree processed by a single task.
SUBTREE_SIZE = 1 << 16

_LEVELS_PER_STEP = 4
_FRONTIER_SIZE = 1 << 16


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, subtree_size: int = SUBTREE_SIZE
) -> DataFrame:
    """Return edges (a, b) spanning the connected components of distinct `fingerprint` values within `max_distance`.

    Each task reduces its matches to star graphs, so a dense cluster yields about as many edges as it has members.
    """
    if not 0 <= max_distance < 64 or subtree_size < 1:
        raise ValueError(
            "The distance must lie between 0 and 63, and the subtree size must be positive"
        )
    configure_arrow_batch_size(fingerprints.sparkSession)
    rotated_paths = fingerprints.selectExpr(
        "posexplode(array(fingerprint, shiftleft(fingerprint, 32) | shiftrightunsigned(fingerprint, 32))) "
        "AS (turn, path)"
    )
    pairs = fingerprints.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS turn", "0L AS left", "0L AS right", "0 AS errors"
    )
    task_dfs = []
    for depth in range(_LEVELS_PER_STEP, 65, _LEVELS_PER_STEP):
        node_paths = rotated_paths.withColumn(
            "node", F.shiftrightunsigned("path", 64 - depth)
        )
        pairs = store(
            _expand_node_pairs(
                pairs, node_paths, _distance_budget(max_distance, depth)
            ),
            "node-pairs",
        )
        small_pairs = pairs.filter(F.col("size") <= subtree_size).withColumn(
            "depth", F.lit(depth)
        )
        task_dfs.append(_with_subtrees(small_pairs, node_paths))
        pairs = pairs.filter(F.col("size") > subtree_size)
        if pairs.isEmpty():
            break

    def match_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, pair in enumerate(
                batch.select(["turn", "depth", "errors"]).to_pylist()
            ):
                left, right = (
                    batch[side][row].values.to_numpy()
                    for side in ("left_paths", "right_paths")
                )
                edges = _reduce_to_star_edges(
                    find_paths_within_distance(
                        left, right, pair["depth"], pair["errors"], max_distance
                    )
                )
                if pair["turn"]:
                    edges = edges << np.uint64(32) | edges >> np.uint64(32)
                yield pa.record_batch(
                    {
                        "a": edges[:, 0].astype(np.int64),
                        "b": edges[:, 1].astype(np.int64),
                    }
                )

    tasks = repartition_fully(
        functools.reduce(DataFrame.unionByName, task_dfs), "turn", "left", "right"
    )
    return tasks.mapInArrow(match_subtrees, "a long, b long")


def _distance_budget(max_distance: int, depth: int) -> int:
    return max_distance // 2 if depth <= 32 else max_distance


def _expand_node_pairs(
    pairs: DataFrame, node_paths: DataFrame, budget: int
) -> DataFrame:
    """Expand node pairs by one step, prune those over the distance budget and add the larger subtree's `size`."""
    children_by_parent = (
        node_paths.groupBy("turn", "node")
        .count()
        .groupBy("turn", F.shiftrightunsigned("node", _LEVELS_PER_STEP))
        .agg(F.collect_list(F.struct("node", "count")))
    )
    for side in ("left", "right"):
        pairs = pairs.join(
            children_by_parent.toDF("turn", side, f"{side}_family"), ["turn", side]
        )
    return (
        pairs.withColumn("l", F.explode("left_family"))
        .withColumn("r", F.explode("right_family"))
        .filter("left != right OR l.node <= r.node")
        .selectExpr(
            "turn",
            "l.node AS left",
            "r.node AS right",
            f"errors + bit_count((l.node ^ r.node) & {(1 << _LEVELS_PER_STEP) - 1}) AS errors",
            "greatest(l.count, r.count) AS size",
        )
        .filter(F.col("errors") <= budget)
    )


def _with_subtrees(pairs: DataFrame, node_paths: DataFrame) -> DataFrame:
    """Add the subtree paths for both nodes of each pair. `right_paths` is empty for a node paired with itself."""
    paired_nodes = pairs.selectExpr(
        "turn", "explode(array(left, right)) AS node"
    ).distinct()
    subtrees = lookup_join(
        node_paths, paired_nodes, ["turn", "node"], "left_semi"
    ).groupBy("turn", "node")
    paths = subtrees.agg(F.collect_list("path"))
    for side in ("left", "right"):
        pairs = pairs.join(
            paths.toDF("turn", side, f"{side}_paths").hint("merge"), ["turn", side]
        )
    return pairs.withColumn(
        "right_paths", F.expr("if(left = right, array(), right_paths)")
    )


def find_paths_within_distance(
    left: np.ndarray,
    right: np.ndarray,
    depth: int,
    prefix_distance: int,
    max_distance: int,
) -> Iterator[np.ndarray]:
    """Traverse two subtrees together and yield arrays of matching path pairs. Self-join `left` if `right` is empty.

    A node is a range of the sorted paths. Each frontier column is a node pair: (left start, left stop, right start,
    right stop, prefix distance). Large frontiers are processed in chunks.
    """
    paths = np.concatenate(
        [np.sort(left.view(np.uint64)), np.sort(right.view(np.uint64))]
    )
    bit_prefix_sums = {}
    stack = [
        (
            depth,
            np.array(
                [
                    [
                        0,
                        len(left),
                        len(left) if len(right) else 0,
                        len(paths),
                        prefix_distance,
                    ]
                ],
                np.int32,
            ).T,
        )
    ]
    while stack:
        depth, frontier = stack.pop()
        # Nodes with a single path each cannot branch further, so compute their Hamming distance directly.
        is_singleton = (frontier[1] - frontier[0] == 1) & (
            frontier[3] - frontier[2] == 1
        )
        candidates = paths[frontier[[0, 2]][:, is_singleton].T]
        diff_bits = candidates[:, 0] ^ candidates[:, 1]
        upper_half_distance = np.bitwise_count(diff_bits >> np.uint64(32))
        distance = np.bitwise_count(diff_bits)
        yield candidates[
            (distance > 0)
            & (distance <= max_distance)
            & (upper_half_distance <= _distance_budget(max_distance, 32))
        ]
        if is_singleton.all():
            continue
        if depth not in bit_prefix_sums:
            bit_prefix_sums[depth] = np.append(
                0, np.cumsum(paths >> np.uint64(63 - depth) & np.uint64(1))
            ).astype(np.int32)
        children = _expand_frontier(
            frontier[:, ~is_singleton],
            bit_prefix_sums[depth],
            _distance_budget(max_distance, depth + 1),
        )
        for start in range(0, children.shape[1], _FRONTIER_SIZE):
            stack.append((depth + 1, children[:, start : start + _FRONTIER_SIZE]))


def _expand_frontier(
    frontier: np.ndarray, bit_prefix_sums: np.ndarray, budget: int
) -> np.ndarray:
    def split_nodes(
        start: np.ndarray, stop: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        split = stop - (bit_prefix_sums[stop] - bit_prefix_sums[start])
        return [(start, split), (split, stop)]

    left_children = split_nodes(*frontier[0:2])
    right_children = split_nodes(*frontier[2:4])
    valid_pairs = []
    for left_bit, right_bit in np.ndindex(2, 2):
        pairs = np.stack(
            [
                *left_children[left_bit],
                *right_children[right_bit],
                frontier[4] + (left_bit ^ right_bit),
            ]
        )
        has_valid_ranges = (
            (pairs[0] < pairs[1]) & (pairs[2] < pairs[3]) & (pairs[0] <= pairs[2])
        )
        valid_pairs.append(pairs[:, has_valid_ranges & (pairs[4] <= budget)])
    return np.concatenate(valid_pairs, axis=1)


def _reduce_to_star_edges(edge_batches: Iterator[np.ndarray]) -> np.ndarray:
    """Return one edge from each non-root path to the root of its connected component."""
    components = DisjointSets()
    for batch in edge_batches:
        for src, dst in batch.tolist():
            components.attach(components.find(src), components.find(dst))
    edges = [
        (path, root)
        for path in list(components.parents)
        if (root := components.find(path)) != path
    ]
    return np.array(edges, np.uint64).reshape(-1, 2)
