"""Parallel greedy matching and clustering, equivalent to processing all links sequentially from best to worst.

Links are split into bounded-size partitions by core, and those of a hot (skewed) core also by priority. A task scans
each partition in priority order. A link can be decided locally if neither of its names has a higher-priority link that
is in another partition or still undecided in this one. Undecided links are deferred to the next pass. Few names have
links outside their core, and the links of a hot core are pruned between passes, so few passes are needed.
"""

import math
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.compare import LOCATION_FIELDS, compatible
from namelink.operators import graph
from namelink.operators.features import attach_features
from namelink.operators.graph import DisjointSets, compose_roots
from namelink.operators.skew import lookup_join, top_n_per_key
from namelink.sources.storage import materialize

_PRIORITY_EXPR = "struct(-sim AS negated_sim, patent_company, industry_company)"
_MATCHED_EDGE_SCHEMA = "turn struct<negated_sim: double, patent_company: string, industry_company: string>, a string, b string"


def match_one_to_one(links: DataFrame) -> DataFrame:
    """Greedily match links by descending `sim`, using each name at most once per side. Ties go to smaller names."""
    edges = links.selectExpr(
        "greatest(patent_core, industry_core) AS core",
        f"{_PRIORITY_EXPR} AS turn",
        "'assignee ' || patent_company AS a",
        "'registry ' || industry_company AS b",
    )
    edges, matches = materialize(edges, "edges"), None
    while True:
        new_matches, finished = _sweep(
            edges, _match_partition, _MATCHED_EDGE_SCHEMA, _prune_unmatchable_edges
        )
        matches = new_matches if matches is None else matches.union(new_matches)
        if finished:
            return matches.selectExpr(
                "turn.patent_company",
                "turn.industry_company",
                "-turn.negated_sim AS sim",
            )
        # Start the next pass from the unpruned edges, which are needed to identify equivalent nodes again.
        for side in ("a", "b"):
            edges = lookup_join(edges, new_matches.select(side), side, "left_anti")
        edges = materialize(edges, "edges")


def cluster_without_conflicts(
    links: DataFrame, assignees: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return (node, root) after merging each link's two clusters in priority order, unless their locations conflict.

    Links with an empty core are ignored. Members of a cluster never conflict, so a single location represents them all.
    """
    eligible_links = attach_features(
        links.filter("patent_core != '' AND industry_core != ''"),
        assignees,
        registry,
        LOCATION_FIELDS,
    )
    edges = eligible_links.selectExpr(
        "patent_core AS core",
        f"{_PRIORITY_EXPR} AS turn",
        "patent_company AS a",
        "industry_company AS b",
        "patent AS a_places",
        "industry AS b_places",
    )
    schema = ", ".join(
        f"{column} string" for column in ("node", "root", *LOCATION_FIELDS)
    )
    edges = materialize(edges, "edges")
    root_mappings = []
    while True:
        clusters, finished = _sweep(edges, _cluster_partition, schema)
        root_mappings.append(clusters.select("node", "root"))
        if finished:
            return compose_roots(root_mappings)
        for side in ("a", "b"):
            mapping = clusters.select(
                F.col("node").alias(side),
                "root",
                F.struct(*LOCATION_FIELDS).alias("places"),
            )
            updates = {
                side: F.coalesce("root", side),
                f"{side}_places": F.coalesce("places", f"{side}_places"),
            }
            edges = (
                lookup_join(edges, mapping, side, "left")
                .withColumns(updates)
                .drop("root", "places")
            )
        pending = edges.filter(
            F.expr("a != b") & compatible("a_places", "b_places", LOCATION_FIELDS)
        )
        deduplicated = pending.groupBy("core", "a", "b", "a_places", "b_places").agg(
            F.min("turn").alias("turn")
        )
        edges = materialize(deduplicated, "edges")


def _sweep(
    edges: DataFrame,
    decide: Callable[[pa.Table], pa.Table],
    schema: str,
    thin_out: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, bool]:
    """Run `decide` per partition of (core, turn, a, b, ...); return its output and whether every edge was decided."""
    n_edges, has_hot_core = _compute_edge_stats(edges)
    if has_hot_core and thin_out:
        edges = materialize(thin_out(edges), "edges")
        n_edges, has_hot_core = _compute_edge_stats(edges)
    partitioned = _partition_edges(edges, n_edges, has_hot_core)

    # A node's cutoff (`horizon`) is the priority of its best edge outside the partition holding its overall best edge.
    # An edge has no cross-partition dependency (`clear`) if it sorts before the cutoffs of both endpoints.
    endpoints = partitioned.selectExpr("explode(array(a, b)) AS node", "slice", "turn")
    ranked = top_n_per_key(
        endpoints.groupBy("node", "slice").agg(F.min("turn").alias("horizon")),
        ["node"],
        ["horizon"],
        2,
    )
    cutoffs = materialize(
        ranked.filter("rank = 2").select("node", "horizon"), "horizons"
    )
    for side in ("a", "b"):
        partitioned = lookup_join(
            partitioned, cutoffs.toDF(side, f"{side}_horizon"), side, "left"
        )
    partitioned = partitioned.selectExpr(
        *edges.columns,
        "slice",
        "nvl(turn < least(a_horizon, b_horizon), true) AS clear",
    )

    def sort_and_decide(table: pa.Table) -> pa.Table:
        priorities = pa.Table.from_struct_array(table["turn"].combine_chunks())
        sorted_indices = pc.sort_indices(
            priorities, [(name, "ascending") for name in priorities.column_names]
        )
        return decide(table.take(sorted_indices).drop_columns("slice"))

    return (
        materialize(
            partitioned.groupBy("slice").applyInArrow(sort_and_decide, schema),
            "decisions",
        ),
        cutoffs.isEmpty(),
    )


def _compute_edge_stats(edges: DataFrame) -> tuple[int, bool]:
    """Return the edge count and whether any core has more than `graph.SLICE_EDGES` edges."""
    core_sizes = edges.groupBy("core").count()
    return tuple(
        core_sizes.selectExpr(
            "nvl(sum(count), 0)", f"nvl(max(count), 0) > {graph.SLICE_EDGES}"
        ).first()
    )


def _partition_edges(edges: DataFrame, n_edges: int, has_hot_core: bool) -> DataFrame:
    """Add each edge's partition id as `slice`, using at least the default parallelism. Only hot cores are split."""
    n_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_edges / graph.SLICE_EDGES),
    )
    range_keys, df = ["core"], edges
    if has_hot_core:
        hot_cores = (
            edges.groupBy("core").count().filter(F.col("count") > graph.SLICE_EDGES)
        )
        range_keys = ["core", F.expr("nvl2(count, turn, NULL)")]
        df = lookup_join(edges, hot_cores, "core", "left")
    partitioned = df.repartitionByRange(n_partitions, *range_keys).select(
        *edges.columns, F.spark_partition_id().alias("slice")
    )
    return materialize(partitioned, "slices")


def _prune_unmatchable_edges(edges: DataFrame) -> DataFrame:
    """Drop edges between node equivalence classes that the one-to-one matching can never select.

    Nodes are equivalent if they have the same neighbours and scores, and they are matched in name order. The i-th node
    of one class can therefore match the j-th of another only if i - j nodes of the first were already matched
    elsewhere, which requires that many other neighbours with a score at least as high. For two fully connected classes,
    only one diagonal remains.
    """
    adjacency = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, partner)", "turn.negated_sim AS level"
    )
    hashes = [
        F.expr(f"bit_xor(xxhash64({seed}, partner, level)) AS hash_{seed}")
        for seed in range(2)
    ]
    window = Window.partitionBy("hash_0", "hash_1")
    class_ranks = (
        adjacency.groupBy("node")
        .agg(*hashes)
        .select(
            "node",
            F.row_number().over(window.orderBy("node")).alias("place"),
            F.count("*").over(window).alias("n_twins"),
        )
    )
    running_count = (
        F.sum("count")
        .over(Window.partitionBy("node").orderBy("level"))
        .alias("n_as_good")
    )
    stats = (
        adjacency.groupBy("node", "level")
        .count()
        .select("node", "level", running_count)
        .join(class_ranks, "node")
    )
    stats = materialize(
        stats.select(
            "node", "level", F.struct("place", "n_twins", "n_as_good").alias("of")
        ),
        "twins",
    )
    enriched = edges.withColumn("level", F.col("turn.negated_sim"))
    for side in ("a", "b"):
        enriched = lookup_join(
            enriched, stats.toDF(side, "level", f"of_{side}"), [side, "level"]
        )
    is_matchable = "of_a.place - of_b.place BETWEEN of_a.n_twins - of_b.n_as_good AND of_a.n_as_good - of_b.n_twins"
    return enriched.filter(is_matchable).select(*edges.columns)


def _match_partition(edges: pa.Table) -> pa.Table:
    """Return the partition's edges that are guaranteed to be in the final matching."""
    matched_nodes = set()
    undecided = set()
    matched_indices = []
    for index, (a, b, is_independent) in enumerate(
        zip(*edges.select(["a", "b", "clear"]).to_pydict().values())
    ):
        if a in matched_nodes or b in matched_nodes:
            continue
        if is_independent and a not in undecided and b not in undecided:
            matched_nodes.update((a, b))
            matched_indices.append(index)
        else:
            undecided.update((a, b))
    return edges.select(["turn", "a", "b"]).take(pa.array(matched_indices, pa.int64()))


def _cluster_partition(edges: pa.Table) -> pa.Table:
    """Return the cluster root and location of every node merged with another in this partition."""
    sets = DisjointSets()
    root_locations = {}
    undecided = set()
    locations = [
        zip(*(field.to_pylist() for field in edges[f"{side}_places"].flatten()))
        for side in ("a", "b")
    ]
    for a, b, is_independent, a_loc, b_loc in zip(
        *edges.select(["a", "b", "clear"]).to_pydict().values(), *locations
    ):
        a, b = sets.find(a), sets.find(b)
        if a == b:
            continue
        field_pairs = list(
            zip(root_locations.get(a, a_loc), root_locations.get(b, b_loc))
        )
        if any(left and right and left != right for left, right in field_pairs):
            continue
        if is_independent and a not in undecided and b not in undecided:
            sets.attach(b, a)
            root_locations[a] = tuple(left or right for left, right in field_pairs)
        else:
            undecided.update((a, b))
    rows = [
        (node, root, *root_locations[root])
        for node in list(sets.parents)
        if (root := sets.find(node)) in root_locations
    ]
    columns = ["node", "root", *LOCATION_FIELDS]
    return pa.table(
        [
            pa.array([row[index] for row in rows], pa.string())
            for index in range(len(columns))
        ],
        columns,
    )
