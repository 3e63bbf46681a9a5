"""Graph algorithms over edge tables. Each iteration is materialized, so executor loss recomputes only one iteration."""

import itertools
from collections.abc import Hashable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.skew import lookup_join
from namelink.sources.storage import materialize

# Approximate number of edges that one task holds at a time.
SLICE_EDGES = 250_000

_JUMPS_PER_PASS = 4
_JUMPS_PER_STAR = 2
_STEPS_PER_PASS = 8


class DisjointSets:
    """Union-find over the nodes of one partition."""

    def __init__(self):
        self.parents = {}

    def find(self, node: Hashable) -> Hashable:
        """Return the root of the node's set, creating a singleton set for an unseen node."""
        parents = self.parents
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    def attach(self, root: Hashable, new_root: Hashable) -> None:
        """Merge the set rooted at `root` into the set rooted at `new_root`."""
        self.parents[root] = new_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each node in the edges (a, b), where the root is the smallest node in its component.

    Edges are directed from the larger endpoint to the smaller. Each pass reconnects a node's out-neighbours to the
    smallest of them, then applies pointer jumping along these minimum neighbours, until every component is a star
    (based on Kiveris et al., 2014). The edge count never grows, and no task holds a whole neighbourhood.
    """
    arcs = materialize(
        edges.selectExpr("greatest(a, b) AS node", "least(a, b) AS root").distinct(),
        "arcs",
    )
    stars = arcs.filter("node != root")
    while True:
        min_neighbours = stars.groupBy("node").agg(F.min("root").alias("lowest"))
        rewired = lookup_join(
            stars.select("node", "root"), min_neighbours, "node"
        ).selectExpr(
            "if(root = lowest, node, root) AS node",
            "lowest AS root",
            "root != lowest AS changed",
        )
        for _ in range(_JUMPS_PER_STAR):
            rewired = lookup_join(
                rewired, min_neighbours.toDF("root", "lowest"), "root", "left"
            ).selectExpr(
                "node",
                "nvl(lowest, root) AS root",
                "changed OR lowest IS NOT NULL AS changed",
            )
        stars = materialize(
            rewired.groupBy("node", "root").agg(F.max("changed").alias("changed")),
            "stars",
        )
        if stars.filter("changed").isEmpty():
            roots = stars.select("root").union(
                arcs.filter("node = root").select("root")
            )
            members = stars.select("node", "root").union(roots.select("root", "root"))
            return materialize(
                members.groupBy("node").agg(F.min("root").alias("root")), "roots"
            )


def compose_roots(root_mappings: list[DataFrame]) -> DataFrame:
    """Compose successive (node, root) mappings. A node missing from a mapping passes through it unchanged."""
    composed = root_mappings[-1]
    for mapping in reversed(root_mappings[:-1]):
        remapped = lookup_join(
            mapping, composed.toDF("root", "final_root"), "root", "left"
        )
        unchanged = composed.join(mapping, "node", "left_anti")
        composed = materialize(
            remapped.selectExpr("node", "nvl(final_root, root) AS root").union(
                unchanged
            ),
            "roots",
        )
    return composed


def follow_to_end(successors: DataFrame) -> DataFrame:
    """Resolve (node, target), with one row per node, to terminal targets and return (node, target, n_steps).

    Target and steps are null if the path enters a cycle. Each pass of pointer jumping multiplies the distance covered.
    Distances to a terminal target are contiguous, so once a pass completes no path, all remaining paths enter cycles.
    """
    paths = materialize(
        successors.selectExpr("node", "target", "1L AS n_steps", "false AS ended"),
        "paths",
    )
    n_unresolved = paths.count()
    while n_unresolved:
        next_hops = paths.toDF("target", "next_target", "next_steps", "next_ended")
        extended = paths.filter("NOT ended")
        for _ in range(_JUMPS_PER_PASS):
            extended = lookup_join(extended, next_hops, "target", "left").selectExpr(
                "node",
                "nvl(next_target, target) AS target",
                "n_steps + nvl(next_steps, 0) AS n_steps",
                "nvl(next_ended, true) AS ended",
            )
        paths = materialize(paths.filter("ended").union(extended), "paths")
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter("NOT ended").count()
        if n_unresolved == prev_n_unresolved:
            break
    return paths.selectExpr(
        "node",
        "if(ended, target, NULL) AS target",
        "int(if(ended, n_steps, NULL)) AS n_steps",
    )


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute weighted PageRank (node, degree, score) for an undirected graph (a, b, weight).

    The graph must have no self-loops or duplicate edges. Because it is undirected, Chebyshev acceleration applies and
    saves about two thirds of the steps. Iteration stops when no node's residual exceeds `tolerance` times the teleport
    probability, which guarantees that every score is within that relative tolerance.
    """
    directed_edges = edges.selectExpr(
        "inline(array(struct(a AS node, b AS target, weight), struct(b AS node, a AS target, weight)))"
    )
    nodes = materialize(
        directed_edges.groupBy("node").agg(
            F.count("*").alias("degree"), F.sum("weight").alias("total")
        ),
        "nodes",
    )
    n_nodes, max_degree = nodes.selectExpr("count(*)", "nvl(max(degree), 0)").first()

    # Shard the edges of high-degree nodes. An extra self-loop per node carries its state to the next step.
    n_shards_expr = f"ceil(degree / {SLICE_EDGES})"
    outgoing = lookup_join(directed_edges, nodes, "node").selectExpr(
        "node",
        f"pmod(xxhash64(target), {n_shards_expr}) AS shard",
        "target",
        "weight / total AS share",
    )
    arcs = materialize(
        outgoing.union(nodes.selectExpr("node", "0L", "node", "0D")), "arcs"
    )

    def update_scores(scores: DataFrame, momentum: float) -> DataFrame:
        if max_degree > SLICE_EDGES:
            scores = scores.selectExpr(
                "*", f"explode(sequence(0L, {n_shards_expr} - 1)) AS shard"
            )
        messages = scores.hint("shuffle_hash").join(
            arcs, [key for key in ("node", "shard") if key in scores.columns]
        )
        state_aggs = [
            F.expr(f"max(if(node = target, {column}, NULL)) AS {column}")
            for column in ("degree", "score", "earlier")
        ]
        return (
            messages.groupBy("target")
            .agg(
                F.expr(f"{1 - damping}D + {damping}D * sum(share * score) AS received"),
                *state_aggs,
            )
            .selectExpr(
                "target AS node",
                "degree",
                f"earlier + {momentum}D * (received - earlier) AS score",
                "score AS earlier",
                "received",
            )
        )

    # Scores have a mean of 1 during iteration and are normalized to sum to 1 at the end.
    scores = nodes.selectExpr("node", "degree", "1D AS score", "1D AS earlier")
    momenta = _chebyshev_momenta(damping)
    while True:
        for momentum in itertools.islice(momenta, _STEPS_PER_PASS):
            scores = update_scores(scores, momentum)
        scores = materialize(scores, "scores")
        if scores.filter(
            f"abs(received - earlier) > {tolerance * (1 - damping)}D"
        ).isEmpty():
            return scores.selectExpr(
                "node", "degree", f"received / {max(n_nodes, 1)} AS score"
            )


def _chebyshev_momenta(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    momentum = 2.0
    while True:
        momentum = 1 / (1 - spectral_radius**2 * momentum / 4)
        yield momentum
