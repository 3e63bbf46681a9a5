"""Exact k-means on integer-quantized vectors, so centroids are deterministic across runs and Spark clusters.

The vectors are shuffled once to build a zone map. Each iteration then scans that table and shuffles only one partial
sum per task and centroid, regardless of skew in the cluster sizes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from namelink.llm.batches import rows_to_batches
from namelink.llm.documents import store
from namelink.llm.zone_maps import BLOCK_POINTS, iter_blocks, build_zone_map

# Upper bound on centroids x dimensions, since the driver and every task hold all centroids in memory.
MAX_CENTROID_COMPONENTS = 1 << 22

# Number of vectors sampled to fit the Hilbert curve grid. The sample does not affect the results.
GRID_SAMPLE = 256

_SUMS_SCHEMA = pa.schema({"cluster": pa.int32(), "sums": pa.list_(pa.int64())})
_ASSIGNMENTS_SCHEMA = pa.schema(
    {
        "vec_id": pa.int64(),
        "cluster": pa.int32(),
        "distance": pa.int64(),
        "n_candidates": pa.int32(),
    }
)


@dataclass(frozen=True)
class ClusteringResult:
    """The final `centroids` and cluster `assignments` (vec_id, cluster, distance, n_candidates).

    `distance` is the squared distance, and `n_candidates` is the number of centroids the vector was compared with.
    """

    centroids: np.ndarray
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return (cluster, centroid, n_vectors, inertia) for every centroid. The inertia is an exact decimal."""
        spark = self.assignments.sparkSession
        centroid_columns = {
            "cluster": pa.array(range(len(self.centroids)), pa.int32()),
            "centroid": pa.array(self.centroids.tolist(), pa.list_(pa.int64())),
        }
        totals = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("n_vectors"),
            F.sum(F.col("distance").cast("decimal(28)")).alias("inertia"),
        )
        metrics = (
            F.coalesce(name, F.lit(0)).alias(name) for name in ("n_vectors", "inertia")
        )
        all_clusters = spark.createDataFrame(pa.table(centroid_columns))
        return all_clusters.join(F.broadcast(totals), "cluster", "left").select(
            "cluster", "centroid", *metrics
        )


def quantize(vectors: DataFrame, n_dimensions: int, scale: float) -> DataFrame:
    """Return (vec_id, point), quantizing each component x of `embedding` to floor(`scale` * x) in double precision.

    Vectors that are null, have the wrong length, or contain a null, infinite or NaN component are dropped.
    """
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(embedding, lambda component: F.abs(component) < float("inf"))
    point = F.transform(embedding, lambda component: F.floor(component * scale))
    valid_vectors = vectors.where((F.size(embedding) == n_dimensions) & is_finite)
    return valid_vectors.select(F.col("vec_id").cast("long"), point.alias("point"))


def cluster_points(
    points: DataFrame,
    n_clusters: int,
    n_rounds: int,
    seed: int = 1,
    block_points: int = BLOCK_POINTS,
) -> ClusteringResult:
    """Cluster the output of `quantize` with `n_rounds` iterations of Lloyd's algorithm and a final assignment step.

    Centroids 0, 1, ... are initialized to the points with the smallest SHA-256 of `seed:vec_id`, with null ids last and
    ties broken by point. If there are fewer points than clusters, every point becomes a centroid. Each point is
    assigned to the nearest centroid, with ties going to the lowest index. Each centroid is updated to the floor of its
    points' mean, or left unchanged if its cluster is empty. All rows, including duplicates, are counted and returned.
    An empty input yields no centroids and no rows. A point whose squared distances would overflow 64 bits is an error.
    """
    if n_clusters < 1 or block_points < 1:
        raise ValueError("There must be at least one cluster, and one point in a block")
    points = store(points.select("vec_id", "point"), "points")
    size_row = points.select(F.size("point")).first()
    if size_row is None:
        empty_assignments = points.sparkSession.createDataFrame(
            _ASSIGNMENTS_SCHEMA.empty_table()
        )
        return ClusteringResult(np.zeros((0, 0), np.int64), empty_assignments)
    if n_clusters * size_row[0] > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"The centroids may have {MAX_CENTROID_COMPONENTS} components in all"
        )

    id_hash = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sampled = (
        points.withColumn("lot", id_hash)
        .orderBy(F.asc_nulls_last("lot"), "point")
        .limit(max(n_clusters, GRID_SAMPLE))
    )
    sample = np.array([row.point for row in sampled.collect()], np.int64)
    zone_map = build_zone_map(points, sample, block_points)
    centroids = sample[:n_clusters]
    for _ in range(n_rounds):
        new_centroids = _update_centroids(zone_map, centroids)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return ClusteringResult(
        centroids, store(assign_clusters(zone_map, centroids), "assignments")
    )


def assign_clusters(zone_map: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each point in a zone map to its nearest centroid, returning (vec_id, cluster, distance, n_candidates)."""

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for block in iter_blocks(batch):
                candidates = block.candidates(centroids)
                nearest, distances = block.nearest(centroids[candidates])
                results.append(
                    (
                        candidates[nearest],
                        distances,
                        np.full(len(nearest), len(candidates)),
                    )
                )
            yield pa.record_batch(
                [batch["ids"].flatten(), *map(np.concatenate, zip(*results))],
                schema=_ASSIGNMENTS_SCHEMA,
            )

    return zone_map.mapInArrow(assign_partition, from_arrow_schema(_ASSIGNMENTS_SCHEMA))


def _update_centroids(zone_map: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. The `sums` column holds a cluster's per-dimension sums followed by its point count."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        counts = np.zeros(len(centroids), np.int64)
        for block in (block for batch in batches for block in iter_blocks(batch)):
            candidates = block.candidates(centroids)
            if len(candidates) == 1:
                sums[candidates] += block.total
                counts[candidates] += len(block.ids)
            else:
                membership = (
                    block.nearest(centroids[candidates])[0]
                    == np.arange(len(candidates))[:, None]
                )
                sums[candidates] += membership @ block.points
                counts[candidates] += membership.sum(axis=1)
        non_empty = np.flatnonzero(counts)
        yield from rows_to_batches(
            zip(non_empty, np.column_stack([sums, counts])[non_empty]), _SUMS_SCHEMA
        )

    totals = (
        zone_map.mapInArrow(compute_partial_sums, from_arrow_schema(_SUMS_SCHEMA))
        .select("cluster", F.posexplode("sums"))
        .groupBy("cluster", "pos")
        .agg(F.sum(F.col("col").cast("decimal(28)")))
        .toArrow()
    )
    clusters, positions, values = (column.to_pylist() for column in totals.columns)
    exact_totals = np.zeros((len(centroids), centroids.shape[1] + 1), object)
    exact_totals[clusters, positions] = [int(value) for value in values]
    sums = exact_totals[:, :-1]
    counts = exact_totals[:, -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
