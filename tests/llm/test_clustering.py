"""Test zone-map k-means against a brute-force reference implementation using integer arithmetic."""

import hashlib
import itertools
import math
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from namelink.llm import queries
from namelink.llm.clustering import cluster_points, quantize
from namelink.llm.hilbert import hilbert_keys
from tests.support import assert_same_rows, create_df, rows

POINT_SCHEMA = "vec_id long, point array<long>"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def reference_clusters(
    points: list[tuple], n_clusters: int, n_rounds: int
) -> tuple[list[list[int]], list[tuple]]:
    hash_ordered = sorted(
        points, key=lambda row: (row[0] is None, sha256(f"1:{row[0]}"), row[1])
    )
    centroids = [point for _, point in hash_ordered[:n_clusters]]

    def find_nearest_centroid(point: list[int]) -> tuple[int, int]:
        distances = [
            sum((a - b) ** 2 for a, b in zip(point, centroid)) for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    for _ in range(n_rounds):
        labels = [find_nearest_centroid(point)[0] for _, point in points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(values) // len(members) for values in zip(*members)
            ]
    return centroids, [
        (vec_id, *find_nearest_centroid(point)) for vec_id, point in points
    ]


def assert_matches_reference(
    spark,
    points: list[tuple],
    n_clusters: int,
    n_rounds: int = 3,
    block_points: int = 8,
):
    clustering = cluster_points(
        create_df(spark, POINT_SCHEMA, points),
        n_clusters,
        n_rounds,
        block_points=block_points,
    )
    centroids, assignments = reference_clusters(points, n_clusters, n_rounds)
    assert clustering.centroids.tolist() == centroids
    assert_same_rows(clustering.assignments.drop("n_candidates"), assignments)
    return clustering


@pytest.mark.parametrize(
    ("n_dimensions", "bits"), [(1, 5), (2, 5), (3, 3), (5, 2), (9, 1)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(n_dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=n_dimensions)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert (
        len(set(keys)) == len(cells)
        and (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
    )


def test_zone_maps_prune_most_centroids_for_well_separated_clusters(spark):
    rng = random.Random(1)
    centres = [[rng.randint(-3000, 3000) for _ in range(16)] for _ in range(12)]
    points = [
        (vec_id, [value + rng.randint(-40, 40) for value in centres[vec_id % 12]])
        for vec_id in range(3000)
    ]
    clustering = assert_matches_reference(spark, points, n_clusters=12, block_points=16)
    assert clustering.assignments.agg(F.avg("n_candidates")).first()[0] < 3


def test_handles_ties_skew_duplicates_and_null_ids(spark):
    rng = random.Random(2)
    points = [
        (vec_id, [rng.randint(-3, 3), rng.randint(-3, 3)]) for vec_id in range(300)
    ]
    points += (
        [(vec_id, [1, 1]) for vec_id in range(300, 700)]
        + points[:50]
        + [(None, [2, -3])] * 2
        + [(7, [0, 3])]
    )
    clusters = (
        assert_matches_reference(spark, points, n_clusters=9).clusters().collect()
    )
    assert len(clusters) == 9 and sum(row.n_vectors for row in clusters) == len(points)


def test_duplicate_centroid_has_no_members_with_fewer_points_than_clusters(spark):
    clustering = assert_matches_reference(
        spark, [(1, [-5]), (None, [-5]), (2**63 - 1, [9])], n_clusters=16
    )
    assert sorted(row[1:] for row in rows(clustering.clusters())) == [
        ([-5], 0, 0),
        ([-5], 2, 0),
        ([9], 1, 0),
    ]


def test_distances_are_exact_beyond_double_precision_and_raise_on_int64_overflow(spark):
    rng = random.Random(3)
    points = [
        (vec_id, [rng.choice([-1, 1]) * 2**29 + rng.randint(-2, 2) for _ in "xy"])
        for vec_id in range(60)
    ]
    assert_matches_reference(spark, points, n_clusters=3, n_rounds=1)
    with pytest.raises(PythonException, match="smaller scale"):
        cluster_points(create_df(spark, POINT_SCHEMA, [(1, [2**40])]), 1, 1)


def test_quantize_drops_invalid_vectors_and_ignores_extra_columns(spark):
    invalid = [
        None,
        [],
        [0.5],
        [0.5, 0.5, 0.5],
        [None, 0.5],
        [math.nan, 0.5],
        [0.5, math.inf],
        [-math.inf, 0.5],
    ]
    values = [(0, [-0.01, 0.5]), (None, [-0.0, 0.0156]), *enumerate(invalid, 1)]
    vectors = create_df(
        spark, "vec_id long, embedding array<float>", values
    ).withColumn("point", F.lit("extra"))
    assert_same_rows(quantize(vectors, 2, 64), [(0, [-1, 32]), (None, [0, 0])])


def test_vector_clusters_query_on_sample_and_empty_input(spark, sample_dir, tmp_path):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    points = [
        (row["vec_id"], [math.floor(64 * x) for x in row["embedding"]])
        for row in table.to_pylist()
    ]
    centroids, assignments = reference_clusters(points, 16, 3)
    inertias = [
        sum(distance for _, label, distance in assignments if label == cluster_id)
        for cluster_id in range(16)
    ]
    digests = [sha256(",".join(map(str, centroid))) for centroid in centroids]
    expected = [
        (*row, inertias[row[1]], sum(inertias), digests[row[1]]) for row in assignments
    ]
    assert_same_rows(
        queries.vector_clusters(spark, sample_dir).drop("n_candidates"), expected
    )
    pq.write_table(table[:0], tmp_path / "embeddings.parquet")
    assert rows(queries.vector_clusters(spark, str(tmp_path))) == []
