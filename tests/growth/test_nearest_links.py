"""Test that nearest-neighbor search prunes candidates that cannot outrank a link, using synthetic vectors."""

import pytest

from namelink.operators import skew
from namelink.operators.features import FEATURE_SCHEMA, NUMBERED_FEATURE_SCHEMA
from namelink.operators.linking import link_nearest
from tests.support import assert_same_rows, create_df, rows, rows_moved
from tests.test_similarity import (
    LEFT,
    RIGHT,
    brute_force_links,
    ranked,
    unit_vector,
    add_term_ids,
)


def reference_nearest_links(
    left: list, right: list, n: int, threshold: float = 0.3
) -> set[tuple]:
    nearest = {
        pair[:3] for pair in ranked(brute_force_links(left, right, threshold), n)
    }
    return nearest & set(brute_force_links(left, right, threshold, verified=True))


def test_candidates_below_lowest_link_score_are_not_shuffled(spark, nothing_broadcast):
    vectors = [unit_vector({f"t{i:03}": 1, "t999": 1}) for i in range(300)]
    feature_rows = [
        (f"name {i}", vector, "", "", "", f"core {i}")
        for i, vector in enumerate(vectors)
    ]
    features = create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(feature_rows))
    with rows_moved(spark) as metrics:
        actual = rows(link_nearest(features, features, 50))
    assert_same_rows(actual, reference_nearest_links(feature_rows, feature_rows, 50))
    assert metrics["rows"] < 20 * len(feature_rows)


@pytest.mark.parametrize(("n", "threshold"), [(1, 0.3), (10, 0.0)])
def test_tied_candidates_can_outrank_a_link(spark, nothing_broadcast, n, threshold):
    feature_dfs = (
        create_df(spark, FEATURE_SCHEMA, feature_rows) for feature_rows in (LEFT, RIGHT)
    )
    assert_same_rows(
        link_nearest(*feature_dfs, n, threshold),
        reference_nearest_links(LEFT, RIGHT, n, threshold),
    )


def test_skewed_core_does_not_drop_links(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 25)
    feature_dfs = [
        create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(feature_rows))
        for feature_rows in (LEFT, RIGHT)
    ]
    assert rows(skew.find_frequent_values(feature_dfs[1], "core", 25)) == [("a",)]
    assert_same_rows(
        link_nearest(*feature_dfs, 3), reference_nearest_links(LEFT, RIGHT, 3)
    )
