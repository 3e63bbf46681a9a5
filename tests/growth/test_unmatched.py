"""Test finding names that have a similar candidate without searching the whole registry, using synthetic names."""

import pytest

from namelink.operators import similarity
from namelink.operators.features import NUMBERED_FEATURE_SCHEMA
from namelink.operators.link_reports import find_unmatched_assignees
from namelink.sources.storage import materialize
from tests.support import assert_same_rows, create_df, rows, rows_moved
from tests.test_similarity import LEFT, RIGHT, brute_force_links, add_term_ids


@pytest.mark.parametrize("threshold", [0.3, 0.8])
def test_names_with_candidates_match_brute_force(
    spark, nothing_broadcast, monkeypatch, threshold
):
    monkeypatch.setattr(similarity, "_LOPSIDED", 0)
    feature_dfs = (
        create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(feature_rows))
        for feature_rows in (LEFT, RIGHT)
    )
    expected = {pair[:1] for pair in brute_force_links(LEFT, RIGHT, threshold)}
    assert_same_rows(
        similarity.find_names_with_candidates(*feature_dfs, threshold), expected
    )


def test_registry_names_that_cannot_meet_threshold_are_not_shuffled(
    spark, nothing_broadcast
):
    term_expr = "struct(string({0}) AS term, {1}D AS weight, {0} AS term_id)".format
    vector_expr = (
        f"array({term_expr('id DIV 5000', 0.9)}, {term_expr('99L', 0.4)}) AS vector"
    )
    names = spark.range(5010).selectExpr(
        "id", "md5(string(id)) AS company_name", vector_expr, "1L AS n_patents"
    )
    feature_dfs = [
        materialize(names.filter(condition), "features")
        for condition in ("id >= 5000", "id < 5000")
    ]
    with rows_moved(spark) as metrics:
        reasons = rows(
            find_unmatched_assignees(
                *feature_dfs, create_df(spark, "patent_company string", [])
            ).select("reason")
        )
    assert reasons == [("no_similar_name",)] * 10 and metrics["rows"] < 1000
