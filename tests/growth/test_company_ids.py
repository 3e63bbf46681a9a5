"""Test that company ids are looked up only for best matches, using synthetic names."""

from namelink.operators.resolution import select_best_matches
from namelink.sources.storage import materialize
from tests.support import assert_same_rows, create_df, rows_moved


def test_unselected_registry_names_are_not_shuffled(spark, nothing_broadcast):
    registry = materialize(
        spark.range(5000).selectExpr("'n' || id AS company_name", "id AS company_id"),
        "names",
    )
    pairs = [("a", "n1", 0.5), ("a", "n2", 0.9), ("b", "n2", 0.4)]
    links = create_df(
        spark, "patent_company string, industry_company string, sim double", pairs
    )
    expected = [
        ("a", "n2", 2, 0.9, 0.5, 2),
        ("b", "n2", 2, 0.4, None, 1),
        ("c", None, None, None, None, 0),
    ]
    with rows_moved(spark) as metrics:
        assert_same_rows(
            select_best_matches(
                create_df(spark, "company_name string", "abc"), registry, links
            ),
            expected,
        )
    assert metrics["rows"] < 500
