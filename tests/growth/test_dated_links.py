"""Test that publications are joined by month only if their best candidate changes over time, using synthetic rows."""

from datetime import datetime

from namelink.operators import sizing
from namelink.operators.resolution import resolve_as_of
from tests.support import assert_same_rows, create_df, rows_moved


def test_names_with_stable_best_candidate_are_looked_up_once(
    spark, nothing_broadcast, monkeypatch
):
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    early = datetime(2022, 1, 5)
    cutover = datetime(2022, 1, 9)
    late = datetime(2023, 1, 1)
    stable_rows = [(i, early, f"n{i}", i, f"r{i}", 0.5) for i in range(10, 2010)]
    changing_rows = [
        (1, early, "a", 1, "old", 0.9),
        (2, cutover, "a", 2, "other", 0.6),
        (3, late, "a", 3, "new", 0.8),
    ]
    expected = [
        *stable_rows,
        *changing_rows,
        (4, early, "b", None, None, None),
        (5, early, "unlinked", None, None, None),
    ]
    publication_rows = [
        row[:3] for row in [*expected, stable_rows[0], changing_rows[0]]
    ]
    pairs = [
        (name, candidate, sim)
        for _, _, name, _, candidate, sim in stable_rows + changing_rows
    ] + [("b", "new", 0.7)]
    periods = [(*row[3:5], None, None) for row in stable_rows]
    periods += [
        (1, "old", None, cutover),
        (2, "other", None, None),
        (3, "new", late, None),
    ]
    validity_schema = "valid_from timestamp_ntz, valid_to timestamp_ntz"
    publications = create_df(
        spark,
        "patent_id bigint, published_at timestamp_ntz, patent_company string",
        publication_rows,
    )
    links = create_df(
        spark, "patent_company string, industry_company string, sim double", pairs
    )
    history = create_df(
        spark, f"company_id bigint, company_name string, {validity_schema}", periods
    )
    with rows_moved(spark) as metrics:
        assert_same_rows(resolve_as_of(publications, links, history), expected)
    assert metrics["rows"] < 12 * len(stable_rows)
