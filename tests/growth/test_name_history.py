"""Test on synthetic rows that only hot-key companies use per-minute windows and only renamed ones merge clusters."""

from datetime import datetime, timedelta

from namelink.operators import sizing, skew
from namelink.operators.entities import cluster_names
from namelink.operators.registry_changes import build_name_history
from namelink.sources.storage import materialize
from namelink.sources.tables import CHANGES, SCHEMAS
from namelink.workspace import Workspace
from tests.support import assert_same_rows, create_df, rows, rows_moved

N_COMPANIES = 3000


def companies(spark):
    return materialize(
        spark.range(N_COMPANIES).selectExpr(
            "id AS company_id", "'N' || id AS company_name"
        ),
        "registry",
    )


def test_hot_key_does_not_reshuffle_other_companies(spark, monkeypatch):
    timestamps = [datetime(2022, 1, 1) + timedelta(seconds=25 * i) for i in range(30)]
    renames = [
        (i, 7, "rename", f"M{i // 2}", None, ts, ts) for i, ts in enumerate(timestamps)
    ]
    input_dfs = companies(spark), create_df(
        spark,
        SCHEMAS[CHANGES],
        [*renames, (99, 8, "cancel", None, None, *timestamps[:2])],
    )
    expected = rows(build_name_history(*input_dfs))
    monkeypatch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 10)
    with rows_moved(spark) as metrics:
        assert_same_rows(build_name_history(*input_dfs), expected)
    # Each row is materialized, counted and shuffled once.
    assert len(expected) == N_COMPANIES + 15 and metrics["rows"] < 3.5 * N_COMPANIES


def test_rename_detection_skips_companies_with_one_name(
    spark, odd_dir, nothing_broadcast
):
    parser = Workspace.of(spark, odd_dir).parser
    renames = create_df(spark, "id bigint, name string", [(1, "N2")])
    history = materialize(companies(spark).union(renames), "history")
    links = create_df(
        spark,
        "patent_company string, industry_company string, patent_core string, industry_core string",
        [],
    )
    with rows_moved(spark) as parse_metrics:
        materialize(
            parser.parse(history.select("company_name").distinct(), ["city", "core"]),
            "names",
        )
    with rows_moved(spark) as metrics:
        clusters = cluster_names(history.limit(0), history, links, parser)
    assert_same_rows(
        clusters.filter("n_names > 1").select("company_name", "entity_name"),
        [("N1", "N1"), ("N2", "N1")],
    )
    assert metrics["rows"] - parse_metrics["rows"] < 2 * N_COMPANIES
