"""Test that a refresh diffs the names once and does not shuffle unchanged pairs, using synthetic names."""

from namelink.plans.upkeep import StoredMatches
from namelink.sources.storage import materialize
from namelink.workspace import Workspace
from tests.support import rows, rows_moved, setting


def test_unchanged_pairs_are_not_shuffled(spark, odd_dir, tmp_path):
    workspace = Workspace.of(spark, odd_dir)
    n_names = 5000
    names = materialize(
        spark.range(n_names).selectExpr("id", "md5(string(id)) AS company_name"),
        "names",
    )
    pair_exprs = (
        "explode(array('a', 'b', 'c')) AS patent_company",
        "company_name AS industry_company",
        "1D AS sim",
    )
    matches = StoredMatches(
        str(tmp_path), workspace.assignees.features, workspace.featurizer, n_buckets=1
    )
    matches.load_links(names.selectExpr(*pair_exprs), names)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "50k"), rows_moved(
        spark
    ) as metrics:
        status_counts = dict(
            rows(
                matches.refresh(names.filter("id >= 2")).groupBy("link_status").count()
            )
        )
    assert (
        status_counts == {"kept": 3 * n_names - 6, "removed": 6}
        and matches.pairs().count() == status_counts["kept"]
    )
    assert metrics["rows"] < 3 * n_names
