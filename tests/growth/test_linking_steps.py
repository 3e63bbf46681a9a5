"""Test that the linking steps keep task and shuffle sizes small, using synthetic names."""

from namelink.operators.linking import link
from namelink.operators.numbering import apply_with_row_key
from namelink.sources.storage import materialize
from tests.support import rows_moved


def test_partition_count_scales_with_row_count(spark):
    dfs = (spark.range(size) for size in (2_000_000, 8_000_000))
    n_partitions_small, n_partitions_large = (
        apply_with_row_key(df, lambda keyed: keyed).rdd.getNumPartitions() for df in dfs
    )
    assert n_partitions_large > 3 * n_partitions_small


def test_names_without_a_matching_core_are_not_shuffled(spark, nothing_broadcast):
    vector_expr = "array(struct('t' AS term, 1D AS weight, 0L AS term_id)) AS vector"
    columns = (
        "string(id) AS company_name",
        vector_expr,
        "'' AS province",
        "'' AS city",
        "'' AS district",
        "hex(id) AS core",
    )
    feature_dfs = [
        materialize(spark.range(size).selectExpr(*columns), "features")
        for size in (100, 5000)
    ]
    with rows_moved(spark) as metrics:
        assert link(*feature_dfs).count() == 100
    assert metrics["rows"] < 1000
