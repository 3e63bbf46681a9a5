"""Test that counting co-assignee pairs shuffles only the names on joint patents, using synthetic records."""

from namelink.operators.attribution import count_co_assignee_pairs
from namelink.sources.storage import materialize
from tests.support import assert_same_rows, create_df, rows_moved


def test_names_without_a_joint_patent_are_not_shuffled(spark, nothing_broadcast):
    patent_rows = [
        (1, "n1;n2"),
        (1, "n1;n2"),
        (1, "n2;n1;n1"),
        (2, "n1;n2;n3"),
        (3, "n4"),
        (4, "n5;unknown"),
    ]
    patents = create_df(spark, "patent_id bigint, chr_assignee string", patent_rows)
    patents = patents.selectExpr("*", "'企业' AS chr_assigneetype")
    resolved = materialize(
        spark.range(5000).selectExpr("'n' || id AS patent_company", "id AS company_id"),
        "resolved",
    )
    with rows_moved(spark) as metrics:
        assert_same_rows(
            count_co_assignee_pairs(patents, resolved),
            [(1, 2, 2), (1, 3, 1), (2, 3, 1)],
        )
    assert metrics["rows"] < 500
