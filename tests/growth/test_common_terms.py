"""Test similarity search on synthetic data where thousands of names share one term."""

from namelink.operators.similarity import similar_pairs
from tests.support import rows_moved


def test_postings_that_fit_in_one_task_are_shuffled_once(spark):
    term_expr = "struct(string({0}) AS term, {1}D AS weight, {0} AS term_id)".format
    vector_expr = f"array({term_expr('id', 0.9)}, {term_expr('99999L', 0.4)}) AS vector"
    vectors = spark.range(15_000).selectExpr("string(id) AS company_name", vector_expr)
    with rows_moved(spark) as metrics:
        assert similar_pairs(vectors, vectors).count() == 15_000
    assert metrics["rows"] < 1.1 * 4 * 15_000
