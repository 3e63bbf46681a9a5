"""Test term encoding on synthetic vectors that have no term ids."""

from namelink.operators.tfidf import encode_vector_terms
from tests.support import rows, rows_moved


def test_names_are_not_shuffled_once_per_common_term(spark, nothing_broadcast):
    vector_expr = "transform(sequence(39, 0), term -> struct(term, term / 200 AS weight)) AS vector"
    vectors = spark.range(200).selectExpr("string(id) AS company_name", vector_expr)
    with rows_moved(spark) as metrics:
        encoded = rows(encode_vector_terms(vectors, vectors)[0].select("vector"))
    assert encoded == [([(term, term / 200) for term in range(40)],)] * 200
    assert metrics["rows"] < 10 * 400
