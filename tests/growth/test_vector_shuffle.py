"""Test that names are shuffled in a compact format when joined to a large model, using synthetic texts."""

from pyspark.sql import functions as F

from namelink.operators.tfidf import (
    compute_document_frequencies,
    with_idf,
    with_term_ids,
    with_vector,
)
from tests.support import (
    assert_same_rows,
    create_df,
    large_input_paths,
    rows,
    make_segmenter,
)

TEXTS = ["深圳星河科技 深圳", "星河 ab ab cd", "科技", "x", "", None]


def test_terms_are_shuffled_as_one_string_without_changing_vectors(spark):
    segmenter = make_segmenter(spark, {"深圳": "city", "科技": "trade"})
    texts = create_df(spark, "text string", TEXTS)
    model = with_idf(
        with_term_ids(compute_document_frequencies(texts, segmenter)), len(TEXTS)
    )
    expected = rows(with_vector(texts, F.col("text"), segmenter, model))
    assert sorted(len(vector) for _, vector in expected) == [0, 0, 0, 1, 3, 3]
    with large_input_paths(spark):
        vectors = with_vector(texts, F.col("text"), segmenter, model)
        plan_nodes, exchange_schemas = [
            vectors._jdf.queryExecution().executedPlan().initialPlan()
        ], ""
        assert_same_rows(vectors, expected)
    for node in plan_nodes:
        exchange_schemas += (
            node.schema().catalogString() if node.nodeName() == "Exchange" else ""
        )
        plan_nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    assert (
        "_terms:string" in exchange_schemas and "array<string>" not in exchange_schemas
    )
