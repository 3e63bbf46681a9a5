"""Test that names with identical features are deduplicated without shuffling the rest, using synthetic vectors."""

from namelink.operators.resolution import deduplicate_registry_features
from namelink.operators.sizing import input_bytes
from namelink.operators.tfidf import MODEL_VERSION_KEY, model_version
from namelink.sources.storage import materialize
from tests.support import assert_same_rows, rows, rows_moved


def test_names_with_unique_features_are_not_shuffled(spark, nothing_broadcast):
    vector_expr = "transform(sequence(1, 4), n -> struct(md5(n || ' ' || id % 4990) AS term, 0.5D AS weight)) AS vector"
    location_exprs = (
        "'' AS province",
        "if(id = 4999, 'elsewhere', '') AS city",
        "'' AS district",
    )
    names = spark.range(5000).selectExpr(
        "lpad(id, 4, '0') AS company_name",
        vector_expr,
        *location_exprs,
        "hex(id % 4990) AS core"
    )
    registry = materialize(names, "features").withMetadata(
        "vector", {MODEL_VERSION_KEY: "one"}
    )
    with rows_moved(spark) as metrics:
        deduplicated = deduplicate_registry_features(registry)
        assert_same_rows(
            deduplicated,
            rows(registry.filter("company_name NOT BETWEEN '4990' AND '4998'")),
        )
    assert (
        model_version(deduplicated) == "one"
        and metrics["bytes"] < input_bytes(registry) / 4
    )
