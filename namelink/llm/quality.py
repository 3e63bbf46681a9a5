"""Document quality scoring with an ordinal regression model trained on hashed text features and graded ratings.

A single weight vector maps each text to a score, and ordered thresholds divide the score range into grades. The model
outputs an expected grade for ranking and the probability of reaching a minimum grade for filtering.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm import ordinal_regression
from namelink.llm.batches import make_text_udf
from namelink.llm.documents import (
    document_key,
    store,
    text_or_empty,
    with_struct_fields,
)
from namelink.llm.evidence import compute_feature_scales
from namelink.llm.hashed_text import TextFeatureHasher
from namelink.operators.sizing import repartition_fully

TOXIC, JUNK, GOOD = 0, 1, 2

# The model is trained on a random sample of the rated documents, capped by row count and total text size.
MAX_EXAMPLES = 20_000
MAX_EXAMPLE_BYTES = 40 << 20

_SPARSE_VECTOR_TYPE = pa.struct(
    [("features", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)
_GRADE_RESULT_TYPE = pa.struct(
    [
        ("expected_grade", pa.float64()),
        ("tail_probability", pa.float64()),
        ("keep", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class QualityModel:
    """A trained model: ascending `grades`, the `thresholds` between them, and `weights` for the selected `features`."""

    grades: np.ndarray
    n_features: int
    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray


def grades_from_labels(labels_df: DataFrame) -> DataFrame:
    """Convert the `quality` and `toxic` flags to ratings (doc_id, grade), ordered toxic < junk < good.

    Toxic text gets the lowest grade regardless of quality, so more abusive content can never push a text into a higher
    grade. The grade is null if a flag it depends on is null.
    """
    non_toxic_grade = F.when(F.col("quality") == 1, GOOD).when(
        F.col("quality") == 0, JUNK
    )
    grade = F.when(F.col("toxic") == 1, TOXIC).when(
        F.col("toxic") == 0, non_toxic_grade
    )
    return labels_df.select("doc_id", grade.alias("grade"))


def train_quality_model(
    docs_df: DataFrame,
    ratings_df: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    n_features: int = 1 << 20,
    penalty: float = 1.0,
) -> QualityModel:
    """Train a model on `ratings_df` (doc_id, grade). Grades can be any integers, and higher is better.

    Ratings with a null or no matching document are ignored. Duplicate rows count once, and a document with several
    grades yields one example per grade. Sampling is hash-based and deterministic, and texts are never truncated.
    Features are screened in Spark, and only those associated with the grade are collected to the driver for training.
    """
    keyed_df = docs_df.select(
        document_key().alias("key"), text_or_empty().alias("text")
    ).select("key.*", "text")
    sampled_ratings = _sample_rated_documents(
        keyed_df, ratings_df, max_examples, max_example_bytes
    )
    grades, levels = np.unique(sampled_ratings["grade"].to_numpy(), return_inverse=True)
    if len(grades) < 2:
        return QualityModel(
            grades, n_features, np.zeros(0, np.int32), np.zeros(0), np.zeros(0)
        )

    indexed_ratings = sampled_ratings.append_column(
        "row", pa.array(range(len(sampled_ratings)))
    ).append_column("level", pa.array(levels))
    sample_df = keyed_df.join(
        F.broadcast(docs_df.sparkSession.createDataFrame(indexed_ratings)),
        ["doc_id", "content"],
    )
    sample_df = store(
        repartition_fully(sample_df.select("row", "level", "text").distinct(), "row"),
        "examples",
    )

    feature_values_df = _vectorize(sample_df, n_features).selectExpr(
        "level", "inline(arrays_zip(features, values)) AS (feature, value)"
    )
    feature_scales = (
        compute_feature_scales(feature_values_df, np.bincount(levels).tolist())
        .toArrow()
        .sort_by("feature")
    )
    features, scales = (column.to_numpy() for column in feature_scales.columns)
    examples = _collect_examples(
        _vectorize(sample_df, n_features, features).toArrow(), levels
    )
    selected, weights, thresholds = ordinal_regression.fit_with_feature_selection(
        examples, scales, penalty
    )
    return QualityModel(grades, n_features, features[selected], weights, thresholds)


def grade_documents(
    docs_df: DataFrame,
    model: QualityModel,
    min_grade: int = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add `expected_grade`, `tail_probability` (of `min_grade` or higher), and `keep` if it reaches `min_probability`.

    Null or blank text gets the model's lowest grade with probability 1. A model trained on a single grade assigns it
    to every text. If the model was trained on no ratings, both numeric columns are null and every document is kept.
    """
    hasher = TextFeatureHasher(model.n_features)
    dense_cache = {}

    def grade_batch(texts: pa.Array) -> pa.Array:
        if not len(model.grades):
            return pa.array([(None, None, True)] * len(texts), _GRADE_RESULT_TYPE)
        if not dense_cache:
            dense_cache["weights"] = np.bincount(
                model.features, model.weights, model.n_features
            ).astype(np.float32)
        rows, features, values = hasher(texts)
        scores = np.bincount(
            rows, values * dense_cache["weights"][features], len(texts)
        ).astype(float)
        scores[np.bincount(rows, minlength=len(texts)) == 0] = -np.inf
        prob_above = ordinal_regression.sigmoid(scores[:, None] - model.thresholds)
        prob_at_least = np.column_stack(
            [np.ones(len(texts)), prob_above, np.zeros(len(texts))]
        )
        tail_probs = prob_at_least[:, np.searchsorted(model.grades, min_grade)]
        expected_grades = model.grades[0] + (prob_above * np.diff(model.grades)).sum(
            axis=1
        )
        return pa.StructArray.from_arrays(
            [expected_grades, tail_probs, tail_probs >= min_probability],
            fields=list(_GRADE_RESULT_TYPE),
        )

    return with_struct_fields(
        docs_df,
        make_text_udf(docs_df.sparkSession, grade_batch, _GRADE_RESULT_TYPE)("text"),
        _GRADE_RESULT_TYPE.names,
    )


def _sample_rated_documents(
    keyed_df: DataFrame, ratings_df: DataFrame, max_examples: int, max_bytes: int
) -> pa.Table:
    """Return (doc_id, content, grade) for a random sample of rated documents, within the row and byte limits."""
    rated_df = keyed_df.select(
        "doc_id", "content", F.octet_length("text").alias("n_bytes")
    ).join(
        ratings_df.select("doc_id", F.col("grade").cast("long")).dropna().distinct(),
        "doc_id",
    )
    example_columns = ["doc_id", "content", "grade"]
    sample = (
        rated_df.distinct()
        .orderBy(F.xxhash64(*example_columns), *example_columns)
        .limit(max_examples)
        .toArrow()
    )
    sample = sample.filter(pc.field("n_bytes") <= max_bytes)
    return sample.select(example_columns)[
        : int(
            np.searchsorted(np.cumsum(sample["n_bytes"].to_numpy()), max_bytes, "right")
        )
    ]


def _vectorize(
    sample_df: DataFrame, n_features: int, selected_features: np.ndarray | None = None
) -> DataFrame:
    """Replace `text` with sparse `features` and `values`, filtered to and reindexed by `selected_features` if given."""
    hasher = TextFeatureHasher(n_features)

    def vectorize_batch(texts: pa.Array) -> pa.Array:
        rows, features, values = hasher(texts)
        if selected_features is not None:
            mask = np.isin(features, selected_features, kind="table")
            rows, features, values = (
                rows[mask],
                np.searchsorted(selected_features, features[mask]).astype(np.int32),
                values[mask],
            )
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32)
        list_arrays = [
            pa.ListArray.from_arrays(offsets, flat_array)
            for flat_array in (features, values)
        ]
        return pa.StructArray.from_arrays(list_arrays, _SPARSE_VECTOR_TYPE.names)

    return with_struct_fields(
        sample_df,
        make_text_udf(sample_df.sparkSession, vectorize_batch, _SPARSE_VECTOR_TYPE)(
            "text"
        ),
        _SPARSE_VECTOR_TYPE.names,
    ).drop("text")


def _collect_examples(
    vectors: pa.Table, levels: np.ndarray
) -> ordinal_regression.Examples:
    """Build a sparse matrix from the sample, sorted by `row` so the result is independent of partitioning."""
    order = np.argsort(vectors["row"].to_numpy())
    rows = np.repeat(
        np.arange(len(order), dtype=np.int32),
        pc.list_value_length(vectors["features"]).to_numpy()[order],
    )
    features, values = (
        np.concatenate([vectors[name][row].values.to_numpy() for row in order.tolist()])
        for name in _SPARSE_VECTOR_TYPE.names
    )
    return ordinal_regression.Examples(rows, features, values, levels)
