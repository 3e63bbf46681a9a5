"""Tests that the ordinal regression model recovers known parameters and grades held-out synthetic documents."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from namelink.llm import ordinal_regression
from namelink.llm.documents import read_table
from namelink.llm.evidence import compute_feature_scales
from namelink.llm.hashed_text import TextFeatureHasher
from namelink.llm.quality import (
    GOOD,
    JUNK,
    TOXIC,
    grade_documents,
    grades_from_labels,
    train_quality_model,
)
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import create_df, rows

GRADES = (-1, 2, 3, 10)


def make_rated_text(doc_id: int) -> tuple[str, int]:
    """Return a synthetic text and its grade. From lowest to highest: all caps, insults, plain, scholarly."""
    rng = random.Random(doc_id)
    words = prose(80, doc_id).split()
    level = doc_id % 4
    keywords = {
        1: ["dunce", "oaf", "lout"],
        3: ["theorem", "evidence", "therefore"],
    }.get(level, [])
    for _ in range(4 if keywords else 0):
        words[rng.randrange(len(words))] = rng.choice(keywords)
    return " ".join(words) if level else "!! ".join(words).upper(), GRADES[level]


def create_ratings_df(spark, values):
    return create_df(spark, "doc_id long, grade int", values)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [(doc_id, make_rated_text(doc_id)[0]) for doc_id in range(600)],
        "grade keep vector",
    )


@pytest.fixture(scope="module")
def rated(spark):
    ratings = [(doc_id, make_rated_text(doc_id)[1]) for doc_id in range(400)]
    return create_ratings_df(
        spark, [*ratings, *ratings[:50], (None, 3), (5, None), (777, 99)]
    )


@pytest.fixture(scope="module")
def model(docs, rated):
    return train_quality_model(docs, rated)


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -3.0])
    thresholds = np.array([-2.0, -0.5, 1.0])
    matrix = rng.random((20_000, 2))
    levels = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    indices = np.indices(matrix.shape).reshape(2, -1)
    fitted = ordinal_regression.fit(
        ordinal_regression.Examples(*indices, matrix.ravel(), levels), np.ones(2), 1.0
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.15)


def test_text_features_are_independent_of_other_rows_in_batch():
    texts = ["ab ab", "ab!", None, "", "AB"]
    hasher = TextFeatureHasher(1000)
    row_ids, features, values = hasher(pa.array(texts))
    for i, text in enumerate(texts):
        single = hasher(pa.array([text], pa.string()))
        assert np.array_equal(features[row_ids == i], single[1]) and np.array_equal(
            values[row_ids == i], single[2]
        )


def test_held_out_documents_are_graded_accurately(docs, model):
    graded = grade_documents(docs.filter("doc_id >= 400"), model, min_grade=3).collect()
    assert (
        model.grades.tolist() == list(GRADES) and (np.diff(model.thresholds) > 0).all()
    )
    assert (
        np.mean([row.keep == (make_rated_text(row.doc_id)[1] >= 3) for row in graded])
        > 0.95
    )
    assert (
        np.mean(
            [abs(row.expected_grade - make_rated_text(row.doc_id)[1]) for row in graded]
        )
        < 0.5
    )


def test_generalizes_to_unseen_inflections_of_middle_grade_words(spark):
    def make_text(doc_id: int) -> str:
        """Return all-caps text, prose with insults whose suffixes are unique to the document, or plain prose."""
        words = prose(80, doc_id).split()
        insults = [
            f"{stem}{doc_id}x{i}"
            for i, stem in enumerate(["dunderhead", "blockhead"] * 2)
        ]
        return [
            "!! ".join(words).upper(),
            " ".join([*words, *insults]),
            " ".join(words),
        ][doc_id % 3]

    docs = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(300)])
    model = train_quality_model(
        docs, create_ratings_df(spark, [(doc_id, doc_id % 3) for doc_id in range(150)])
    )
    graded = grade_documents(docs.filter("doc_id >= 150"), model).collect()
    assert np.mean([row.keep == (row.doc_id % 3 == 2) for row in graded]) > 0.95


def test_model_trained_on_small_sample_rejects_toxic_and_keeps_good_documents(
    spark, sample_dir
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    docs = read_table(spark, data_dir, "documents")
    rated = grades_from_labels(read_table(spark, data_dir, "labels"))
    model = train_quality_model(docs, rated.filter("doc_id % 2 = 0"), max_examples=400)
    held_out_df = grade_documents(
        docs.join(rated.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    keep_rates = dict(
        rows(
            held_out_df.selectExpr("grade", "int(keep) AS keep")
            .groupBy("grade")
            .avg("keep")
        )
    )
    assert (
        keep_rates[GOOD] > 0.98 and keep_rates[TOXIC] < 0.1 and keep_rates[JUNK] < 0.1
    )


def test_feature_selection_keeps_predictors_of_each_level_and_drops_noise(spark):
    common, lowest, middle, highest, rare = range(5)
    entries = [
        (level, feature, 0.5)
        for level in range(3)
        for _ in range(20)
        for feature in (common, level + 1)
    ]
    entries = create_df(
        spark, "level int, feature int, value float", [*entries, (0, rare, 1.0)]
    )
    assert dict(rows(compute_feature_scales(entries, [20, 20, 20]))) == dict.fromkeys(
        [lowest, middle, highest], 4 / 0.5
    )


def test_uninformative_features_fall_back_to_class_priors(spark):
    docs = documents(spark, [(doc_id, "the same text") for doc_id in range(40)])
    model = train_quality_model(
        docs,
        create_ratings_df(
            spark, [(doc_id, GOOD if doc_id % 4 else JUNK) for doc_id in range(40)]
        ),
    )
    assert [
        row.tail_probability for row in grade_documents(docs, model).collect()
    ] == pytest.approx([0.75] * 40, 0.01)


def test_bounded_training_sample_is_independent_of_partitioning(docs, rated, model):
    input_dfs = docs, docs.union(docs).repartition(3)
    model_a, model_b = (
        train_quality_model(df, rated, max_examples=90, max_example_bytes=30_000)
        for df in input_dfs
    )
    assert np.array_equal(model_a.weights, model_b.weights) and len(
        model_a.features
    ) < len(model.features)


def test_edge_case_rows(spark, model):
    corpus = make_edge_case_rows(make_rated_text(1003)[0])
    graded = grade_documents(
        documents(spark, corpus, "expected_grade"), model
    ).collect()
    assert len(graded) == len(corpus)
    for row in graded:
        if (row.text or "").strip():
            assert -1 < row.expected_grade <= 10 and 0 < row.tail_probability <= 1
        else:
            assert (row.expected_grade, row.tail_probability, row.keep) == (
                -1,
                0,
                False,
            )
    assert grade_documents(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "values, expected",
    [([], (None, None, True)), ([(9003, 1), (9001, 1)], (1, 0, False))],
)
def test_insufficient_training_data(spark, values, expected):
    docs = documents(spark, make_edge_case_rows("text"))
    graded_df = grade_documents(
        docs, train_quality_model(docs, create_ratings_df(spark, values))
    )
    assert set(
        rows(graded_df.select("expected_grade", "tail_probability", "keep"))
    ) == {expected}


def test_label_flags_map_to_grades(spark):
    expected = {(0, 1): 0, (1, 1): 0, (None, 1): 0, (0, 0): 1, (1, 0): 2}
    expected |= dict.fromkeys([(0, None), (1, None), (None, 0)])
    labels_df = create_df(
        spark,
        "doc_id long, quality int, toxic int",
        [(1, *flags) for flags in expected],
    )
    assert [row.grade for row in grades_from_labels(labels_df).collect()] == list(
        expected.values()
    )
