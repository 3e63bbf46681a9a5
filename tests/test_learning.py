"""Evaluate trained models on held-out data."""

import itertools
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from namelink.learning import clue_classifier, words
from namelink.queries import jobs
from namelink.sources.storage import materialize
from namelink.workspace import Workspace
from tests.support import PlainSql, assert_same_rows, create_df, rows


@pytest.fixture(scope="module")
def workspace(spark, sample_dir) -> Workspace:
    return Workspace.of(spark, sample_dir)


@pytest.mark.parametrize(
    "examples, expected", [([], "fallback"), ([(["a"], "only")], "only")]
)
def test_classifier_handles_empty_or_single_example_training_set(
    spark, tmp_path, examples, expected
):
    clue_classifier.train_classifier(
        create_df(spark, "clues array<string>, role string", examples),
        "role",
        str(tmp_path),
    )
    test_df = create_df(spark, "clues array<string>", [["b"]])
    assert rows(
        clue_classifier.classify(test_df, str(tmp_path), "role", "fallback")
    ) == [(expected,)]


def test_classifier_uses_rarest_feature_in_large_vocabulary(spark, tmp_path):
    common_df = spark.range(600).selectExpr(
        "transform(sequence(1, 900), n -> id DIV 2 || '-' || n)", "'usual'"
    )
    train_df = create_df(
        spark, "clues array<string>, role string", [(["rare"], "special")]
    ).union(common_df)
    clue_classifier.train_classifier(train_df, "role", str(tmp_path))
    test_df = create_df(
        spark,
        "id int, clues array<string>",
        [(1, ["rare"]), (2, ["299-900"]), (3, ["new"])],
    )
    predictions = clue_classifier.classify(test_df, str(tmp_path), "role")
    assert_same_rows(predictions, [(1, "special"), (2, "usual"), (3, "usual")])


def test_frequent_suffixes_exclude_subsumed_shorter_suffixes(spark):
    brands = ["星河", "远山", "云海"]
    tokens = [brand + trade for brand in brands for trade in ("菌业", "物联网")] + [
        "青松菌业",
        "松菌业",
        "白石渔网",
    ]
    assert_same_rows(
        words.find_frequent_suffixes(create_df(spark, "token string", tokens)),
        [("菌业", 4), ("物联网", 3)],
    )


def test_learned_word_boundaries_agree_with_annotations(spark, workspace, tmp_path):
    def get_boundaries(tokens: list[str]) -> set[int]:
        return set(itertools.accumulate(map(len, tokens)))

    words.learn_words(workspace.corpus, workspace.segmenter, str(tmp_path))
    learned_segmenter = words.LearnedSegmenter(
        spark, workspace.segmenter, str(tmp_path)
    )
    name_col = F.col("company_name")
    annotated = workspace.table("tagged_names").filter(
        "array_join(spans.word, '', '?') = company_name"
    )
    annotated = workspace.segmenter.with_words(annotated, name_col, "plain")
    segmentations = rows(
        learned_segmenter.with_words(annotated, name_col, "cut").select(
            "spans.word", "plain", "cut"
        )
    )
    new_boundary_is_correct = [
        pos in get_boundaries(gold)
        for gold, baseline, predicted in segmentations
        for pos in get_boundaries(predicted) - get_boundaries(baseline)
    ]
    assert len(new_boundary_is_correct) > 50 and np.mean(new_boundary_is_correct) > 0.8


def test_linking_with_learned_words(spark, data_dir):
    reference = PlainSql.of(data_dir)
    actual = rows(jobs.link_with_learned_words(spark, data_dir))
    normalized = dict(reference.rows("normal_forms"))
    cores = dict(reference.rows("name_fields", "name, core"))
    baseline_pairs = {row[:2] for row in reference.rows("link_assignees")}
    for a, b, sim, a_tokens, b_tokens, is_new in actual:
        assert (a_tokens.replace(" ", ""), b_tokens.replace(" ", "")) == (
            normalized[a],
            normalized[b],
        )
        assert (
            is_new == ((a, b) not in baseline_pairs)
            and sim > 0.3
            and (sim == 1 or normalized[a] != normalized[b])
        )
    pairs_with_cores = {(a, b) for a, b in baseline_pairs if cores[a] and cores[b]}
    assert len(pairs_with_cores & {row[:2] for row in actual}) >= 0.98 * len(
        pairs_with_cores
    )
