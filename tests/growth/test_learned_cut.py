"""Test that the learned segmenter's shuffle size scales linearly with text length, using synthetic texts."""

import itertools

import pytest
from pyspark.sql import functions as F

from namelink.learning.words import LearnedSegmenter, learn_words
from namelink.operators.sieve import sparse_join
from tests.support import (
    assert_same_rows,
    create_df,
    rows,
    rows_moved,
    make_segmenter,
    setting,
)

BRANDS = list(
    map("".join, itertools.batched(map(chr, range(0x8000, 0x8000 + 3000)), 2))
)


def test_long_text_is_not_replicated_per_token(spark, tmp_path):
    base_segmenter = make_segmenter(spark, {"深圳": "city"})
    learn_words(
        create_df(spark, "text string", [f"{brand}光电" for brand in BRANDS[:100]]),
        base_segmenter,
        str(tmp_path),
    )
    segmenter = LearnedSegmenter(spark, base_segmenter, str(tmp_path))
    long_text = "深圳".join([f"{BRANDS[0]}光电", *BRANDS[1:]])
    texts = create_df(
        spark,
        "id int, text string",
        [(1, long_text), (2, "深圳"), (3, None), *[(4, f"{BRANDS[1]}光电")] * 2],
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), rows_moved(
        spark
    ) as metrics:
        actual = rows(
            segmenter.with_words(texts, F.col("text"), "words").select("id", "words")
        )
    expected_words = [
        BRANDS[0],
        "光电",
        *itertools.chain.from_iterable(("深圳", brand) for brand in BRANDS[1:]),
    ]
    assert_same_rows(
        actual,
        [
            (1, expected_words),
            (2, ["深圳"]),
            (3, None),
            *[(4, [BRANDS[1], "光电"])] * 2,
        ],
    )
    assert metrics["bytes"] < 100 * len(long_text.encode())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_sparse_join_matches_regular_join_and_shuffles_few_rows(
    spark, nothing_broadcast, how
):
    facts = create_df(
        spark,
        "key int, number int",
        [(None, 0), (7, 0), *((key, key) for key in range(2000))],
    )
    lookup = create_df(
        spark,
        "key int, label string",
        [(7, "x"), (7, "y"), (8, "z"), (-1, "w"), (None, "v")],
    )
    with rows_moved(spark) as metrics:
        actual = rows(sparse_join(facts, lookup, "key", how))
    assert_same_rows(actual, rows(facts.join(lookup, "key", how)))
    assert metrics["rows"] < 100
