"""Test segmentation of synthetic texts with a lexicon that is too large to broadcast."""

import random

from pyspark.sql import functions as F

from tests.support import create_df, rows, rows_moved, make_segmenter


def test_shuffles_only_rare_words_instead_of_all_substrings(spark, nothing_broadcast):
    rng = random.Random(1)
    characters = [chr(0x4E00 + i) for i in range(60)]
    brands = ["".join(rng.choices(characters, k=3 + i % 6)) for i in range(400)]
    segmenter = make_segmenter(spark, dict.fromkeys([*brands, "科技", "有限公司"]))
    texts = create_df(
        spark, "text string", [f"{brand}科技有限公司" for brand in brands]
    )
    with rows_moved(spark) as metrics:
        words_by_text = dict(rows(segmenter.with_words(texts, F.col("text"), "words")))
    assert words_by_text == {
        f"{brand}科技有限公司": [brand, "科技", "有限公司"] for brand in brands
    }
    assert metrics["rows"] < 12 * len(brands)
