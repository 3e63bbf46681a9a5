"""Test similarity joins against brute force on synthetic vectors with hot terms, duplicates and ties."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from namelink.operators import posting_search, similarity
from namelink.operators.features import FEATURE_SCHEMA, NUMBERED_FEATURE_SCHEMA
from namelink.operators.linking import MATCH_COLUMNS, link, link_nearest, link_within
from namelink.operators.resolution import (
    deduplicate_registry_features,
    select_best_links,
)
from namelink.operators.similarity import nearest_pairs, similar_pairs
from namelink.operators.tfidf import (
    compute_document_frequencies,
    with_idf,
    with_term_ids,
    with_vector,
)
from tests.support import assert_same_rows, create_df, rows, make_segmenter

# Terms are ordered from rarest to most common.
IDF = {f"t{i:02}": idf for i, idf in enumerate([9] * 8 + [5, 5, 5, 4, 3, 2, 1.5])}


def unit_vector(weights: dict[str, float]) -> list[tuple]:
    return [
        (term, weight / math.hypot(*weights.values()))
        for term, weight in sorted(weights.items())
    ]


def make_random_features(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    bags = [
        rng.choices(list(IDF), [idf**-2 for idf in IDF.values()], k=rng.randint(0, 8))
        for _ in range(70)
    ]
    vectors = [
        unit_vector({term: IDF[term] * count for term, count in Counter(bag).items()})
        for bag in bags
    ]
    duplicates = [unit_vector({"t11": 4, "t14": 1.5})] * 8
    tied_after_rounding = [
        unit_vector({"t00": 9 - 1e-8 * i, "t12": 9}) for i in range(8)
    ]
    part_choices = [
        ["", "", "p", "q"],
        ["", "c", "d"],
        ["", "", "", "x", "y"],
        ["", "a", "a", "a", "b", "c"],
    ]
    all_vectors = [*vectors, *duplicates, *tied_after_rounding, unit_vector({"t12": 1})]
    return [
        (f"name {i:02}", vector, *map(rng.choice, part_choices))
        for i, vector in enumerate(all_vectors)
    ]


LEFT = make_random_features(1)
RIGHT = make_random_features(2)


def brute_force_links(
    left: list, right: list, threshold: float, verified: bool = False
) -> list[tuple]:
    links = []
    for (a, a_vector, *a_parts), (b, b_vector, *b_parts) in itertools.product(
        left, right
    ):
        cosine = sum(weight * dict(b_vector).get(term, 0) for term, weight in a_vector)
        has_conflict = any(
            a_part and b_part and a_part != b_part
            for a_part, b_part in zip(a_parts, b_parts)
        )
        if round(cosine, 9) > threshold and not (verified and has_conflict):
            links.append((a, b, round(cosine, 6)))
    return links


def ranked(pairs: list[tuple], n: int) -> list[tuple]:
    groups = itertools.groupby(
        sorted(pairs, key=lambda pair: (pair[0], -pair[2], pair[1])),
        key=lambda pair: pair[0],
    )
    return [
        (*pair, rank)
        for _, group in groups
        for rank, pair in enumerate(group, 1)
        if rank <= n
    ]


def add_term_ids(features: list[tuple]) -> list[tuple]:
    return [
        (name, [(*entry, int(entry[0][1:])) for entry in vector], *parts)
        for name, vector, *parts in features
    ]


@pytest.fixture
def sides(spark):
    return [
        create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(side))
        for side in (LEFT, RIGHT)
    ]


@pytest.mark.parametrize("threshold", [0.0, 0.6])
def test_similar_pairs(sides, either_size, threshold):
    assert_same_rows(
        similar_pairs(*sides, threshold), brute_force_links(LEFT, RIGHT, threshold)
    )


@pytest.mark.parametrize("n", [1, 10])
def test_nearest_pairs(sides, either_size, n):
    assert_same_rows(
        nearest_pairs(*sides, n), ranked(brute_force_links(LEFT, RIGHT, 0.3), n)
    )


def test_conflicting_names_count_toward_top_n_limit(sides, either_size):
    nearest = {pair[:3] for pair in ranked(brute_force_links(LEFT, RIGHT, 0.3), 3)}
    assert_same_rows(
        link_nearest(*sides, 3),
        nearest & set(brute_force_links(LEFT, RIGHT, 0.3, verified=True)),
    )


def test_registry_deduplication_preserves_best_links(spark, sides):
    variants = [
        (f"{name} {suffix}", *features) for name, *features in RIGHT for suffix in "cab"
    ]
    registry_df = create_df(spark, FEATURE_SCHEMA, variants).withColumn(
        "company_id", F.lit(1)
    )
    deduped_df = deduplicate_registry_features(registry_df)
    expected = [
        pair[:3]
        for pair in ranked(brute_force_links(LEFT, variants, 0.3, verified=True), 1)
    ]
    assert deduped_df.count() <= len(RIGHT)
    assert_same_rows(
        select_best_links(link(sides[0], deduped_df), deduped_df).drop("company_id"),
        expected,
    )


def test_rounded_score_ties_are_broken_by_ascending_name(spark, either_size):
    left_df = create_df(
        spark, FEATURE_SCHEMA, [(f"asker {i}", *LEFT[-1][1:]) for i in range(6)]
    )
    nearest_df = nearest_pairs(
        left_df, create_df(spark, FEATURE_SCHEMA, RIGHT[-9:-1]), 2
    )
    assert {row.industry_company for row in nearest_df.collect()} == {
        RIGHT[-9][0],
        RIGHT[-8][0],
    }


def test_hot_term_blocks_are_also_split_for_long_names(spark, monkeypatch):
    def make_long_name_features(seed: int) -> list[tuple]:
        rng = random.Random(seed)
        tails = (
            {f"t{i}": 1 for i in rng.sample(range(100, 900), 14)} for _ in range(120)
        )
        vectors = [
            unit_vector({"t000": 5, "t001": 3, f"t00{rng.randint(2, 4)}": 2, **tail})
            for tail in tails
        ]
        vectors += [unit_vector({f"t{i}": 1 for i in range(900, 940)})] * 12
        return [
            (f"name {i}", vector, "", "", "", "") for i, vector in enumerate(vectors)
        ]

    block_sizes = []
    original_search = similarity.search_postings

    def search_spy(left_df, right_df, *args):
        block_sizes.extend(
            rows(right_df.filter("size(vector) < 40").groupBy("block").count())
        )
        return original_search(left_df, right_df, *args)

    monkeypatch.setattr(posting_search, "TILE_ROWS", 10)
    monkeypatch.setattr(similarity, "CROWDED_POSTINGS", 10)
    monkeypatch.setattr(similarity, "search_postings", search_spy)
    left = make_long_name_features(1)
    right = make_long_name_features(2)
    nearest_df = nearest_pairs(
        *(
            create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(side))
            for side in (left, right)
        ),
        3,
    )
    assert_same_rows(nearest_df, ranked(brute_force_links(left, right, 0.3), 3))
    assert max(count for _, count in block_sizes) <= 10


def test_dynamic_thresholds_prune_most_similar_pairs_before_scoring(spark):
    rng = random.Random(4)
    vectors = [
        unit_vector({f"t{i:03}": rng.uniform(0.2, 1.2), "t999": 1}) for i in range(700)
    ]
    features = [
        (f"name {i}", vector, "", "", "", "") for i, vector in enumerate(vectors)
    ]
    left = features[:100]
    right = features[100:]
    n_scored = spark.sparkContext.accumulator(0)
    sides = (
        create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(side))
        for side in (left, right)
    )
    all_links = brute_force_links(left, right, 0.3)
    assert_same_rows(nearest_pairs(*sides, n_scored=n_scored), ranked(all_links, 10))
    assert 0 < n_scored.value < len(all_links) / 10


def test_term_ids_are_dense_and_ordered_by_frequency_across_partitions(spark):
    frequencies_df = spark.range(1000).selectExpr(
        "md5(string(id)) AS term", "id % 7 AS df"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        indexed_terms = sorted(
            rows(with_term_ids(frequencies_df)), key=lambda row: row[1::-1]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert [term_id for _, _, term_id in indexed_terms] == list(range(1000))


def test_tiles_can_span_arrow_batches_and_search_steps(spark, sides, monkeypatch):
    monkeypatch.setattr(posting_search, "_STEP_RIGHT_TERMS", 50)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert_same_rows(similar_pairs(*sides), brute_force_links(LEFT, RIGHT, 0.3))
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_links(sides, either_size):
    assert_same_rows(
        link(*sides).select(*MATCH_COLUMNS),
        brute_force_links(LEFT, RIGHT, 0.3, verified=True),
    )


def test_links_within_one_table(sides):
    expected = [
        pair
        for pair in brute_force_links(LEFT, LEFT, 0.5, verified=True)
        if pair[0] < pair[1]
    ]
    assert_same_rows(link_within(sides[0], 0.5), expected)


@pytest.mark.parametrize("join", [similar_pairs, link])
def test_threshold_is_exclusive_and_must_be_non_negative(spark, join):
    vectors = [dict.fromkeys(terms, 1.0) for terms in (("t01", "t03"), ("t02", "t03"))]
    left_df, right_df = (
        create_df(
            spark, FEATURE_SCHEMA, [("name", unit_vector(vector), "", "", "", "")]
        )
        for vector in vectors
    )
    assert [
        join(left_df, right_df, threshold).count() for threshold in (0.5, 0.499999)
    ] == [0, 1]
    with pytest.raises(ValueError, match="negative"):
        join(left_df, right_df, -0.1)


def test_idf_and_cosine_similarity_match_hand_computed_values(spark):
    texts = [
        "星河 科技 有限公司",
        "星河 电子 有限公司",
        "远山 科技 有限公司",
        "深圳 星河 科技 有限公司 厂",
    ]
    documents_df = create_df(spark, "text string", texts)
    segmenter = make_segmenter(spark, {})
    model = with_idf(compute_document_frequencies(documents_df, segmenter), len(texts))
    rare_terms = [(term, 1, 1.916291) for term in ("电子", "远山", "深圳")]
    assert_same_rows(
        model,
        [
            ("有限公司", 4, 1.0),
            ("星河", 3, 1.223144),
            ("科技", 3, 1.223144),
            *rare_terms,
        ],
        1e-6,
    )
    vectors_df = with_vector(documents_df, F.col("text"), segmenter, model).toDF(
        "company_name", "vector"
    )
    actual = {
        (texts.index(a), texts.index(b)): sim
        for a, b, sim in rows(similar_pairs(vectors_df, vectors_df))
    }
    expected = {
        (0, 1): 0.503006,
        (0, 2): 0.503006,
        (0, 3): 0.721717,
        (1, 3): 0.363028,
        (2, 3): 0.363028,
    }
    assert {pair: sim for pair, sim in actual.items() if pair[0] < pair[1]} == expected
