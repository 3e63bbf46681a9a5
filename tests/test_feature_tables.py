"""Test native and externally written catalog feature tables against brute-force matching. All names are synthetic."""

import itertools
import json
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from namelink.functions.compare import COMPOSITION_FIELDS
from namelink.operators import skew
from namelink.operators.features import FEATURE_SCHEMA, NUMBERED_FEATURE_SCHEMA
from namelink.operators.linking import MATCH_COLUMNS, link
from namelink.plans import linkage
from namelink.sources.feature_tables import (
    MODEL_PROPERTY,
    open_feature_blocks,
    open_features,
    store_features,
    store_term_index,
)
from tests.support import assert_same_rows, create_df
from tests.test_similarity import (
    IDF,
    LEFT,
    RIGHT,
    brute_force_links,
    ranked,
    unit_vector,
    add_term_ids,
)

BLOCK_SCHEMA = (
    "company_names array<string>, compositions array<string>, features array<float>, indices array<int>, "
    "indptr array<int>, shape array<int>"
)


def matches(left: list, right: list, threshold: float = 0.3, n: int = 10) -> set[tuple]:
    nearest = {
        pair[:3] for pair in ranked(brute_force_links(left, right, threshold), n)
    }
    return nearest & set(brute_force_links(left, right, threshold, verified=True))


def block(features: list[tuple], width: int = len(IDF)) -> tuple:
    """Encode features as a CSR block. Unlike the library's term IDs, indices start at the most common term."""
    entries = [entry for _, vector, *_ in features for entry in vector]
    return (
        [row[0] for row in features],
        [json.dumps(dict(zip(COMPOSITION_FIELDS, row[2:]))) for row in features],
        [weight for _, weight in entries],
        [list(IDF)[::-1].index(term) for term, _ in entries],
        list(itertools.accumulate((len(row[1]) for row in features), initial=0)),
        [len(features), width],
    )


@pytest.fixture(scope="module")
def stored(spark) -> tuple[str, str]:
    for table, features in (("own_left", LEFT), ("own_right", RIGHT)):
        store_features(
            create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(features)),
            table,
            n_buckets=16,
        )
    return "own_left", "own_right"


def test_matches_external_tables_with_unsorted_terms_and_duplicate_rows(
    spark, stored, tmp_path
):
    rng = random.Random(0)
    shuffled = [
        (
            name,
            rng.sample(vector, len(vector)) or None,
            *(field or None for field in fields),
        )
        for name, vector, *fields in [*RIGHT, *RIGHT[:20], (None, *RIGHT[-1][1:])]
    ]
    external_df = create_df(spark, FEATURE_SCHEMA, shuffled).withColumn(
        "rank", F.lit("extra")
    )
    external_df.write.saveAsTable(
        "foreign_right", format="json", path=f"{tmp_path}/else where"
    )
    assert_same_rows(
        linkage.match_feature_tables(spark, stored[0], "foreign_right", "found"),
        matches(LEFT, RIGHT),
    )
    create_df(spark, FEATURE_SCHEMA, LEFT).write.saveAsTable("foreign_left")
    links = linkage.link_feature_tables(spark, "foreign_left", "foreign_right", "found")
    assert_same_rows(links, brute_force_links(LEFT, RIGHT, 0.3, verified=True))

    for table in ("foreign_left", "foreign_right"):
        spark.sql(
            f"ALTER TABLE {table} SET TBLPROPERTIES ('{MODEL_PROPERTY}' = 'model of {table}')"
        )
    with pytest.raises(ValueError, match="different term models"):
        linkage.match_feature_tables(spark, "foreign_left", "foreign_right", "found")


@pytest.mark.parametrize(
    "vector",
    [[("a", 0.8), ("b", 0.8)], [("a", -1.0)], [("a", 0.6), ("a", 0.8)], [("a", None)]],
)
def test_rejects_vectors_that_would_cause_missed_pairs(spark, vector):
    create_df(
        spark, FEATURE_SCHEMA, [("odd one", vector, "", "", "", "")]
    ).createOrReplaceTempView("unfit")
    with pytest.raises(Exception, match="length 1: odd one"):
        open_features(spark, "unfit")


def test_matches_blocks_by_stored_weights_regardless_of_block_size(spark):
    def round_to_float32(vector: list[tuple]) -> list[tuple]:
        return [(term, float(np.float32(weight))) for term, weight in vector]

    sides = [
        [(name, round_to_float32(vector), *fields) for name, vector, *fields in side]
        for side in (LEFT, RIGHT)
    ]
    for table, side, block_size in zip(("left_blocks", "right_blocks"), sides, (50, 4)):
        blocks = [
            *map(block, itertools.batched(side, block_size)),
            block([], width=0),
            (None,) * 6,
        ]
        create_df(spark, BLOCK_SCHEMA, blocks).write.saveAsTable(table, format="orc")
    actual = linkage.match_feature_blocks(
        spark, "left_blocks", "right_blocks", "found", 0.4, 3
    )
    assert_same_rows(actual, matches(*sides, 0.4, 3))

    create_df(spark, BLOCK_SCHEMA, [block(LEFT, width=99)]).createOrReplaceTempView(
        "wider_blocks"
    )
    with pytest.raises(ValueError, match="different term models"):
        linkage.match_feature_blocks(spark, "wider_blocks", "right_blocks", "found")
    create_df(spark, BLOCK_SCHEMA, []).createOrReplaceTempView("no_blocks")
    assert linkage.match_feature_blocks(
        spark, "no_blocks", "right_blocks", "found"
    ).isEmpty()


@pytest.mark.parametrize("column", range(6))
def test_rejects_block_with_inconsistent_array_lengths(spark, column):
    malformed = [
        values[:-1] if i == column else values
        for i, values in enumerate(block(LEFT[-3:]))
    ]
    create_df(spark, BLOCK_SCHEMA, [tuple(malformed)]).createOrReplaceTempView(
        "damaged_blocks"
    )
    with pytest.raises(Exception, match="do not fit together"):
        open_feature_blocks(spark, "damaged_blocks")


def test_bucketed_tables_join_on_core_without_shuffle(spark, stored):
    links = linkage.stored_links(spark, *stored)
    plan = links._jdf.queryExecution().executedPlan().toString()
    core_join_plan = re.search(
        r"SortMergeJoin \[core(.*?Bucketed: true){2}", plan, re.S
    )[0]
    assert core_join_plan.count("FileScan") == 2 and "Exchange" not in core_join_plan
    assert_same_rows(links, brute_force_links(LEFT, RIGHT, 0.3, verified=True))


def test_skewed_cores_are_counted_once_and_tiled(spark, stored, monkeypatch):
    monkeypatch.setattr(skew, "TILE_ROWS", 25)
    store_features(
        create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(RIGHT)),
        "crowded_right",
        n_buckets=3,
    )
    assert open_features(spark, "crowded_right").crowded_cores == {
        "a": sum(row[-1] == "a" for row in RIGHT)
    }
    links = linkage.stored_links(spark, stored[0], "crowded_right")
    assert_same_rows(links, brute_force_links(LEFT, RIGHT, 0.3, verified=True))


@pytest.mark.parametrize(("cores", "n_files"), [(["b"], 2), (["b", ""], 4), ([], 0)])
def test_batch_lookup_prunes_buckets(spark, stored, cores, n_files):
    batch_rows = [row for row in LEFT if row[-1] in cores]
    batch = create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(batch_rows))
    candidates = open_features(spark, stored[1]).partners_of(batch)
    assert len(candidates.inputFiles()) == n_files
    assert_same_rows(
        link(batch, candidates).select(*MATCH_COLUMNS),
        brute_force_links(batch_rows, RIGHT, 0.3, verified=True),
    )


def test_term_index_finds_candidates_for_names_with_empty_core(
    spark, stored, either_size
):
    registry = open_features(spark, stored[1])
    index = store_term_index(registry, "own_right_by_term")
    batch_rows = [
        ("no core", unit_vector({"t00": 9, "t08": 5, "t14": 1.5}), "", "", "", "")
    ]
    candidates = index.partners_of(
        create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(batch_rows))
    )
    files = set(index.rows.inputFiles())
    assert (
        0 < len(files.intersection(candidates.inputFiles())) <= 2 < len(files)
        and candidates.count() < len(RIGHT) / 3
    )

    batch_rows += [row for row in LEFT if row[-1] in ("b", "")]
    batch = create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(batch_rows))
    links = link(batch, registry.partners_of(batch, index)).select(*MATCH_COLUMNS)
    assert_same_rows(links, brute_force_links(batch_rows, RIGHT, 0.3, verified=True))


def test_index_is_reused_until_features_or_threshold_change(spark):
    def get_index(threshold: float = 0.3):
        return store_term_index(
            open_features(spark, "changing"), "changing_by_term", threshold
        )

    store_features(
        create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(RIGHT)), "changing"
    )
    original = get_index()
    assert (
        get_index().location == original.location
        and original.rows.count() > get_index(0.8).rows.count()
    )
    store_features(create_df(spark, NUMBERED_FEATURE_SCHEMA, []), "changing")
    assert (
        get_index(0.8)
        .partners_of(create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(LEFT)))
        .isEmpty()
    )


def test_features_without_term_ids_are_stored_and_indexed_without_losing_links(spark):
    reversed_features = [
        (name, vector[::-1], *fields) for name, vector, *fields in RIGHT
    ]
    store_features(
        create_df(spark, FEATURE_SCHEMA, reversed_features), "unnumbered", n_buckets=16
    )
    registry = open_features(spark, "unnumbered")
    batch_rows = [row for row in LEFT if row[-1] in ("b", "")]
    batch = create_df(spark, NUMBERED_FEATURE_SCHEMA, add_term_ids(batch_rows))
    candidates = registry.partners_of(
        batch, store_term_index(registry, "unnumbered_by_term")
    )
    assert_same_rows(
        link(batch, candidates).select(*MATCH_COLUMNS),
        brute_force_links(batch_rows, RIGHT, 0.3, verified=True),
    )
