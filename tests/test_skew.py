"""Test that skew handling distributes hot keys across tasks without changing results."""

import itertools
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from namelink.operators import sizing, skew
from namelink.operators.sequences import with_lag_lead
from tests.support import assert_same_rows, create_df, rows

FACTS = (
    [("hot", i) for i in range(200)]
    + [(None, i) for i in range(9)]
    + [("a", 1), ("b", 2)]
)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, either_size, how):
    facts_df = create_df(spark, "key string, number int", FACTS)
    lookup_df = create_df(
        spark,
        "key string, label string",
        [("hot", "x"), ("hot", "y"), ("a", "z"), ("c", "w"), (None, "v")],
    )
    assert_same_rows(
        skew.lookup_join(facts_df, lookup_df, "key", how),
        rows(facts_df.join(lookup_df, "key", how)),
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bulky_flag_disables_broadcast_regardless_of_size_estimate(spark, how):
    facts_df = create_df(spark, "key string, number int", FACTS)
    lookup_df = create_df(spark, "key string", ["hot"])
    joined_df = skew.lookup_join(facts_df, lookup_df, "key", how, bulky=True)
    assert_same_rows(joined_df, rows(facts_df.join(lookup_df, "key", how)))
    assert "Broadcast" not in joined_df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_distributes_hot_key_across_partitions(spark, as_if_large):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = skew.lookup_join(
            create_df(spark, "key string, number int", FACTS),
            create_df(spark, "key string", ["hot"]),
            "key",
        )
        assert (
            max(
                count
                for _, count in rows(joined_df.groupBy(F.spark_partition_id()).count())
            )
            < 150
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")


def test_block_join_emits_each_pair_once(spark, either_size):
    df = create_df(spark, "block string, number int", FACTS[150:])
    joined_df = skew.block_join(df, df, F.expr("l.number <= r.number")).select(
        "l.block", "l.number", "r.number"
    )
    pairs = itertools.product(FACTS[150:], repeat=2)
    assert_same_rows(
        joined_df, [(a, m, n) for (a, m), (b, n) in pairs if a and a == b and m <= n]
    )


def test_tiles_are_bounded_when_block_sizes_are_sampled(spark):
    df = spark.range(30_000).selectExpr("if(id % 3 = 0, 0, id) AS block", "id")
    for tiled_df in skew.assign_tiles(df, df, skew.find_large_blocks(df, df, 1000)):
        assert (
            tiled_df.groupBy("block", "tile").count().agg(F.max("count")).first()[0]
            < 1300
        )


def test_repeat_rows(spark, either_size):
    counts = {"a": 1, "b": 3, "c": 10, "d": 100}
    repeated_df = skew.repeat_rows(
        create_df(spark, "name string, copies bigint", counts.items()), "copies", 100
    )
    assert dict(rows(repeated_df.groupBy("name").count())) == counts


def test_lag_lead_across_minute_boundaries(spark, either_size):
    times = [
        None,
        *(
            datetime(1969, 12, 31, 23, 58) + timedelta(seconds=25 * step)
            for step in range(12)
        ),
    ]
    values = [None if step % 4 == 3 else str(step) for step in range(len(times))]
    events_df = create_df(
        spark,
        "key int, time timestamp_ntz, value string",
        [(k, *e) for k in (1, 2) for e in zip(times, values)],
    )
    expected = list(
        zip(times, values, itertools.count(1), [None, *values], [*times[1:], None])
    )
    assert_same_rows(
        with_lag_lead(events_df, "key", "time", "value"),
        [(k, *row) for k in (1, 2) for row in expected],
    )


def test_collect_bounded_rejects_oversized_dictionary(spark):
    with pytest.raises(ValueError, match="lexicon has more than 5"):
        sizing.collect_bounded(spark.range(6), 5, "lexicon")


def test_fits_broadcast_accepts_only_tables_known_to_be_small(spark):
    assert sizing.fits_broadcast(spark.range(1000))
    assert not sizing.fits_broadcast(spark.range(10**9).filter("id < 5"))
