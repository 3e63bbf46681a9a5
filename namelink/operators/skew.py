"""Skew-aware joins, rankings and row replication that keep tasks balanced in the presence of hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.compare import compatible
from namelink.operators.sizing import (
    materialize_unless_scan,
    fits_broadcast,
    is_small,
    materialize_summary,
    repartition_fully,
)

# Target number of rows per salt value for a hot key in a lookup join.
ROWS_PER_SALT = 200_000

# Only the most frequent keys are salted; any other key holds less than 1 / MAX_SALTED_KEYS of the rows.
MAX_SALTED_KEYS = 10_000

# In a many-to-many join, each task processes about TILE_ROWS x TILE_ROWS pairs per key.
TILE_ROWS = 2048

# Maximum fan-out per row before its copies are repartitioned.
MAX_COPIES = 4096

_SAMPLED_ROWS = 100


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    bulky: bool = False,
    stored: bool = False,
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a lookup `table` with one or a few rows per key.

    A table within the broadcast threshold is broadcast. Otherwise hot keys are salted and their lookup rows are
    replicated for each salt. `how` is "inner", "left", "left_semi" or "left_anti". A `bulky` table, such as one of
    long texts, may be far larger in memory than on disk and is never broadcast. `rows` is materialized before hot key
    detection, unless it is a simple scan or `stored` marks it as a cheap selection from materialized data.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table) and not bulky:
        return rows.join(F.broadcast(table), keys, how)
    if is_small(rows):
        # An inner join could broadcast `rows`, whose size Spark underestimates after an explode.
        return rows.join(
            table.hint("merge") if bulky or how == "inner" else table, keys, how
        )
    rows = rows if stored else materialize_unless_scan(rows)
    sample, rate = _sample_for_group_size(rows.select(*keys), ROWS_PER_SALT)
    salt_counts = materialize_summary(
        sample.groupBy(*keys)
        .agg(F.ceil(F.count("*") / (rate * ROWS_PER_SALT)).alias("_salts"))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )
    if salt_counts is None:
        return rows.join(table.hint("merge") if bulky else table, keys, how)
    salt_counts = F.broadcast(
        salt_counts.select(F.struct(*keys).alias("_key"), "_salts")
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(salt_counts, F.struct(*keys) == F.col("_key"), "left").select(
            *df.columns, salt.alias("_salt")
        )

    salted = add_salt(rows, _hash_salt("_salts", rows.columns))
    replicated = add_salt(table, _explode_salts("_salts"))
    return salted.join(
        replicated.hint("merge") if bulky else replicated, [*keys, "_salt"], how
    ).drop("_salt")


def find_large_blocks(
    left: DataFrame, right: DataFrame, tile_rows: int, exact: bool = False
) -> DataFrame | None:
    """Return the `block` keys with more than `tile_rows` rows on either side, or None. Uses a sample unless `exact`.

    Each result has the row counts `n_left` and `n_right`, and the `_height` and `_width` of the block's tile grid.
    """
    blocks = left.selectExpr("block", "true AS is_left").union(
        right.selectExpr("block", "false")
    )
    sample, rate = (blocks, 1.0) if exact else _sample_for_group_size(blocks, tile_rows)
    return materialize_summary(
        sample.groupBy("block")
        .agg(
            F.expr(f"count_if(is_left) / {rate}D AS n_left"),
            F.expr(f"count_if(NOT is_left) / {rate}D AS n_right"),
        )
        .filter(f"greatest(n_left, n_right) > {tile_rows}")
        .selectExpr(
            "*",
            f"greatest(ceil(n_left / {tile_rows}), 1) AS _height",
            f"greatest(ceil(n_right / {tile_rows}), 1) AS _width",
        )
    )


def find_frequent_values(
    rows: DataFrame, column: str, min_rows: int
) -> DataFrame | None:
    """Return the column values estimated by sampling to occur in more than `min_rows` rows, or None if none do."""
    sample, rate = _sample_for_group_size(rows.select(column), min_rows)
    return materialize_summary(
        sample.groupBy(column)
        .agg(F.count("*").alias("_n"))
        .filter(F.col("_n") > rate * min_rows)
        .drop("_n")
    )


def filter_skewed_blocks(
    block_sizes: DataFrame | None, min_rows: int
) -> DataFrame | None:
    """Return the blocks from `find_large_blocks` that have more than `min_rows` rows on both sides, or None."""
    if block_sizes is None:
        return None
    skewed_blocks = block_sizes.filter(f"least(n_left, n_right) > {min_rows}").select(
        "block"
    )
    return None if skewed_blocks.isEmpty() else skewed_blocks


def assign_tiles(
    left: DataFrame, right: DataFrame, block_sizes: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Add a `tile` to both sides so that each left-right pair in a `block` shares exactly one tile of bounded size.

    Each block from `find_large_blocks` is split into a grid. A left record is hashed to one grid row and replicated
    across all columns; a right record is hashed to one grid column and replicated across all rows.
    """
    if block_sizes is None:
        return left.withColumn("tile", F.lit(0)), right.withColumn("tile", F.lit(0))
    grids = block_sizes.select("block", "_height", "_width")

    def add_tile(df: DataFrame, row: Column, column: Column) -> DataFrame:
        tiled = lookup_join(df, grids, "block", "left").select(
            "*", row.alias("_row"), column.alias("_column")
        )
        return tiled.select(
            *df.columns, F.expr("_row * nvl(_width, 1) + _column AS tile")
        )

    return (
        add_tile(left, _hash_salt("_height", left.columns), _explode_salts("_width")),
        add_tile(right, _explode_salts("_height"), _hash_salt("_width", right.columns)),
    )


def block_join(
    left: DataFrame,
    right: DataFrame,
    condition: Column | None = None,
    wildcards: Sequence[str] = (),
) -> DataFrame:
    """Run a many-to-many join on the `block` column and an optional `condition`, splitting large blocks into tiles.

    Each string column in `wildcards` must be equal on both sides or empty on either. The sides are aliased as `l`
    and `r` in the condition and the result.
    """
    block_sizes = find_large_blocks(left, right, TILE_ROWS)
    if (
        wildcards
        and (skewed_blocks := filter_skewed_blocks(block_sizes, TILE_ROWS // 4))
        is not None
    ):
        left = _refine_block_keys(
            left, skewed_blocks, wildcards, if_filled="empty", if_empty=["any"]
        )
        right = _refine_block_keys(
            right, skewed_blocks, wildcards, if_filled="any", if_empty=["any", "empty"]
        )
        block_sizes = find_large_blocks(left, right, TILE_ROWS)
    left, right = assign_tiles(left, right, block_sizes)
    if block_sizes is not None:
        left, right = (repartition_fully(df, "block", "tile") for df in (left, right))
    same_tile = F.expr("l.block = r.block AND l.tile = r.tile")
    wildcard_conditions = [compatible("l", "r", [name]) for name in wildcards]
    # Spark underestimates the size of exploded rows, so hint a sort-merge join to prevent a broadcast.
    joined = left.alias("l").join(
        right.hint("merge").alias("r"), [same_tile, *wildcard_conditions]
    )
    return joined if condition is None else joined.filter(condition)


def _refine_block_keys(
    df: DataFrame,
    skewed_blocks: DataFrame,
    wildcards: Sequence[str],
    if_filled: str,
    if_empty: list[str],
) -> DataFrame:
    """Extend the keys of skewed blocks so that only rows with compatible wildcard columns join, exactly once per pair.

    For each column, a non-empty left value joins on its own value and on 'empty'; an empty left value joins on 'any'.
    """
    refined = lookup_join(
        df, skewed_blocks.withColumn("_crowded", F.lit(True)), "block", "left"
    )
    for name in wildcards:
        keys = F.when(F.col(name) == "", F.lit(if_empty)).otherwise(
            F.expr(f"array('=' || {name}, '{if_filled}')")
        )
        refined = refined.withColumn(
            f"_{name}", F.explode_outer(F.when(F.col("_crowded"), keys))
        )
    composite_key = F.struct("block", *(f"_{name}" for name in wildcards))
    return refined.withColumn("block", composite_key).select(*df.columns)


def top_n_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows per key with their `rank`. Each task applies the limit locally before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(f"rank <= {n}")


def repeat_rows(rows: DataFrame, count_col: str, max_count: int) -> DataFrame:
    """Replicate each row by the positive count in `count_col`. `max_count` is that column's maximum."""
    chunk_size = 1
    while chunk_size * MAX_COPIES < max_count:
        chunk_size *= MAX_COPIES
    while chunk_size > 1:
        chunks = rows.withColumn(
            "_done", F.expr(f"explode(sequence(0L, {count_col} - 1, {chunk_size}L))")
        )
        chunks = chunks.withColumn(
            count_col, F.expr(f"least({count_col} - _done, {chunk_size}L)")
        )
        rows = repartition_fully(chunks, *chunks.columns).drop("_done")
        chunk_size //= MAX_COPIES
    return rows.withColumn(
        count_col, F.expr(f"explode(sequence(1L, {count_col}))")
    ).drop(count_col)


def _sample_for_group_size(rows: DataFrame, group_size: int) -> tuple[DataFrame, float]:
    """Return a sample large enough to detect groups of about `group_size` rows or more, and its sampling rate."""
    rate = min(1.0, _SAMPLED_ROWS / group_size)
    return rows.sample(rate, seed=0), rate


def _hash_salt(count_col: str, columns: Sequence[str]) -> Column:
    """Return a salt in [0, `count_col`), hashed from the row's content so it is deterministic across task retries."""
    return F.when(
        F.col(count_col) > 1, F.pmod(F.xxhash64(*columns), F.col(count_col))
    ).otherwise(0)


def _explode_salts(count_col: str) -> Column:
    return F.expr(f"explode(sequence(0L, nvl({count_col}, 1) - 1))")
