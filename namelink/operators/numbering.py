"""Assign row keys and indices in ways that are safe under task retries."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from namelink.operators.sizing import estimate_partitions_by_size, estimate_task_count
from namelink.sources.storage import materialize

# The row key is an increasing ID plus the hash bucket used for partitioning. In this order, rows are already sorted by key.
BUCKET_COLUMN = "_lot"
ROW_KEY = ("_row", BUCKET_COLUMN)

# The bucket is copied to every derived row and does not compress, so it uses only as many bits as partitioning needs.
_BUCKET_BITS = 24

_HASHED_TYPES = StringType, NumericType
_ROW_COST = 3

# Input bytes that one task can sort without spilling, given that exploded rows grow to about 100x their file size.
TASK_BYTES = 2 << 20

# Bit offset of the partition ID within a `monotonically_increasing_id` value.
PARTITION_SHIFT = 33


def apply_with_row_key(
    df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with a temporary `ROW_KEY` that it can use to explode and re-aggregate each row.

    Rows are shuffled once, before they are exploded. Grouping by the key then needs no further shuffle, even in nested
    calls. Duplicate rows from different partitions go to different tasks, which prevents skew. A retried task may
    assign different row IDs, so `transform` must materialize the rows before shuffling by ID.
    """
    if ROW_KEY[0] in df.columns:
        return transform(df)
    hash_columns = [
        df[index]
        for index, field in enumerate(df.schema)
        if isinstance(field.dataType, _HASHED_TYPES)
    ]
    bucket = F.shiftrightunsigned(
        F.xxhash64(F.spark_partition_id(), *hash_columns), 64 - _BUCKET_BITS
    ).cast("int")
    repartitioned = repartition_by_bucket(df.withColumn(BUCKET_COLUMN, bucket), df)
    return transform(
        repartitioned.withColumn("_row", F.monotonically_increasing_id())
    ).drop(*ROW_KEY)


def repartition_by_bucket(df: DataFrame, source: DataFrame) -> DataFrame:
    """Repartition original or exploded rows so that grouping by `ROW_KEY` needs no further shuffle.

    `source` holds the unexploded rows. The partition count scales with its size to keep the size of each task bounded.
    """
    min_partitions = (
        estimate_task_count(source, _ROW_COST)
        or source.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartition(
        max(min_partitions, estimate_partitions_by_size(TASK_BYTES, source)),
        BUCKET_COLUMN,
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[str], index_column: str
) -> DataFrame:
    """Add a consecutive zero-based index, ordered by the `order_by` columns, which must form a unique key.

    Each range partition of a distributed sort is numbered independently, then offset by the preceding row count.
    """
    ranked = materialize(
        df.orderBy(*order_by).withColumn(index_column, F.monotonically_increasing_id()),
        "ranked",
    )
    partition_id_sql = f"int(shiftright({index_column}, {PARTITION_SHIFT}))"
    row_counts = dict(ranked.groupBy(F.expr(partition_id_sql)).count().collect())
    start_indices = itertools.accumulate(
        (
            row_counts.get(partition_id, 0)
            for partition_id in range(max(row_counts, default=0))
        ),
        initial=0,
    )
    offsets_sql = ", ".join(
        f"{start - (partition_id << PARTITION_SHIFT)}L"
        for partition_id, start in enumerate(start_indices)
    )
    return ranked.withColumn(
        index_column,
        F.expr(f"{index_column} + array({offsets_sql})[{partition_id_sql}]"),
    )
