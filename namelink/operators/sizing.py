"""Size estimates and checks that guard collects, broadcasts and partition counts."""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.sources.storage import materialize

# Inputs below this size cannot overload a task, regardless of key skew.
SMALL_INPUT_BYTES = 128 << 20

# Summaries with more rows than this are written to the scratch folder instead of being held in memory.
MAX_LOCAL_ROWS = 20_000

_SCAN_NODES = {
    "Project",
    "Filter",
    "SubqueryAlias",
    "LogicalRelation",
    "HiveTableRelation",
    "LocalRelation",
}
_MIN_TASK_BYTES = 768 << 10
_MAX_TASK_BYTES = 32 << 20
_MIN_PARTITION_BYTES = 2 << 20


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a DataFrame's source tables. A source of unknown size is treated as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is too small for skew handling to be worth its overhead."""
    return input_bytes(rows) <= SMALL_INPUT_BYTES


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether a DataFrame is within the broadcast threshold. It must be no larger than its source tables."""
    return input_bytes(rows) <= _get_sql_conf(rows).autoBroadcastJoinThreshold()


def materialize_unless_scan(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame unless it is a simple scan, so that it is cheap to reread and has a known size."""
    node = rows._jdf.queryExecution().analyzed()
    while node.nodeName() in _SCAN_NODES:
        if node.children().isEmpty():
            return rows
        node = node.children().head()
    return materialize(rows, "rows")


def estimate_task_count(rows: DataFrame, effort: float = 1) -> int | None:
    """Estimate the task count for expensive per-row work, or return None for a large, already well-partitioned input.

    `effort` is the per-row cost, relative to matching a few patterns against one name.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size = input_bytes(rows)
    return (
        None
        if size > parallelism * _MAX_TASK_BYTES
        else max(1, min(parallelism, math.ceil(size * effort / _MIN_TASK_BYTES)))
    )


def repartition_if_small(rows: DataFrame, *keys: str, effort: float = 1) -> DataFrame:
    """Repartition a small input before expensive per-row work. Large inputs already have enough partitions."""
    n_tasks = estimate_task_count(rows, effort)
    # Pass the keys twice, or Spark would eliminate this shuffle after an aggregation on them and coalesce partitions.
    return rows.repartition(n_tasks, *keys, *keys) if n_tasks else rows


def repartition_fully(rows: DataFrame, *keys: str, min_tasks: int = 1) -> DataFrame:
    """Repartition to the session's full parallelism, for rows that are far more expensive than their size suggests."""
    spark = rows.sparkSession
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        _get_sql_conf(rows).numShufflePartitions(),
        min_tasks,
    )
    return rows.repartition(n_tasks, *keys)


def estimate_shuffle_partitions(*tables: DataFrame) -> int:
    """Return the session's number of shuffle partitions, or fewer if the tables are too small to fill them."""
    n_partitions = math.ceil(sum(map(input_bytes, tables)) / _MIN_PARTITION_BYTES)
    return max(1, min(n_partitions, _get_sql_conf(tables[0]).numShufflePartitions()))


def estimate_partitions_by_size(target_bytes: int, *tables: DataFrame) -> int:
    """Estimate one partition per `target_bytes` of input files; use the shuffle partition count for unknown sizes."""
    size = sum(map(input_bytes, tables))
    sql_conf = _get_sql_conf(tables[0])
    return (
        sql_conf.numShufflePartitions()
        if size >= sql_conf.defaultSizeInBytes()
        else size // target_bytes + 1
    )


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect a small table, such as a dictionary, to the driver. Raise ValueError if it exceeds `max_rows`."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"The {description} has more than {max_rows} entries")
    return table


def materialize_summary(summary: DataFrame) -> DataFrame | None:
    """Materialize a summary for reuse: in memory if small, otherwise as a scratch table. Return None if it is empty."""
    head = summary.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if head.num_rows > MAX_LOCAL_ROWS:
        return materialize(summary, "summary")
    return summary.sparkSession.createDataFrame(head) if head.num_rows else None


def select_with_pushdown_barrier(
    rows: DataFrame, passthrough: list[Column | str], **columns: Column
) -> DataFrame:
    """Select `passthrough` and the expensive `columns`, preventing downstream filters and joins from recomputing them.

    Spark pushes a filter below a projection by inlining the projection's expressions, but leaves it above a
    generator.
    """
    computed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select(*passthrough, F.inline(F.array(computed)))


def _get_sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()
