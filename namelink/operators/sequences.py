"""Skew-aware window functions over each key's rows in time order, spreading hot keys across tasks."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.operators import skew
from namelink.operators.sizing import materialize_unless_scan, is_small

Step = Callable[[DataFrame], DataFrame]


def with_lag_lead(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Add each row's 1-based `position`, the `previous` row's value and the next row's time as `next_time`.

    Times must be timestamps without a time zone and unique within a key. A null time sorts first.
    """
    return apply_per_key(
        rows, key, time, value, lambda df, add_lag_lead: add_lag_lead(df)
    )


def apply_per_key(
    rows: DataFrame,
    key: str,
    time: str,
    value: str,
    transform: Callable[[DataFrame, Step], DataFrame],
) -> DataFrame:
    """Apply `transform` to all rows of each key, passing it a `with_lag_lead` step that it can call repeatedly.

    Non-skewed keys are shuffled once for all those calls. Only keys too large for one task are partitioned further.
    """
    window_step = partial(_with_window_columns, keys=[key], time=time, value=value)
    if is_small(rows):
        return transform(rows, window_step)
    rows = materialize_unless_scan(rows)
    hot_keys = skew.find_frequent_values(rows, key, skew.ROWS_PER_SALT)
    if hot_keys is None:
        return transform(rows, window_step)
    regular, skewed = (
        skew.lookup_join(rows, hot_keys, key, how).select(*rows.columns)
        for how in ("left_anti", "left_semi")
    )
    return transform(regular, window_step).union(
        transform(
            skewed, partial(_with_lag_lead_by_minute, key=key, time=time, value=value)
        )
    )


def _with_lag_lead_by_minute(
    rows: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Compute the window columns per key and minute, using per-minute summaries to carry values across boundaries."""
    minute_sql = f"nvl(unix_date(date({time})) * 1440L + hour({time}) * 60 + minute({time}), {-(2**62)}L)"
    rows = materialize_unless_scan(rows).withColumn("_minute", F.expr(minute_sql))
    minute_window = Window.partitionBy(key).orderBy("_minute")
    boundaries = (
        rows.groupBy(key, "_minute")
        .agg(
            F.count("*").alias("n"),
            F.min(time).alias("opening"),
            F.max(F.struct(time, value))[value].alias("closing"),
        )
        .select(
            key,
            "_minute",
            (F.sum("n").over(minute_window) - F.col("n")).alias("_rows_before"),
            F.lag("closing").over(minute_window).alias("_value_before"),
            F.lead("opening").over(minute_window).alias("_time_after"),
        )
    )
    return (
        _with_window_columns(rows, [key, "_minute"], time, value)
        .join(boundaries.hint("merge"), [key, "_minute"])
        .selectExpr(
            *rows.columns[:-1],
            "int(position + _rows_before) AS position",
            "if(position = 1, _value_before, previous) AS previous",
            "nvl(next_time, _time_after) AS next_time",
        )
    )


def _with_window_columns(
    rows: DataFrame, keys: list[str], time: str, value: str
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(time)
    return rows.select(
        "*",
        F.row_number().over(window).alias("position"),
        F.lag(value).over(window).alias("previous"),
        F.lead(time).over(window).alias("next_time"),
    )
