"""Helpers for reading input tables and adding result columns to documents with arbitrary schemas."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators.skew import top_n_per_key
from namelink.sources.storage import materialize
from namelink.sources.tables import table_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table such as `documents`, `labels` or `pages` from a data directory."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key(*columns: str) -> Column:
    """Build a non-null composite key from the document id and a hash of the text and any additional `columns`."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text", *columns).alias("content"),
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column in `df`."""
    existing = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing:
        name += "_"
    return name


def with_struct_fields(
    docs: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the named fields of `struct_col` as columns, evaluating the struct once regardless of downstream use.

    Spark inlines projections into downstream filters, but does not inline generators.
    """
    temp_col = unused_column_name(docs)
    with_struct = docs.withColumn(temp_col, F.explode(F.array(struct_col)))
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def attach(docs: DataFrame, results: DataFrame, key: Column | None = None) -> DataFrame:
    """Left join `docs` with `results`, which must have one row per `key`. The join key defaults to `document_key`."""
    temp_col = unused_column_name(docs)
    key = document_key() if key is None else key
    # Results grow with the corpus but compress well in Parquet, so hint a sort-merge join to prevent a broadcast.
    packed = results.select(F.struct("*").alias(temp_col)).hint("merge")
    joined = docs.join(packed, key == F.col(temp_col)["key"], "left")
    return joined.withColumns(
        {name: F.col(temp_col)[name] for name in results.columns if name != "key"}
    ).drop(temp_col)


def deduplicate_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Return (key, row) with one deterministically chosen full row per `document_key(*columns)`.

    Each task deduplicates locally before the shuffle, and a later join on `key` does not reshuffle the texts.
    """
    # Materialized keys have nullable fields. Any other type would be cast in the join, losing the partitioning.
    key = document_key(*columns).cast("struct<doc_id: long, content: long>")
    keyed = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return top_n_per_key(
        keyed, ["key"], [F.to_json(F.col("row").dropFields("text"))], 1
    ).drop("rank")


def store(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to the shared scratch directory and read it back, cleaning up its upstream shuffle files."""
    conf = df.sparkSession.conf
    original_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
