"""Helpers for building small tables and comparing results."""

import functools
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namelink.operators import graph, posting_search, similarity, sizing, skew, tfidf
from namelink.operators.segmentation import Segmenter
from namelink.queries import sql
from namelink.sources.tables import SCHEMAS, table_path


def create_df(spark: SparkSession, schema: str, data: Iterable) -> DataFrame:
    """Create a DataFrame from tuples, or from bare values for a single-column schema."""
    struct = StructType.fromDDL(schema)
    records = [
        dict(zip(struct.names, row if isinstance(row, tuple) else (row,), strict=True))
        for row in data
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_segmenter(
    spark: SparkSession, tags: dict[str, str | None], **options
) -> Segmenter:
    """Build a segmenter from a word-to-tag mapping."""
    return Segmenter(
        create_df(spark, "word string, tag string", tags.items()), **options
    )


def rows(result: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples."""
    return [tuple(row) for row in result.collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that two multisets of rows are equal, within a floating-point tolerance."""

    def sort_key(row: tuple) -> tuple:
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return non_floats, [value for value in row if isinstance(value, float)]

    def values_match(left, right) -> bool:
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    actual_rows = sorted(
        rows(actual) if isinstance(actual, DataFrame) else actual, key=sort_key
    )
    expected_rows = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"found {row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"unpaired rows: {(actual_rows[len(expected_rows) :] or expected_rows[len(actual_rows) :])[:3]}"


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[Counter]:
    """Count the `rows` and `bytes` shuffled or written by jobs in this context. The counter is populated on exit."""
    sc = spark.sparkContext
    metrics = Counter()
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo, sc.statusTracker().getJobIdsForGroup(job_group)
    )
    for stage in map(
        sc._jsc.sc().statusStore().lastStageAttempt,
        {n for job in jobs for n in job.stageIds},
    ):
        metrics["rows"] += stage.shuffleWriteRecords() + stage.outputRecords()
        metrics["bytes"] += stage.shuffleWriteBytes() + stage.outputBytes()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)


class PlainSql:
    """Evaluate the reference SQL definitions in DuckDB against one data directory."""

    def __init__(self, data_dir: str):
        self._database = duckdb.connect()
        for table in SCHEMAS:
            self._database.read_parquet(table_path(data_dir, table)).create_view(table)

    @staticmethod
    @functools.cache
    def of(data_dir: str) -> "PlainSql":
        return PlainSql(data_dir)

    def relation(self, name: str) -> duckdb.DuckDBPyRelation:
        for dependency in sql.resolve_dependencies(name):
            self._database.execute(
                f"CREATE TABLE IF NOT EXISTS {dependency} AS {sql.definitions()[dependency]}"
            )
        return self._database.table(name)

    def rows(self, name: str, columns: str = "*") -> list[tuple]:
        return self.relation(name).select(columns).fetchall()


@contextmanager
def large_input_paths(spark: SparkSession) -> Iterator[None]:
    """Lower every size threshold so that small test data exercises the code paths for large, skewed inputs."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sizing, "SMALL_INPUT_BYTES", -1)
        patch.setattr(sizing, "MAX_LOCAL_ROWS", 5)
        patch.setattr(skew, "ROWS_PER_SALT", 3)
        patch.setattr(skew, "TILE_ROWS", 4)
        patch.setattr(posting_search, "TILE_ROWS", 4)
        patch.setattr(skew, "MAX_COPIES", 3)
        patch.setattr(similarity, "CROWDED_POSTINGS", 3)
        patch.setattr(tfidf, "COMMON_TERMS", 3)
        patch.setattr(graph, "SLICE_EDGES", 60)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        try:
            yield
        finally:
            spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
