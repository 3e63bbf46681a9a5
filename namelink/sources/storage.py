"""Utilities for Hadoop-compatible file systems and the shared scratch directory for intermediate tables."""

import atexit
import functools
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from namelink.session import run_concurrently

_SCRATCH_FOLDER = ContextVar("scratch_folder", default=f"namelink-{uuid.uuid4().hex}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_and_mtime(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the size in bytes and the modification time of a file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(f"No such file or folder: {path}")
    return (
        fs.getContentSummary(hadoop_path).getLength(),
        fs.getFileStatus(hadoop_path).getModificationTime(),
    )


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return qualify_path(spark, path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or directory to its final path, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise OSError(f"Could not publish {draft} as {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def scratch_root(spark: SparkSession) -> str:
    """This run's own folder under `spark.checkpoint.dir`. Only a local session may leave that setting unset."""
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        base_dir = _local_scratch_root()
    return f"{base_dir.rstrip('/')}/{_SCRATCH_FOLDER.get()}"


@functools.cache
def _local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="namelink-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the context, and delete it on exit."""
    token = _SCRATCH_FOLDER.set(f"namelink-{uuid.uuid4().hex}")
    try:
        fs, scratch_dir = _get_fs_and_path(
            spark, make_folder(spark, scratch_root(spark))
        )
        try:
            yield
        finally:
            fs.delete(scratch_dir, True)
    finally:
        _SCRATCH_FOLDER.reset(token)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Generate a unique path in the scratch directory."""
    return f"{scratch_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(
    rows: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Write a DataFrame to the scratch directory and read it back, using its own session unless `spark` is given.

    This truncates the lineage in a way that survives executor loss, and gives downstream steps size statistics and
    column pruning.
    """
    spark = spark or rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_all(dfs: Sequence[DataFrame], label: str) -> list[DataFrame]:
    """Materialize multiple DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(functools.partial(materialize, df, label) for df in dfs)
    )
