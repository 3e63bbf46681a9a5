"""Persistent job state, updated incrementally and committed atomically so a crash never exposes a partial write.

Each state folder supports one writer at a time. This module never deletes data: directories not referenced by the
latest manifest can be cleaned up by standard retention policies.
"""

import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namelink.sources import storage


class StateFolder:
    """A directory of Parquet tables with a small JSON manifest. A table is committed once a manifest references it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def manifest(self) -> dict | None:
        """Return the latest committed manifest, or None if there is none."""
        files = self._manifests()
        return (
            json.loads(
                storage.read_text_file(self.spark, f"{self.path}/manifests/{files[-1]}")
            )
            if files
            else None
        )

    def require_manifest(self, description: str) -> dict:
        """Return the latest committed manifest, or raise `FileNotFoundError` if there is none."""
        manifest = self.manifest()
        if manifest is None:
            raise FileNotFoundError(f"No {description} is saved in {self.path}")
        return manifest

    def commit(self, manifest: dict) -> None:
        """Atomically commit a new manifest."""
        staging_path = f"{self.path}/manifests/{self.new_part()}.draft"
        storage.write_text_file(
            self.spark, staging_path, json.dumps(manifest, ensure_ascii=False, indent=1)
        )
        files = self._manifests()
        sequence_number = int(files[-1].removesuffix(".json")) + 1 if files else 1
        storage.publish(
            self.spark,
            staging_path,
            f"{self.path}/manifests/{sequence_number:012d}.json",
        )

    @staticmethod
    def new_part() -> str:
        """Generate a unique part name for a table or model in this directory."""
        return f"part-{uuid.uuid4().hex[:12]}"

    def write(self, df: DataFrame) -> str:
        """Write a new table and return its part name for use in a manifest."""
        part = self.new_part()
        df.write.parquet(f"{self.path}/{part}")
        return part

    def read(self, schema: StructType | str, *parts: str) -> DataFrame:
        """Read tables that were written with `write`."""
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{part}" for part in parts)
        )

    def _manifests(self) -> list[str]:
        return [
            name
            for name in storage.list_folder(self.spark, f"{self.path}/manifests")
            if name.endswith(".json")
        ]


class BatchId(NamedTuple):
    """A micro-batch identifier. Includes the stream id because batch numbers restart at 0 with each new checkpoint."""

    stream: str
    number: int


class UpsertTable:
    """A merge-on-read table with one row per key, where the cost of a change scales with the affected buckets.

    Rows are hash-bucketed by key. An upsert appends a part to each affected bucket, and reads return the latest row
    per key. When a bucket has too many parts, its newer parts are compacted. Older parts are included only once the
    newer ones reach a comparable size.
    """

    MAX_PARTS = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str,
        n_buckets: int | None = None,
        one_stream: bool = False,
    ):
        """`n_buckets` defaults to the session's shuffle partition count and is fixed on the first write.

        Set `one_stream` if the rows are aggregates that depend on one stream's state, to reject other streams' upserts.
        """
        self.spark = spark
        self.folder = StateFolder(spark, path)
        self.keys = list(keys)
        self._stored_schema = StructType.fromDDL(
            f"{schema}, deleted boolean, version bigint"
        )
        self.columns = self._stored_schema.names[:-2]
        self.n_buckets = n_buckets or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        self._one_stream = one_stream

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._current(self._manifest()["buckets"])

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in `lookup_df`, reading only their buckets."""
        manifest = self._manifest()
        keys = lookup_df.select(*self.keys).distinct()
        bucket_dirs = {
            f"bucket={number}"
            for (number,) in lookup_df.select(self._bucket(manifest))
            .distinct()
            .collect()
        }
        buckets = {
            bucket: parts
            for bucket, parts in manifest["buckets"].items()
            if bucket in bucket_dirs
        }
        return self._current(buckets, keys)

    def overwrite(self, df: DataFrame, model_version: str | None = None) -> None:
        """Replace all rows and record the term model version that produced them, if any."""
        self.folder.commit(
            self._with_part(
                self._blank() | {"model": model_version},
                self._stored(df, deleted=False),
            )
        )

    def upsert(
        self,
        df: DataFrame,
        deletes: DataFrame | None = None,
        batch_id: BatchId | None = None,
    ) -> None:
        """Atomically upsert the rows in `df` and delete those in `deletes`. Keys must be unique across both.

        Streams pass `batch_id` for idempotency, so a batch replayed after a restart is skipped.
        """
        manifest = self._manifest()
        if batch_id is not None:
            committed_batches = manifest["batches"]
            if batch_id.number <= committed_batches.get(batch_id.stream, -1):
                return
            if (
                self._one_stream
                and committed_batches
                and batch_id.stream not in committed_batches
            ):
                raise ValueError(
                    f"The totals in {self.folder.path} were counted by a stream with another checkpoint. Restart that "
                    "stream, or let this one count all input into a new table"
                )
            committed_batches[batch_id.stream] = batch_id.number
        changes_df = self._stored(df, deleted=False)
        if deletes is not None:
            changes_df = changes_df.unionByName(self._stored(deletes, deleted=True))
        self.folder.commit(self._compacted(self._with_part(manifest, changes_df)))

    def require_model(self, version: str | None) -> None:
        """Pin the table to a term model version. Raise `ValueError` if it was built with a different version."""
        manifest = self._manifest()
        if version is None or manifest["model"] == version:
            return
        if manifest["model"] is not None:
            raise ValueError(
                f"{self.folder.path} was made with the term model {manifest['model']}, not with {version}"
            )
        self.folder.commit(manifest | {"model": version})

    def _blank(self) -> dict:
        return {
            "n_buckets": self.n_buckets,
            "version": 0,
            "buckets": {},
            "batches": {},
            "model": None,
        }

    def _manifest(self) -> dict:
        return self.folder.manifest() or self._blank()

    def _bucket(self, manifest: dict) -> Column:
        key_columns = (
            F.col(key).cast(self._stored_schema[key].dataType) for key in self.keys
        )
        return F.pmod(F.xxhash64(*key_columns), manifest["n_buckets"]).alias("bucket")

    def _stored(self, df: DataFrame, deleted: bool) -> DataFrame:
        return df.select(*self.columns, F.lit(deleted).alias("deleted"))

    def _with_part(self, manifest: dict, changes_df: DataFrame) -> dict:
        """Write the changes as a new part with the next version number, and return the updated manifest."""
        part = self.folder.new_part()
        version = manifest["version"] + 1
        buckets = dict(manifest["buckets"])
        bucketed_df = changes_df.select(
            "*", F.lit(version).cast("bigint").alias("version"), self._bucket(manifest)
        )
        bucketed_df.hint("rebalance", "bucket").write.parquet(
            f"{self.folder.path}/{part}", partitionBy="bucket"
        )
        for name in storage.list_folder(self.spark, f"{self.folder.path}/{part}"):
            if name.startswith("bucket="):
                buckets[name] = [*buckets.get(name, []), part]
        return manifest | {"version": version, "buckets": buckets}

    def _compacted(self, manifest: dict) -> dict:
        retained_parts, parts_to_merge = {}, {}
        for bucket, parts in manifest["buckets"].items():
            if len(parts) > self.MAX_PARTS:
                sizes = [
                    storage.get_size_and_mtime(
                        self.spark, f"{self.folder.path}/{part}/{bucket}"
                    )[0]
                    for part in parts
                ]
                merge_start = len(parts) - 2
                while merge_start and sizes[merge_start - 1] <= 2 * sum(
                    sizes[merge_start:]
                ):
                    merge_start -= 1
                retained_parts[bucket], parts_to_merge[bucket] = (
                    parts[:merge_start],
                    parts[merge_start:],
                )
        if not parts_to_merge:
            return manifest
        # A tombstone is only needed while an older part may still contain the deleted row.
        fully_compacted = [
            int(bucket.removeprefix("bucket="))
            for bucket, parts in retained_parts.items()
            if not parts
        ]
        merged_df = self._newest(parts_to_merge).filter(
            ~(F.col("deleted") & self._bucket(manifest).isin(fully_compacted))
        )
        return self._with_part(
            manifest | {"buckets": manifest["buckets"] | retained_parts}, merged_df
        )

    def _current(
        self, buckets: dict[str, list[str]], keys: DataFrame | None = None
    ) -> DataFrame:
        return self._newest(buckets, keys).filter("NOT deleted").drop("deleted")

    def _newest(
        self, buckets: dict[str, list[str]], keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row or tombstone per key in the given bucket parts, optionally filtered to `keys`."""
        paths = (
            f"{part}/{bucket}" for bucket, parts in buckets.items() for part in parts
        )
        df = self.folder.read(self._stored_schema, *paths)
        if keys is not None:
            df = df.join(keys, self.keys, "left_semi")
        if any(len(parts) > 1 for parts in buckets.values()):
            version_rank = F.row_number().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("version"))
            )
            df = df.withColumn("_age", version_rank).filter("_age = 1")
        return df.select(*self.columns, "deleted")
