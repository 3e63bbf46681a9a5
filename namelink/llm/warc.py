"""Write web pages to a sharded WARC archive and read them back.

Output is deterministic. It depends only on the rows and arguments, not on row order, partitioning, the cluster or the
current time, so task retries are idempotent. Revisit records and shard boundaries are determined from a narrow index.
Payloads are shuffled once, after compression.

Each file is written under a hidden temporary name and renamed when complete. The archive is committed by renaming its
manifest, which lists the files, in the same way. Readers only open files in the manifest, so orphaned files from failed
tasks and aborted runs are never read.
"""

import gzip
import hashlib
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from namelink.llm import warc_records
from namelink.llm.batches import (
    rows_to_batches,
    configure_arrow_batch_size,
    batches_to_rows,
)
from namelink.llm.documents import store, text_or_empty
from namelink.llm.expressions import nested_literal, search_sorted
from namelink.llm.shared_files import resolve_filesystem
from namelink.llm.warc_records import Capture
from namelink.operators.sizing import collect_bounded, repartition_fully
from namelink.operators.skew import lookup_join
from namelink.sources import storage

FILE_BYTES = 1 << 30
MAX_SHARDS = 50_000

_MANIFEST = "manifest"
_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_url": pa.string(),
        "last_url": pa.string(),
    }
)
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload_digest": pa.string(),
        "refers_to": pa.string(),
        "payload": pa.binary(),
    }
)

# Sort key of a record in the archive. URLs are truncated to this many characters to limit the size of shard boundaries.
_PLACE = "struct<url: string, page_id: long, identity: string, copy: long>"
_SORTED_CHARACTERS = 128

_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 16
_COPIES_PER_ROW = 4096
_BATCH_BYTES = 4 << 20


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    n_shards: int | None = None,
    fetched_at: Column | None = None,
) -> DataFrame:
    """Write one record per row (page_id, url, html) to a new archive, and return its manifest.

    The payload is the UTF-8 encoded html, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id gets the response record and the others get revisit records. Null ids
    sort lowest, and ties go to the larger URL. Extra copies of a duplicate row are always revisits. A null or empty
    URL is written as `about:blank`. `fetched_at` is a UTC timestamp without time zone and defaults to the Unix epoch
    where missing. Other columns are ignored, and empty input produces an archive with no files.

    Records are sorted by URL and range-partitioned into about `n_shards` equal-sized shards. The default count depends
    on the data size. A shard rolls over to a new file before exceeding `file_bytes`, and an oversized record gets its
    own file. `folder` must be accessible to PyArrow on the executors and must not already contain an archive.
    """
    spark = pages.sparkSession
    if n_shards is not None and not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must lie between 1 and {MAX_SHARDS}")
    if storage.exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileExistsError(f"{folder} already holds an archive")
    configure_arrow_batch_size(spark)
    location = storage.make_folder(spark, folder)
    captures = _build_captures(pages, fetched_at)
    index = _index(captures, min_revisit_bytes)
    boundaries = _shard_boundaries(index, n_shards)
    shard = search_sorted(
        nested_literal(boundaries, f"array<{_PLACE}>"), len(boundaries), F.col("place")
    )
    manifest = (
        _build_response_records(captures)
        .unionByName(_build_revisit_records(index))
        .withColumn("shard", shard)
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("place.url", "place", F.desc("is_revisit"))
        .select("shard", "place.url", "place.identity", "place.copy", "date", "member")
        .mapInArrow(
            lambda batches: _write_files(batches, location, file_bytes),
            from_arrow_schema(_MANIFEST_SCHEMA),
        )
    )
    temp_path = f"{location}/{_MANIFEST}-{uuid.uuid4().hex}.draft"
    manifest.write.json(temp_path)
    storage.publish(spark, temp_path, f"{location}/{_MANIFEST}")
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest (file, n_records, n_bytes, sha256, first_url, last_url). File names sort in record order."""
    if not storage.exists(spark, f"{folder}/{_MANIFEST}"):
        raise FileNotFoundError(f"{folder} holds no finished archive")
    return spark.read.json(
        f"{folder}/{_MANIFEST}", from_arrow_schema(_MANIFEST_SCHEMA), mode="FAILFAST"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all response and revisit records, returning `file` and the `warc_records.Record` fields.

    Files are streamed. Fails on a missing file, a digest mismatch, or a record count that differs from the manifest.
    """
    location = storage.qualify_path(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, n_records in batches_to_rows(batches):
            records = _read_file(location, name, n_records)
            yield from rows_to_batches(
                records,
                _RECORDS_SCHEMA,
                lambda row: _HEADER_BYTES + len(row[-1] or b""),
                _BATCH_BYTES,
            )

    files = repartition_fully(
        read_manifest(spark, folder).select("file", "n_records"), "file"
    )
    return files.mapInArrow(read_files, from_arrow_schema(_RECORDS_SCHEMA))


def with_responses(records: DataFrame, *columns: str) -> DataFrame:
    """Add a `response` struct of `columns`, taken from a revisit's referenced record or from a response itself."""
    responses = records.where("record_type = 'response'").withColumn(
        "response", F.struct(*columns)
    )
    response_lookup = responses.selectExpr("record_id AS refers_to", "response")
    revisits = lookup_join(
        records.where("record_type = 'revisit'"),
        response_lookup,
        "refers_to",
        "left",
        bulky=True,
    )
    return responses.unionByName(revisits)


def _build_captures(pages: DataFrame, fetched_at: Column | None) -> DataFrame:
    """Return (capture, payload, content). `content` is the payload's SHA-256, to guard against SHA-1 collisions."""
    timestamp = F.coalesce(
        F.lit(fetched_at).cast("timestamp_ntz"), F.expr("TIMESTAMP_NTZ '1970-01-01'")
    )
    date = F.concat(
        F.translate(F.substring(timestamp.cast("string"), 1, 19), " ", "T"), F.lit("Z")
    )
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        date.alias("date"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", F.unhex(F.sha2("payload", 256)))
    identity = F.substring(
        F.sha2(F.to_json(F.struct("page_id", "url", "date", "content")), 256), 1, 32
    )
    capture = F.struct("page_id", "url", "date", identity.alias("identity"))
    return hashed_pages.select(capture.alias("capture"), "payload", "content")


def _sort_key(copy_idx: Column) -> Column:
    url_prefix = F.substring(text_or_empty("capture.url"), 1, _SORTED_CHARACTERS)
    return (
        F.struct(url_prefix, "capture.page_id", "capture.identity", copy_idx)
        .cast(_PLACE)
        .alias("place")
    )


def _index(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Build the record index (capture, copy, sha1, n_bytes, original). `original` is only set for revisits."""
    metadata = captures.selectExpr(
        "capture",
        "content",
        "unhex(sha1(payload)) AS sha1",
        "length(payload) AS n_bytes",
    )
    capture_counts = store(metadata.groupBy(*metadata.columns).count(), "captures")
    originals = (
        capture_counts.where(F.col("n_bytes") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.when(F.count("*") > 1, F.max("capture")).alias("original"))
        .where("original IS NOT NULL")
    )
    # To avoid skew, number the copies of a heavily duplicated row in ranges that are spread across tasks.
    copy_ranges = lookup_join(
        capture_counts, store(originals, "originals"), "content", "left"
    ).withColumn(
        "first", F.expr(f"explode(sequence(0L, count - 1, {_COPIES_PER_ROW}L))")
    )
    numbered_copies = copy_ranges.repartition("capture", "first").withColumn(
        "copy",
        F.expr(
            f"explode(sequence(first, least(first + {_COPIES_PER_ROW}, count) - 1))"
        ),
    )
    original_expr = "if(copy > 0 OR original.identity != capture.identity, nvl(original, capture), NULL) AS original"
    return store(
        numbered_copies.selectExpr("capture", "copy", "sha1", "n_bytes", original_expr),
        "index",
    )


def _shard_boundaries(index: DataFrame, n_shards: int | None) -> list[dict]:
    """Return the sort keys at which a new shard begins.

    Spark's range partitioning samples differently on every run, so records are instead sampled deterministically by
    hash, with probability proportional to size. By default, shard count and shard size both scale with the square root
    of the data size: 1 GB is spread over dozens of tasks, while 100 TB gives shards of a few GB each.
    """
    record_bytes = F.expr(f"{_HEADER_BYTES}L + if(copy = 0, n_bytes, 0)")
    total_bytes = index.select(F.sum(record_bytes)).first()[0] or 1
    n_samples = _SAMPLES_PER_SHARD * (
        n_shards or min(math.isqrt(total_bytes >> 18) + 1, MAX_SHARDS)
    )
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("capture.identity", "copy"), 11) / 2**53
    )
    sample = (
        index.where(uniform_hash < record_bytes * (n_samples / total_bytes))
        .select(_sort_key(F.col("copy")))
        .orderBy("place")
    )
    sort_keys = collect_bounded(sample, 2 * n_samples + 100, "sample of shard borders")[
        "place"
    ]
    return sort_keys[
        _SAMPLES_PER_SHARD : n_samples - 1 : _SAMPLES_PER_SHARD
    ].to_pylist()


def _build_response_records(captures: DataFrame) -> DataFrame:
    """Build a compressed response for every capture. The writer drops those that share a sort key with a revisit."""

    def encode_responses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Deduplicate within each batch so that a heavily duplicated row does not skew its shard.
            row_by_identity = {
                identity: row_idx
                for row_idx, identity in enumerate(
                    batch["capture"].field("identity").to_pylist()
                )
            }
            batch = batch.take(pa.array(row_by_identity.values(), pa.int64()))
            pages = batches_to_rows([batch.select(["capture", "payload"])])
            members = [
                warc_records.response(Capture(**capture), payload)
                for capture, payload in pages
            ]
            yield batch.select(["place", "date"]).append_column(
                "member", pa.array(members, pa.binary())
            )

    keyed_captures = captures.select(
        _sort_key(F.lit(0)), "capture.date", "capture", "payload"
    )
    encoded = keyed_captures.mapInArrow(
        encode_responses, f"place {_PLACE}, date string, member binary"
    )
    return encoded.withColumn("is_revisit", F.lit(False))


def _build_revisit_records(index: DataFrame) -> DataFrame:
    @F.arrow_udf("binary")
    def encode_revisits(*columns: pa.Array) -> pa.Array:
        members = [
            warc_records.revisit(
                Capture(**capture), copy_idx, Capture(**original), sha1, n_bytes
            )
            for capture, copy_idx, original, sha1, n_bytes in zip(
                *(column.to_pylist() for column in columns)
            )
        ]
        return pa.array(members, pa.binary())

    member = encode_revisits("capture", "copy", "original", "sha1", "n_bytes").alias(
        "member"
    )
    revisits = index.where("original IS NOT NULL")
    return revisits.select(
        _sort_key(F.col("copy")),
        "capture.date",
        member,
        F.lit(True).alias("is_revisit"),
    )


class _WarcFileWriter:
    """Writer for a single WARC file. The final name includes the file's digest, so different contents never collide."""

    def __init__(self, location: str, stem: str, header: bytes):
        self._system, self._folder = resolve_filesystem(location)
        self._stem, self._draft = (
            stem,
            f"{self._folder}/.{stem}-{uuid.uuid4().hex}.open",
        )
        self._stream = self._system.open_output_stream(
            self._draft, compression=None, buffer_size=_BATCH_BYTES
        )
        self._stream.write(header)
        self._digest = hashlib.sha256(header)
        self.n_bytes = len(header)
        self._n_records = 0
        self._first_url = None
        self._last_url = None

    def add(self, url: str, member: bytes) -> None:
        self._stream.write(member)
        self._digest.update(member)
        self._first_url, self._last_url = (
            self._first_url if self._n_records else url
        ), url
        self._n_records += 1
        self.n_bytes += len(member)

    def commit(self) -> tuple:
        """Move the file to its final name, unless an earlier attempt already wrote it, and return its manifest row."""
        self._stream.close()
        sha256 = self._digest.hexdigest()
        name = f"{self._stem}-{sha256[:16]}.warc.gz"
        if (
            self._system.get_file_info(f"{self._folder}/{name}").type
            == FileType.NotFound
        ):
            self._system.move(self._draft, f"{self._folder}/{name}")
        else:
            self._system.delete_file(self._draft)
        return (
            name,
            self._n_records,
            self.n_bytes,
            sha256,
            self._first_url,
            self._last_url,
        )


def _write_files(
    batches: Iterator[pa.RecordBatch], location: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Write the first record for each sort key in the sorted input, and yield the manifest rows."""
    records = (
        next(group)
        for _, group in itertools.groupby(batches_to_rows(batches), lambda row: row[:4])
    )
    for shard, rows in itertools.groupby(records, lambda row: row[0]):
        yield from rows_to_batches(
            _write_rolling_files(rows, location, shard, file_bytes), _MANIFEST_SCHEMA
        )


def _write_rolling_files(
    rows: Iterable[tuple], location: str, shard: int, file_bytes: int
) -> Iterator[tuple]:
    file_counter, writer = itertools.count(), None
    for _, url, _, _, date, member in rows:
        if writer and writer.n_bytes + len(member) > file_bytes:
            yield writer.commit()
            writer = None
        if not writer:
            writer = _WarcFileWriter(
                location,
                f"pages-{shard:05}-{next(file_counter):06}",
                warc_records.build_warcinfo_record(member, date),
            )
        writer.add(url, member)
    yield writer.commit()


def _read_file(location: str, name: str, n_expected: int) -> Iterator[tuple]:
    filesystem, folder = resolve_filesystem(location)
    n_read = 0
    with filesystem.open_input_stream(
        f"{folder}/{name}", compression=None
    ) as raw, gzip.open(raw) as stream:
        for n_read, record in enumerate(warc_records.read_records(stream), 1):
            yield name, *record
    if n_read != n_expected:
        raise ValueError(
            f"{name} holds {n_read} records, but the manifest lists {n_expected}"
        )
