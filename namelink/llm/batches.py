"""Utilities for running Arrow and NumPy code over text in bounded-size chunks."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Intermediate arrays are dozens of times larger than the input text. At this size they still fit in the CPU cache.
CHUNK_BYTES = 128 << 10

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_HASH_BASE = 0x9E3779B97F4A7C15


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batches sent to Python to a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def chunk_by_size(sizes: np.ndarray, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split rows into consecutive slices with a total size of at most `limit`. An oversized row gets its own slice."""
    ends, start = np.cumsum(sizes), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each record batch as tuples of Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def rows_to_batches(
    rows: Iterable[tuple],
    schema: pa.Schema,
    size_of: Callable[[tuple], int] = lambda _: 1,
    limit: int = 10_000,
) -> Iterator[pa.RecordBatch]:
    """Buffer tuples into record batches, flushing whenever the total row size reaches `limit`."""
    pending, size = [], 0
    for row in rows:
        pending.append(row)
        size += size_of(row)
        if size >= limit:
            yield pa.record_batch(list(zip(*pending)), schema=schema)
            pending, size = [], 0
    if pending:
        yield pa.record_batch(list(zip(*pending)), schema=schema)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable:
    """Create an Arrow UDF that applies `func` to rows in chunks. The first input column must be the text."""
    configure_arrow_batch_size(spark)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[rows] for column in columns))
            for rows in chunk_by_size(byte_lengths(columns[0]) + 1)
        ]
        return pa.concat_arrays([pa.array([], return_type), *results])

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each one."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand (start, count) ranges into a flat array of values, and return it with each value's range index."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        np.arange(len(range_ids)) + (starts - np.cumsum(counts) + counts)[range_ids],
        range_ids,
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(_HASH_BASE)
    return values ^ (values >> np.uint64(29))


class SpanHasher:
    """Vectorized polynomial hash over spans of a byte array. Suitable for bucketing, but collisions are possible."""

    def __init__(self):
        self._powers = self._inverses = np.ones(0, np.uint64)

    def __call__(
        self, data: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice
    ) -> np.ndarray:
        if len(self._powers) <= len(data):
            size = max(len(data), CHUNK_BYTES) + 1
            self._powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
            )
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        return mix_bits(
            (prefix_sums[stops] - prefix_sums[starts]) * self._inverses[starts]
        )


def long_span_hashes(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Compute the same hashes as `SpanHasher` for a few spans of any length, with memory bounded by the chunk size."""
    powers = np.cumprod(np.full(CHUNK_BYTES, _HASH_BASE, np.uint64))
    sums = []
    for start, stop in zip(starts, stops):
        chunks = (
            (pos, data[start:stop][pos : pos + CHUNK_BYTES])
            for pos in range(0, stop - start, CHUNK_BYTES)
        )
        sums.append(
            sum(
                int(chunk @ powers[: len(chunk)]) * pow(_HASH_BASE, pos - 1, 1 << 64)
                for pos, chunk in chunks
            )
        )
    return mix_bits(np.array([total % (1 << 64) for total in sums], np.uint64))
