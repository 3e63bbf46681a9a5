"""Zone maps for integer points: blocks ordered along a Hilbert curve, each with a bounding box.

The bounding box is used to prune centroids that cannot be nearest to any point in the block. Distances are computed
only for the remaining candidates, and a block with a single candidate can be summed without unpacking it. Pruning skips
nearly all the work for well-separated clusters or low-dimensional data, and none for high-dimensional noise. Results
are exact either way.
"""

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from namelink.llm.batches import rows_to_batches, configure_arrow_batch_size
from namelink.llm.documents import store
from namelink.llm.hilbert import hilbert_keys

BLOCK_POINTS = 128

# Maximum squared norm of a point, so that squared distances between points fit in a 64-bit integer.
MAX_SQUARED_LENGTH = 2**60

_KEY_BITS, _MAX_AXIS_BITS = 256, 16
_FLOAT64_EXACT_LIMIT = 2**50
_ROUNDING_TOLERANCE = 1e-9

_INT64_LIST = pa.list_(pa.int64())
_BLOCK_SCHEMA = pa.schema(
    {
        "ids": _INT64_LIST,
        "low": _INT64_LIST,
        "high": _INT64_LIST,
        "total": _INT64_LIST,
        "offsets": pa.binary(),
    }
)


def build_zone_map(
    points: DataFrame, sample: np.ndarray, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Store (vec_id, point) rows as one row per block, with its ids, bounding box, vector sum and packed points.

    The Hilbert grid is scaled to the range of `sample`, which only affects how tight the bounding boxes are. Duplicate
    points are ordered by id, so a heavily duplicated point is split across tasks like any other range of the curve.
    """
    n_dimensions = sample.shape[1]
    axis_bits = min(max(_KEY_BITS // n_dimensions, 1), _MAX_AXIS_BITS)
    origin = sample.min(axis=0)
    extent = np.ptp(sample, axis=0) + 1.0

    @F.arrow_udf("binary")
    def compute_hilbert_key(column: pa.Array) -> pa.Array:
        cells = np.clip(
            (_to_matrix(column, n_dimensions) - origin) / extent * 2**axis_bits,
            0,
            2**axis_bits - 1,
        )
        keys = hilbert_keys(cells, axis_bits)
        fixed_width_keys = pa.Array.from_buffers(
            pa.binary(keys.shape[1]), len(keys), [None, pa.py_buffer(keys)]
        )
        return fixed_width_keys.cast(pa.binary())

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, matrix = batch["vec_id"].to_pylist(), _to_matrix(
                batch["point"], n_dimensions
            )
            block_slices = (
                slice(start, start + block_points)
                for start in range(0, len(ids), block_points)
            )
            yield from rows_to_batches(
                (_pack_block(ids[rows], matrix[rows]) for rows in block_slices),
                _BLOCK_SCHEMA,
            )

    configure_arrow_batch_size(points.sparkSession)
    # The source partition id is the final sort key, so even rows with the same point and id can be split across tasks.
    keyed_points = points.select(
        "*",
        compute_hilbert_key("point").alias("position"),
        F.spark_partition_id().alias("origin"),
    )
    sorted_points = keyed_points.orderBy("position", "vec_id", "origin").select(
        "vec_id", "point"
    )
    return store(
        sorted_points.mapInArrow(pack_blocks, from_arrow_schema(_BLOCK_SCHEMA)),
        "zone_map",
    )


class Block:
    """One row of a zone map."""

    def __init__(
        self,
        ids: pa.Array,
        low: np.ndarray,
        high: np.ndarray,
        total: np.ndarray,
        offsets: pa.Buffer,
    ):
        self.ids = ids
        self.low = low
        self.high = high
        self.total = total
        self._offsets = offsets

    @functools.cached_property
    def points(self) -> np.ndarray:
        """The decoded points. They are stored as offsets from `low` in the smallest unsigned type that fits."""
        itemsize = self._offsets.size // (len(self.ids) * len(self.low))
        return (
            np.frombuffer(self._offsets, f"<u{itemsize}").reshape(len(self.ids), -1)
            + self.low
        )

    def candidates(self, centroids: np.ndarray) -> np.ndarray:
        """Return the sorted indices of the centroids that may be nearest, or tied for nearest, anywhere in the box.

        The best centroid is the one with the smallest maximum distance to the bounding box. Another centroid is pruned
        if its minimum distance exceeds that bound, or if the best centroid is closer even at the corner that most
        favours the other.
        """
        to_low, to_high = (
            np.subtract(corner, centroids, dtype=np.float64)
            for corner in (self.low, self.high)
        )
        min_distances = _squared_norms(np.clip(0, to_low, to_high))
        max_distances = _squared_norms(np.maximum(-to_low, to_high))
        best_idx = max_distances.argmin()
        candidate_indices = np.flatnonzero(
            min_distances <= max_distances[best_idx] * (1 + _ROUNDING_TOLERANCE)
        )
        candidate_centroids = centroids[candidate_indices]
        corners = np.where(
            candidate_centroids > centroids[best_idx], self.high, self.low
        ).astype(np.float64)
        margin = _squared_norms(corners - centroids[best_idx]) * (
            1 + _ROUNDING_TOLERANCE
        ) - _squared_norms(corners - candidate_centroids)
        return candidate_indices[margin >= 0]

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and exact squared distance. Ties go to the lowest index."""
        points = self.points
        max_abs_value = int(
            max(-self.low.min(), self.high.max(), np.abs(centroids).max())
        )
        if max_abs_value**2 * len(self.low) < _FLOAT64_EXACT_LIMIT:
            # Matrix multiplication is much faster in float64, and is exact for values of this magnitude.
            points = points.astype(np.float64)
            centroids = centroids.astype(np.float64)
        distances = (
            _squared_norms(points)[:, None]
            - 2 * (points @ centroids.T)
            + _squared_norms(centroids)
        )
        return distances.argmin(axis=1), distances.min(axis=1).astype(np.int64)


def iter_blocks(batch: pa.RecordBatch) -> Iterable[Block]:
    """Iterate over the blocks in a batch of zone map rows."""
    block_stats = (
        batch[name].flatten().to_numpy().reshape(len(batch), -1)
        for name in ("low", "high", "total")
    )
    return (
        Block(ids.values, low, high, total, offsets.as_buffer())
        for ids, low, high, total, offsets in zip(
            batch["ids"], *block_stats, batch["offsets"]
        )
    )


def _pack_block(ids: list[int | None], points: np.ndarray) -> tuple:
    if _squared_norms(points.astype(np.float64)).max() > MAX_SQUARED_LENGTH:
        raise OverflowError(
            "A vector is too long for distances in 64-bit integers; choose a smaller scale"
        )
    low, high = points.min(axis=0), points.max(axis=0)
    offset_dtype = np.min_scalar_type((high - low).max()).newbyteorder("<")
    return (
        ids,
        low,
        high,
        points.sum(axis=0),
        (points - low).astype(offset_dtype).tobytes(),
    )


def _to_matrix(points: pa.Array, n_dimensions: int) -> np.ndarray:
    return points.flatten().to_numpy().reshape(-1, n_dimensions)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
