"""Document fingerprints from polynomial prefix hashes, for spotting texts that were cut, extended or edited in a place.

A fingerprint holds a text's length, its hash, and the hashes of its prefixes and suffixes on a fixed ladder of
lengths. Two fingerprints alone therefore tell, by binary search, how far their texts agree at both ends. Where the
texts are at hand, their full prefix arrays answer such questions to the byte. Nothing here needs a shuffle.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.lookup import let
from namelink.llm.batches import expand_ranges, make_text_udf
from namelink.llm.expressions import nested_literal
from namelink.llm.prefix_hashes import PrefixHasher

# Three checkpoints per doubling, so a common prefix or suffix length is underestimated by at most about 20%.
CHECKPOINT_LENGTHS = sorted({round(2 ** (step / 3)) for step in range(3 * 31)})

_CHECKPOINT_HASH_BYTES = 3


def add_fingerprints(
    docs: DataFrame, text_col: str = "text", output_col: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of a text column, formatted as `byte length:hash:prefix hashes:suffix hashes`.

    Equal texts have equal fingerprints, and null is treated as the empty string. Fingerprint size is logarithmic in
    the text length. Very long texts are hashed without chunking, using about twice their size in extra memory.
    """
    hasher = PrefixHasher()
    checkpoints = np.array(CHECKPOINT_LENGTHS)

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        index = hasher.index(texts)
        n_checkpoints = np.searchsorted(checkpoints, index.lengths, "right")
        levels, rows = expand_ranges(np.zeros_like(n_checkpoints), n_checkpoints)
        full_hashes = index.hash(np.arange(len(texts)), 0, index.lengths)
        prefixes = _hashes_to_hex(index.hash(rows, 0, checkpoints[levels]))
        suffixes = _hashes_to_hex(
            index.hash(
                rows, index.lengths[rows] - checkpoints[levels], checkpoints[levels]
            )
        )
        stops = np.cumsum(n_checkpoints) * 2 * _CHECKPOINT_HASH_BYTES
        parts = zip(index.lengths, full_hashes, map(slice, np.append(0, stops), stops))
        return pa.array(
            [
                f"{size}:{digest:016x}:{prefixes[span]}:{suffixes[span]}"
                for size, digest, span in parts
            ]
        )

    return docs.withColumn(
        output_col,
        make_text_udf(docs.sparkSession, compute_fingerprints, pa.string())(text_col),
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate from two fingerprints the fraction of the longer text covered by the common prefix and suffix.

    The result is 1 only for equal texts, and 0 for texts that differ in both their first and last bytes.
    """

    def compare(left_fields: Column, right_fields: Column) -> Column:
        sizes = left_fields[0].cast("long"), right_fields[0].cast("long")
        overlap = _longest_matching_checkpoint(
            left_fields[2], right_fields[2]
        ) + _longest_matching_checkpoint(left_fields[3], right_fields[3])
        return F.least(overlap, *sizes) / F.greatest(*sizes)

    similarity = let(
        F.array(F.split(left, ":"), F.split(right, ":")),
        lambda pair: compare(pair[0], pair[1]),
    )
    return F.when(left == right, 1.0).otherwise(similarity)


def compare_texts(df: DataFrame, comparison_cols: Mapping[str, str]) -> DataFrame:
    """Add the `fingerprint` of `text`, plus `<name>_fingerprint` and similarity `near_<name>` per comparison column."""
    df = add_fingerprints(df)
    for name, column in comparison_cols.items():
        df = add_fingerprints(df, column, f"{name}_fingerprint")
    return df.withColumns(
        {
            f"near_{name}": fingerprint_similarity(
                F.col("fingerprint"), F.col(f"{name}_fingerprint")
            )
            for name in comparison_cols
        }
    )


def add_common_extension(
    df: DataFrame,
    left: tuple[str, Column | int],
    right: tuple[str, Column | int],
    output_col: str = "extension",
    backward: bool = False,
) -> DataFrame:
    """Add the length in bytes of the longest common extension of two positions, forward or `backward`.

    Each position is a (text column, byte offset) pair, and both may refer to the same text. The result is null if
    either offset is null or out of bounds.
    """
    hasher = PrefixHasher()

    def compute_extension(
        left_texts: pa.Array,
        left_offsets: pa.Array,
        right_texts: pa.Array,
        right_offsets: pa.Array,
    ) -> pa.Array:
        left_index = hasher.index(left_texts)
        right_index = hasher.index(right_texts)
        left_pos = left_offsets.fill_null(-1).to_numpy()
        right_pos = right_offsets.fill_null(-1).to_numpy()
        valid = (
            (0 <= left_pos)
            & (left_pos <= left_index.lengths)
            & (0 <= right_pos)
            & (right_pos <= right_index.lengths)
        )
        return pa.array(
            left_index.common_extension(
                right_index, left_pos * valid, right_pos * valid, backward
            ),
            mask=~valid,
        )

    return df.withColumn(
        output_col,
        make_text_udf(df.sparkSession, compute_extension, pa.int64())(
            *_position_columns(left), *_position_columns(right)
        ),
    )


def add_span_equality(
    df: DataFrame,
    left: tuple[str, Column | int],
    right: tuple[str, Column | int],
    length: Column | int,
    output_col: str = "spans_equal",
) -> DataFrame:
    """Flag whether the `length` bytes at two positions are equal. Null or out-of-bounds spans yield false."""
    hasher = PrefixHasher()

    def hash_spans(texts: pa.Array, offsets: pa.Array, lengths: pa.Array) -> pa.Array:
        index = hasher.index(texts)
        starts = offsets.fill_null(-1).to_numpy()
        sizes = lengths.fill_null(-1).to_numpy()
        valid = (0 <= starts) & (0 <= sizes) & (sizes <= index.lengths - starts)
        return pa.array(
            index.hash(np.arange(len(texts)), starts * valid, sizes * valid),
            mask=~valid,
        )

    span_hash_udf = make_text_udf(df.sparkSession, hash_spans, pa.int64())
    left_hash, right_hash = (
        span_hash_udf(*_position_columns(side), F.lit(length).cast("long"))
        for side in (left, right)
    )
    return df.withColumn(output_col, F.coalesce(left_hash == right_hash, F.lit(False)))


def _longest_matching_checkpoint(left: Column, right: Column) -> Column:
    """Binary search for the largest checkpoint length up to which two hash sequences match."""
    width = 2 * _CHECKPOINT_HASH_BYTES
    steps = F.lit(
        [1 << power for power in reversed(range(len(CHECKPOINT_LENGTHS).bit_length()))]
    )

    def advance(n_matched: Column, step: Column) -> Column:
        left_hash, right_hash = (
            F.substring(hashes, (n_matched + step - 1) * width + 1, F.lit(width))
            for hashes in (left, right)
        )
        return F.when(
            (left_hash == right_hash) & (left_hash != ""), n_matched + step
        ).otherwise(n_matched)

    return F.get(
        nested_literal([0, *CHECKPOINT_LENGTHS], "array<long>"),
        F.aggregate(steps, F.lit(0), advance),
    )


def _position_columns(position: tuple[str, Column | int]) -> tuple[Column, Column]:
    return F.col(position[0]), F.lit(position[1]).cast("long")


def _hashes_to_hex(hashes: np.ndarray) -> str:
    return (
        hashes.astype(">i8")
        .view(np.uint8)
        .reshape(-1, 8)[:, -_CHECKPOINT_HASH_BYTES:]
        .tobytes()
        .hex()
    )
