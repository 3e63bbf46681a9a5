"""Split texts into overlapping segments so that identical windows always fall in segments with the same anchor.

A window is a substring of the minimum repeat length. Its anchor is its minimizer: the smallest hash among its
substrings that are `flank` bytes shorter, which depends only on the window's content. Consecutive windows usually
share an anchor, and a segment is the text spanned by such a run. Every window belongs to exactly one segment.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from namelink.llm.batches import (
    CHUNK_BYTES,
    SpanHasher,
    flatten_to_bytes,
    configure_arrow_batch_size,
    expand_ranges,
)

_SEGMENTS_SCHEMA = "doc_id long, content long, base int, copies long, start int, size int, anchor long, digest long, echo boolean"


def split_into_segments(texts: DataFrame, window: int, flank: int) -> DataFrame:
    """Split `texts` (doc_id, content, base, copies, bytes) into segments. `base` is the document offset of `bytes`.

    Each segment has its source row's other columns, its `start` offset in the document, its `size` (at most
    `window + flank` bytes), its `anchor` and a `digest` of its bytes. `echo` is true if the anchor recurs within the
    segment, meaning that the segment may contain an internal repeat.
    """

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = SpanHasher()
        for batch in batches:
            data, offsets = flatten_to_bytes(batch["bytes"])
            chunk_runs = [
                _runs(
                    data[chunk_start : chunk_start + CHUNK_BYTES + window - 1],
                    chunk_start,
                    offsets,
                    window,
                    flank,
                    hasher,
                )
                for chunk_start in range(0, len(data) - window + 1, CHUNK_BYTES)
            ]
            if not chunk_runs:
                continue
            starts, stops, anchors, repeat_flags = _split_long_runs(
                *_merge_runs_across_chunks(chunk_runs, offsets), flank + 1
            )
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            stops, view = stops + window - 1, memoryview(data)
            digests = map(
                xxhash.xxh3_64_intdigest,
                map(view.__getitem__, map(slice, starts.tolist(), stops.tolist())),
            )
            source_rows = batch.select(["doc_id", "content", "base", "copies"]).take(
                row_indices
            )
            columns = {
                "start": (
                    source_rows["base"].to_numpy() + starts - offsets[row_indices]
                ).astype(np.int32),
                "size": (stops - starts).astype(np.int32),
                "anchor": anchors.view(np.int64),
                "digest": np.fromiter(digests, np.uint64, len(starts)).view(np.int64),
                "echo": repeat_flags,
            }
            yield pa.record_batch(
                dict(zip(source_rows.column_names, source_rows.columns)) | columns
            )

    configure_arrow_batch_size(texts.sparkSession)
    return texts.select("doc_id", "content", "base", "copies", "bytes").mapInArrow(
        segment_batches, _SEGMENTS_SCHEMA
    )


def _runs(
    data: np.ndarray,
    chunk_start: int,
    offsets: np.ndarray,
    window: int,
    flank: int,
    hasher: SpanHasher,
) -> tuple:
    """Find runs of windows that share an anchor in `data`, the chunk at byte offset `chunk_start` of its batch.

    Returns the runs' starts, stops and anchors, plus the positions of the windows that begin with their own anchor.
    """
    ngram_size = window - flank
    hashes = hasher(data, slice(0, len(data) - ngram_size + 1), slice(ngram_size, None))
    anchors, lookahead = hashes, 0
    while lookahead < flank:
        step = min(lookahead + 1, flank - lookahead)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        lookahead = lookahead + step

    is_run_start = np.append(True, anchors[1:] != anchors[:-1])
    text_boundaries = np.concatenate([offsets, offsets - window + 1]) - chunk_start
    is_run_start[
        text_boundaries[(text_boundaries >= 0) & (text_boundaries < len(anchors))]
    ] = True
    starts = np.flatnonzero(is_run_start) + chunk_start
    stops = np.append(starts[1:], chunk_start + len(anchors))
    within_text = starts + window <= offsets[np.searchsorted(offsets, starts, "right")]
    anchor_positions = np.flatnonzero(hashes[: len(anchors)] == anchors) + chunk_start
    return (
        starts[within_text],
        stops[within_text],
        anchors[starts[within_text] - chunk_start],
        anchor_positions,
    )


def _merge_runs_across_chunks(chunk_runs: list[tuple], offsets: np.ndarray) -> tuple:
    """Merge runs split across chunks and flag recurring anchors. Returns (starts, stops, anchors, repeat_flags)."""
    starts, stops, anchors, anchor_positions = map(np.concatenate, zip(*chunk_runs))
    is_run_start = np.isin(starts, offsets)
    is_run_start[1:] |= anchors[1:] != anchors[:-1]
    starts = starts[is_run_start]
    stops = stops[np.roll(is_run_start, -1)]
    anchors = anchors[is_run_start]
    # If a run continues after its anchor leaves the sliding window, the same anchor must have occurred again.
    return (
        starts,
        stops,
        anchors,
        np.searchsorted(anchor_positions, starts)
        < np.searchsorted(anchor_positions, stops - 1),
    )


def _split_long_runs(
    starts: np.ndarray,
    stops: np.ndarray,
    anchors: np.ndarray,
    repeat_flags: np.ndarray,
    max_windows: int,
) -> tuple:
    """Split runs longer than `max_windows`. These only occur in periodic text."""
    part_indices, run_indices = expand_ranges(
        np.zeros_like(starts), -((starts - stops) // max_windows)
    )
    starts = starts[run_indices] + part_indices * max_windows
    return (
        starts,
        np.minimum(starts + max_windows, stops[run_indices]),
        anchors[run_indices],
        repeat_flags[run_indices],
    )
