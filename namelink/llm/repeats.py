"""Exact substring deduplication with suffix arrays: remove every long passage that occurs more than once in a corpus.

A corpus is too large to index on one machine, so it is sharded by content. Texts are split into segments such that
identical substrings share an anchor, and segments are partitioned by anchor. Each task builds the Burrows-Wheeler
transform of a block of anchor groups and finds its repeats by interval expansion.

Most text is never shuffled: anchors that occur once need no comparison, and identical segments are deduplicated before
indexing. If an anchor has too many distinct segments to fit in a block, as happens with common passages, its segments
are split again using longer, more selective anchors.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.lookup import let
from namelink.llm.batches import byte_lengths, chunk_by_size, flatten_to_bytes
from namelink.llm.burrows_wheeler import MAX_SYMBOLS, find_repeat_starts
from namelink.llm.documents import attach, document_key, store, text_or_empty
from namelink.llm.segments import split_into_segments
from namelink.operators.sizing import repartition_fully

# Indexing a block takes roughly 100 times its size in memory. All segments of an anchor must fit in one block.
BLOCK_BYTES = 256 << 10

_CONTEXT_DIVISOR = 8
_TEXT_KEY_COLUMNS = ["doc_id", "content", "base"]
_SPAN_EXPRS = ["doc_id", "content", "start", "start + size AS stop"]


def remove_repeats(
    docs_df: DataFrame, min_length: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add `removed_spans` from `find_repeated_spans`, and `kept`, the UTF-8 bytes remaining after their removal.

    Every occurrence of a repeat is removed, including the first. `kept` is binary because a span may end inside a
    multi-byte character. Null text yields no spans and an empty `kept`.
    """
    with_spans_df = attach(
        docs_df,
        find_repeated_spans(docs_df, min_length, block_bytes).toDF(
            "key", "removed_spans"
        ),
    )
    with_spans_df = with_spans_df.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    remaining_bytes = let(
        text_or_empty().cast("binary"),
        lambda content: _remove_spans(content, F.col("removed_spans")),
    )
    return with_spans_df.withColumn("kept", remaining_bytes)


def find_repeated_spans(
    docs_df: DataFrame, min_length: int = 400, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return (key, spans) for documents with repeats, where spans are sorted, maximal (start, stop) byte ranges.

    A byte is in a span if it is part of a substring of `min_length` bytes that also occurs elsewhere, in the same text
    or another. Occurrences may overlap but never cross document boundaries. Duplicate rows count as repeats.
    """
    if not 0 < 2 * min_length <= block_bytes <= MAX_SYMBOLS:
        raise ValueError(
            f"A block must hold between twice the minimum length and {MAX_SYMBOLS} bytes"
        )
    texts_df = docs_df.filter(F.octet_length("text") >= min_length).select(
        document_key().alias("key"), "text"
    )
    texts_df = texts_df.selectExpr(
        "key.*", "0 AS base", "1L AS copies", "binary(text) AS bytes"
    )
    span_dfs = []
    block_dfs = []
    context_bytes = min_length // 2
    while True:
        segments_df = _filter_to_shared_anchors(
            split_into_segments(texts_df, min_length, context_bytes)
        )
        variants_df = _deduplicate_segments(segments_df)
        duplicates_df = (
            variants_df.filter("copies > 1").select("anchor", "digest").hint("merge")
        )
        span_dfs.append(
            segments_df.join(
                duplicates_df, ["anchor", "digest"], "left_semi"
            ).selectExpr(*_SPAN_EXPRS)
        )
        if not context_bytes:
            # Each segment is now a single window, so distinct segments cannot share a repeat.
            break
        unresolved_df = store(
            _with_segment_bytes(
                _find_unresolved_variants(variants_df, block_bytes), texts_df
            ),
            "undecided",
        )
        block_dfs.append(unresolved_df.filter("NOT crowded"))
        texts_df = unresolved_df.filter("crowded")
        context_bytes = context_bytes // _CONTEXT_DIVISOR
        if texts_df.isEmpty():
            break
    if block_dfs:
        span_dfs.append(
            _find_repeats_by_anchor(
                functools.reduce(DataFrame.union, block_dfs), min_length, block_bytes
            )
        )
    return store(_merge_spans(functools.reduce(DataFrame.union, span_dfs)), "spans")


def _filter_to_shared_anchors(segments_df: DataFrame) -> DataFrame:
    segments_df = store(segments_df, "segments")
    shared_anchors_df = (
        segments_df.groupBy("anchor")
        .agg(F.expr("sum(if(echo, 2, 1)) AS n"))
        .filter("n > 1")
        .select("anchor")
    )
    # Materialize the anchors before joining so adaptive query execution can split a skewed anchor across tasks.
    return store(
        segments_df.join(
            store(shared_anchors_df, "anchors").hint("shuffle_hash"),
            "anchor",
            "left_semi",
        ),
        "segments",
    )


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Return each anchor's distinct segments (variants), with their `copies` count and one occurrence's location."""
    first_occurrence = F.min(F.struct(*_TEXT_KEY_COLUMNS, "start", "size")).alias(
        "first"
    )
    variants_df = segments_df.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    return store(
        variants_df.select("anchor", "digest", "copies", "first.*"), "variants"
    )


def _find_unresolved_variants(variants_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return the variants of anchors with a non-duplicated segment, flagging anchors larger than a block `crowded`."""
    anchor_stats_df = variants_df.groupBy("anchor").agg(
        F.min("copies").alias("fewest"), F.expr("sum(size + 1) AS n_symbols")
    )
    unresolved_anchors_df = anchor_stats_df.filter("fewest = 1").select(
        "anchor", (F.col("n_symbols") > block_bytes).alias("crowded")
    )
    return variants_df.join(
        store(unresolved_anchors_df, "anchors").hint("merge"), "anchor"
    )


def _with_segment_bytes(variants_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Extract each variant's bytes from its source in `texts_df` so it can be processed as a standalone text."""
    source_key = F.struct(*_TEXT_KEY_COLUMNS).alias("source")
    source_bytes_df = texts_df.select(source_key, "bytes").dropDuplicates(["source"])
    return (
        variants_df.select("*", source_key)
        .join(source_bytes_df.hint("merge"), "source")
        .selectExpr(
            "anchor",
            "crowded",
            "doc_id",
            "content",
            "start AS base",
            "copies",
            "substring(bytes, start - base + 1, size) AS bytes",
        )
    )


def _find_repeats_by_anchor(
    segments_df: DataFrame, min_length: int, block_bytes: int
) -> DataFrame:
    """Find repeated spans within each anchor's segments. Anchors can share a block without affecting correctness."""

    def find_partition_repeats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, block_bytes):
            data, offsets = flatten_to_bytes(block["bytes"])
            repeat_starts = find_repeat_starts(data, offsets, min_length)
            rows = np.searchsorted(offsets, repeat_starts, "right") - 1
            is_run_start = np.diff(repeat_starts + rows, prepend=-2) > 1
            first_starts = repeat_starts[is_run_start]
            last_starts = repeat_starts[np.roll(is_run_start, -1)]
            rows = rows[is_run_start]
            offset_deltas = block["base"].to_numpy()[rows] - offsets[rows]
            yield (
                block.select(["doc_id", "content"])
                .take(rows)
                .append_column(
                    "start", pa.array(first_starts + offset_deltas, pa.int32())
                )
                .append_column(
                    "stop",
                    pa.array(last_starts + offset_deltas + min_length, pa.int32()),
                )
            )

    partitioned_df = repartition_fully(
        segments_df.select("anchor", *_TEXT_KEY_COLUMNS, "bytes"), "anchor"
    ).sortWithinPartitions("anchor")
    return partitioned_df.mapInArrow(
        find_partition_repeats, "doc_id long, content long, start int, stop int"
    )


def _blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into blocks, never splitting an anchor across blocks."""
    remainder = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        anchors = rows["anchor"].to_numpy()
        boundaries = np.flatnonzero(
            np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
        )
        group_sizes = np.add.reduceat(byte_lengths(rows["bytes"]) + 1, boundaries[:-1])
        *full_blocks, remainder = (
            rows[boundaries[chunk.start] : boundaries[chunk.stop]]
            for chunk in chunk_by_size(group_sizes, block_bytes)
        )
        yield from full_blocks
    if remainder is not None:
        yield remainder


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document."""
    doc_window = Window.partitionBy("doc_id", "content").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.distinct()
        .withColumn("after_gap", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "content", "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("stop").alias("stop")).alias(
                "span"
            )
        )
        .groupBy("doc_id", "content")
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
        .select(F.struct("doc_id", "content").alias("key"), "spans")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = F.array_prepend(spans["stop"], 0)
    stops = F.array_append(spans["start"], F.length(content))
    parts = F.zip_with(
        starts,
        stops,
        lambda start, stop: F.substring(content, start + 1, stop - start).cast(
            "string"
        ),
    )
    return F.array_join(parts, "").cast("binary")
