"""Weighted source mixing that keeps every contiguous range of the training order close to the target proportions.

Each source's documents are shuffled into a stream, which is split into blocks of equal word count. The training
order is a sequence of slots. Slot i is assigned to the source whose cumulative weight interval contains the i-th
van der Corput point, and the source's k-th slot receives its k-th block. Because the sequence has low discrepancy,
any contiguous range of slots deviates from each source's share by only a few blocks.
"""

import itertools
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from namelink.llm.documents import (
    deduplicate_documents,
    document_key,
    store,
    text_or_empty,
)
from namelink.llm.expressions import nested_literal, search_sorted
from namelink.operators.sizing import collect_bounded
from namelink.operators.skew import lookup_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Sources are weighted individually, so their cardinality should be low. Exceeding this limit raises an error.
MAX_SOURCES = 200_000

# Each source's documents and slots are ranked in 2^_RANGE_BITS range buckets to avoid skew from large sources.
_RANGE_BITS = 12

# Copies of a duplicate row are distributed across tasks in batches of this size.
_COPIES_PER_TASK = 1 << 16

_SOURCES_SCHEMA = pa.schema(
    {
        "name": "string",
        "source_no": "int32",
        "source_size": "int64",
        "target": "float64",
        "quota": "int64",
    }
)

_ROW_KEY_COLUMNS = ["key", "copy"]

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Iterable[float]]


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan that holds metadata only, without the document text.

    `sized` has one row per input row: (key, copy, source, size, source_size, target), where `copy` distinguishes
    duplicate rows. Each row of `spans`, (slot, slot_word, key, copy, epoch, first_word, n_words), assigns `n_words`
    words of a document, starting at `first_word`, to a slot at offset `slot_word`. All indices are zero-based.
    """

    sized: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return (doc_id, size, source_size, target, taken, source, first_slot) per input row. `taken` includes repeats."""
        usage_df = self.spans.groupBy(*_ROW_KEY_COLUMNS).agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        return self.sized.join(usage_df, _ROW_KEY_COLUMNS, "left").selectExpr(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            "nvl(taken, 0) AS taken",
            "source",
            "first_slot",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return one row per selected document and epoch, with its `epoch`, `taken` word count and slot `spans`.

        Rows with the same id, text and source all get their remaining columns from one of those rows.
        """
        span = F.struct("slot", "slot_word", "first_word", "n_words")
        usage_df = self.spans.groupBy(*_ROW_KEY_COLUMNS, "epoch").agg(
            F.sum("n_words").alias("taken"),
            F.sort_array(F.collect_list(span)).alias("spans"),
        )
        row = F.col("row")
        for field_name in ("epoch", "taken", "spans"):
            row = row.withField(field_name, F.col(field_name))
        joined_df = lookup_join(
            usage_df, deduplicate_documents(docs, "source"), "key", bulky=True
        )
        return joined_df.select(row.alias("row")).select("row.*")


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    scale: float = 1.0,
    max_repeats: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `scale` times the word count of `docs`, allocated per `source` by `compute_source_targets`.

    `weights` maps sources to weights, defaulting to 0. It may also be a function that takes the list of all sources,
    sorted by code point with nulls last, and returns their weights. Each source contributes its target, rounded to the
    nearest word, over at most `max_repeats` epochs, each reshuffled; its last block and document may be truncated.
    Null is treated as a regular source, texts with no words are never selected, and duplicate rows count as separate
    documents. The plan is deterministic for the same rows and `seed`, regardless of partitioning.
    """
    spark = docs.sparkSession
    sized_df = store(_compute_row_sizes(docs), "sizes")
    source_totals = collect_bounded(
        sized_df.groupBy("source").sum("size"), MAX_SOURCES, "list of sources"
    )
    sorted_totals = sorted(
        zip(*source_totals.to_pydict().values()),
        key=lambda entry: (entry[0] is None, entry[0]),
    )
    names = [name for name, _ in sorted_totals]
    sizes = [size for _, size in sorted_totals]
    source_weights = (
        weights(names)
        if callable(weights)
        else (weights.get(name, 0) for name in names)
    )
    targets = compute_source_targets(
        sizes, list(itertools.islice(source_weights, len(names))), scale, max_repeats
    )
    quotas = [round(target) for target in targets]
    sources_df = spark.createDataFrame(
        pa.table(
            [names, range(len(names)), sizes, targets, quotas], schema=_SOURCES_SCHEMA
        )
    )
    sized_df = sized_df.join(
        F.broadcast(sources_df), F.col("source").eqNullSafe(F.col("name"))
    )

    slots_df = schedule_blocks(spark, [-(-quota // block_words) for quota in quotas])
    spans_df = _blocks(sized_df, block_words, seed).join(
        slots_df, ["source_no", "block"]
    )
    return MixPlan(
        sized_df.select(*_ROW_KEY_COLUMNS, "source", "size", "source_size", "target"),
        spans_df.select(
            "slot", "slot_word", *_ROW_KEY_COLUMNS, "epoch", "first_word", "n_words"
        ),
    )


def compute_source_targets(
    sizes: list[int], weights: list[float], scale: float, max_repeats: int
) -> list[float]:
    """Allocate `scale * sum(sizes)` by weight, redistributing any excess over `max_repeats` times a source's size."""
    if len(weights) != len(sizes) or min([*weights, scale, max_repeats]) < 0:
        raise ValueError(
            "Every source needs a weight, and weights, scale and repeats must not be negative"
        )
    source_weights = {
        source: Fraction(weight) for source, weight in enumerate(weights) if weight
    }
    remaining_words = Fraction(scale) * sum(sizes)
    remaining_weight = sum(source_weights.values())
    targets = [0.0] * len(sizes)
    for source in sorted(
        source_weights, key=lambda source: sizes[source] / source_weights[source]
    ):
        target = min(
            remaining_words * source_weights[source] / remaining_weight,
            max_repeats * sizes[source],
        )
        targets[source] = float(target)
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - source_weights[source]
    return targets


def schedule_blocks(spark: SparkSession, n_blocks: list[int]) -> DataFrame:
    """Assign a slot to each of a source's `n_blocks[source_no]` blocks and return (slot, source_no, block).

    The slot count is rounded up to a power of two, which gives every source enough slots. A slot stays empty if its
    source has no blocks left, which only happens near the end of the schedule.
    """
    total_blocks = max(1, sum(n_blocks))
    n_bits = max(1, (total_blocks - 1).bit_length())
    bounds = [
        -(-(cumulative_blocks << n_bits) // total_blocks)
        for cumulative_blocks in itertools.accumulate(n_blocks)
    ]
    corput_point = F.conv(F.reverse(F.lpad(F.bin("slot"), n_bits, "0")), 2, 10).cast(
        "long"
    )
    slots_df = spark.range(1 << n_bits).toDF("slot")
    slots_df = slots_df.withColumn(
        "source_no",
        search_sorted(nested_literal(bounds, "array<long>"), len(bounds), corput_point),
    )
    bucketed_df = slots_df.withColumn(
        "range", F.shiftright("slot", max(0, n_bits - _RANGE_BITS))
    )
    ranked_df = _with_exclusive_running_total(bucketed_df, F.lit(1), ["slot"], "block")
    required_blocks = F.get(nested_literal(n_blocks, "array<long>"), "source_no")
    return ranked_df.filter(F.col("block") < required_blocks).select(
        "slot", "source_no", "block"
    )


def _compute_row_sizes(docs: DataFrame) -> DataFrame:
    """Return (key, copy, source, size) per row. Duplicates are numbered by count and explode to avoid a window."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    counts_df = docs.groupBy(
        document_key("source").alias("key"), "source", word_count.alias("size")
    ).count()
    batches_df = counts_df.withColumn(
        "first", F.expr(f"explode(sequence(0L, count - 1, {_COPIES_PER_TASK}L))")
    )
    copy_expr = f"explode(sequence(first, least(first + {_COPIES_PER_TASK}, count) - 1)) AS copy"
    return batches_df.repartition("key", "first").selectExpr(
        "key", copy_expr, "source", "size"
    )


def _blocks(sized_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Concatenate each source's documents in shuffled order, up to its quota, and split them at block boundaries."""
    epochs_df = sized_df.filter("size > 0 AND quota > 0").select(
        "source_no", *_ROW_KEY_COLUMNS, "size", "source_size", "quota"
    )
    epochs_df = epochs_df.withColumn(
        "epoch", F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
    )
    epochs_df = epochs_df.withColumn(
        "lot", F.xxhash64(*_ROW_KEY_COLUMNS, "epoch", F.lit(seed))
    )
    bucketed_df = epochs_df.withColumn(
        "range",
        F.shiftleft("epoch", _RANGE_BITS) + F.shiftright("lot", 64 - _RANGE_BITS),
    )
    return (
        _with_exclusive_running_total(
            bucketed_df, F.col("size"), ["lot", *_ROW_KEY_COLUMNS], "offset"
        )
        .filter("offset < quota")
        .withColumn("end", F.expr("least(offset + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(offset div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("begin", F.expr(f"greatest(offset, block * {block_words})"))
        .selectExpr(
            "source_no",
            "block",
            f"begin % {block_words} AS slot_word",
            *_ROW_KEY_COLUMNS,
            "epoch",
            "begin - offset AS first_word",
            f"least(end, (block + 1) * {block_words}) - begin AS n_words",
        )
    )


def _with_exclusive_running_total(
    df: DataFrame, amount: Column, order: list[str], output_col: str
) -> DataFrame:
    """Add the sum of `amount` over each source's preceding rows, by `range` then `order`, with one window per range."""
    bucket_keys = ["source_no", "range"]
    totals_df = df.groupBy(*bucket_keys).agg(F.sum(amount).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("range")
    ) - F.col("total")
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined_df = df.join(
        totals_df.select(*bucket_keys, bucket_offset.alias(output_col)), bucket_keys
    )
    return joined_df.withColumn(
        output_col, F.col(output_col) + F.sum(amount).over(running_window) - amount
    )
