"""Detect benchmark contamination in documents with exact and fuzzy matching.

An item that allows k edits is split into k + 1 segments, so any match must contain at least one of them unchanged. All
segments are searched for in a single pass over the text, and Myers' bit-parallel algorithm computes the edit distance
around each hit.
"""

import functools
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from namelink.llm.batches import rows_to_batches, batches_to_rows, make_text_udf
from namelink.llm.documents import attach, document_key, store, with_struct_fields
from namelink.llm.shared_files import resolve_filesystem
from namelink.sources import storage

# Approximate amount of benchmark text a task holds in memory at once. Larger benchmarks are processed block by block.
BLOCK_CHARS = 2_000_000

# Each task buffers this much of the corpus and matches it against every block, to amortize the per-block setup cost.
_PILE_BYTES, _ROW_BYTES = 32 << 20, 300

_LEAK_TYPE = pa.struct(
    [("item_id", pa.int64()), ("distance", pa.int32()), ("n_chars", pa.int32())]
)
_LEAKS_TYPE = pa.list_(_LEAK_TYPE)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_fuzzy_chars: int = 20,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add `leaks`: the sorted (item_id, distance, n_chars) of the `benchmark` items (item_id, text) found in each text.

    Texts are lowercased and whitespace is collapsed before matching. An item of `n_chars` characters matches if some
    substring is within a Levenshtein distance of `error_rate` * `n_chars`; `distance` is the minimum over all
    substrings. Items shorter than `min_fuzzy_chars` must match exactly. Very short items will match by chance, so
    filter on `n_chars` if the benchmark has any. Null and blank items never match, and benchmark rows are
    deduplicated. A null text or an empty benchmark yields an empty list.

    The texts are scanned once if the benchmark fits in a single block, and twice otherwise.
    """
    if not 0 <= error_rate <= 0.25:
        raise ValueError("The error rate must lie between 0 and 0.25")
    make_matcher = functools.partial(
        Matcher, error_rate=error_rate, min_fuzzy_chars=min_fuzzy_chars
    )
    items = (
        benchmark.select(F.col("item_id").cast("long"), "text")
        .where(F.col("text").isNotNull())
        .distinct()
    )
    n_blocks = (
        items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
        // block_chars
        + 1
    )
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), n_blocks))

    first_matcher = make_matcher(
        [row[:2] for row in items.where("block = 0").collect()]
    )
    leaks = make_text_udf(docs.sparkSession, first_matcher.search_all, _LEAKS_TYPE)(
        "text"
    )
    if n_blocks > 1:
        docs = attach(
            docs, _find_leaks_by_block(docs, items.where("block > 0"), make_matcher)
        )
        leaks = F.sort_array(F.array_union(leaks, F.coalesce("leaks", F.array())))
    return with_struct_fields(docs, F.struct(leaks.alias("leaks")), ["leaks"])


def _find_leaks_by_block(
    docs: DataFrame, items: DataFrame, make_matcher: Callable[[list], "Matcher"]
) -> DataFrame:
    """Return (key, leaks) in a single scan. Each task reads the benchmark blocks one at a time from shared storage."""
    spark = docs.sparkSession
    texts = docs.where("text != ''").select(document_key().alias("key"), "text")
    location = storage.qualify_path(spark, storage.scratch_path(spark, "benchmark"))
    items.repartition("block").write.parquet(location, partitionBy="block")
    blocks = [
        name
        for name in storage.list_folder(spark, location)
        if name.startswith("block=")
    ]
    key_field = pa.field("key", to_arrow_type(texts.schema["key"].dataType))
    input_schema = pa.schema([key_field, ("text", pa.large_string())])
    schema = pa.schema([key_field, ("leak", _LEAK_TYPE)])

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        fs, base_path = resolve_filesystem(location)
        for batch in rows_to_batches(
            batches_to_rows(batches),
            input_schema,
            lambda row: _ROW_BYTES + len(row[1]),
            _PILE_BYTES,
        ):
            for block in blocks:
                block_items = pq.read_table(
                    f"{base_path}/{block}", columns=["item_id", "text"], filesystem=fs
                )
                matcher = make_matcher(list(batches_to_rows(block_items.to_batches())))
                yield from (
                    (key, leak)
                    for key, text in batches_to_rows([batch])
                    for leak in matcher.search(text)
                )

    matches = texts.mapInArrow(
        lambda batches: rows_to_batches(search_partition(batches), schema),
        from_arrow_schema(schema),
    )
    return (
        store(matches, "leaks").groupBy("key").agg(F.collect_set("leak").alias("leaks"))
    )


def normalize_text(text: str) -> str:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space."""
    return " ".join(text.lower().split())


@dataclass
class _BenchmarkItem:
    item_id: int | None
    text: str
    budget: int

    def pieces(self, count: int) -> list[tuple[int, str]]:
        """Split the text into `count` segments of nearly equal length, returned as (offset, segment) pairs."""
        boundaries = [len(self.text) * i // count for i in range(count + 1)]
        return [
            (start, self.text[start:stop])
            for start, stop in zip(boundaries, boundaries[1:])
        ]

    @functools.cached_property
    def half_pieces(self) -> list[str]:
        return [segment for _, segment in self.pieces(2 * self.budget + 2)]

    def may_be_in(self, window: str) -> bool:
        """Prefilter a window cheaply. There are no false negatives, as each edit breaks at most one half segment."""
        return sum(map(window.__contains__, self.half_pieces)) >= self.budget + 2

    def windows(self, text: str, starts: set[int]) -> Iterator[str]:
        """Yield the windows of `text` that could contain a match, given its candidate starts. Overlaps are merged."""
        sorted_starts = sorted(starts)
        max_length = len(self.text) + self.budget
        first_start = sorted_starts[0]
        for start, next_start in zip(sorted_starts, [*sorted_starts[1:], None]):
            if next_start is None or next_start - self.budget > start + max_length:
                yield text[max(0, first_start - self.budget) : start + max_length]
                first_start = next_start


class Matcher:
    """Searches texts for one block of benchmark items."""

    def __init__(
        self,
        items: list[tuple[int | None, str]],
        error_rate: float,
        min_fuzzy_chars: int,
    ):
        normalized = [(item_id, normalize_text(text)) for item_id, text in items]
        self._items = [
            _BenchmarkItem(
                item_id,
                text,
                int(len(text) * error_rate) if len(text) >= min_fuzzy_chars else 0,
            )
            for item_id, text in normalized
            if text
        ]
        self._automaton = None

    def search_all(self, texts: pa.Array) -> pa.Array:
        """Return the list of leaks for each text."""
        return pa.array(
            [self.search(text or "") for text in texts.to_pylist()], _LEAKS_TYPE
        )

    def search(self, text: str) -> list[tuple[int | None, int, int]]:
        """Return (item_id, distance, n_chars) for each benchmark item found in `text`."""
        if not self._items:
            return []
        text = normalize_text(text)
        starts_by_item = defaultdict(set)
        for end_index, postings in self._pieces().iter(text):
            for item_index, end_offset in postings:
                starts_by_item[item_index].add(end_index - end_offset)
        leaks = set()
        for item_index, starts in starts_by_item.items():
            item = self._items[item_index]
            windows = filter(item.may_be_in, item.windows(text, starts))
            distance = min(
                (infix_edit_distance(item.text, window) for window in windows),
                default=item.budget + 1,
            )
            if distance <= item.budget:
                leaks.add((item.item_id, distance, len(item.text)))
        return sorted(leaks, key=lambda leak: (leak[0] is not None, leak))

    def _pieces(self):
        """Lazily build the Aho-Corasick automaton mapping each segment to (item index, last character offset) pairs."""
        if self._automaton is None:
            import ahocorasick

            postings_by_segment = defaultdict(list)
            for item_index, item in enumerate(self._items):
                for offset, segment in item.pieces(item.budget + 1):
                    postings_by_segment[segment].append(
                        (item_index, offset + len(segment) - 1)
                    )
            self._automaton = ahocorasick.Automaton()
            for segment, postings in postings_by_segment.items():
                self._automaton.add_word(segment, postings)
            self._automaton.make_automaton()
        return self._automaton


def infix_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text`.

    Uses Myers' (1999) bit-parallel algorithm. Each column of the distance matrix is encoded as two bit vectors that
    mark the rows with positive and negative vertical deltas.
    """
    char_masks = defaultdict(int)
    for row, char in enumerate(pattern):
        char_masks[char] |= 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for char in text:
        match_mask = char_masks[char] | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        if horiz_pos & last_bit:
            distance += 1
        elif horiz_neg & last_bit:
            distance -= 1
            min_distance = min(min_distance, distance)
        horiz_pos <<= 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return min_distance
