"""Compute exact token counts for a byte-level BPE tokenizer without encoding whole documents.

These tokenizers first split text into pre-tokens (roughly words) and never merge across pre-token boundaries. Each
distinct pre-token in the corpus is therefore encoded once, and a document's count is the frequency-weighted sum of its
pre-tokens' token counts.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.batches import configure_arrow_batch_size, make_text_udf
from namelink.llm.documents import attach, document_key, store, text_or_empty
from namelink.llm.pre_tokens import PreTokenizer

# The most frequent pre-tokens are broadcast, up to this count and byte length. The rest use a shuffle join.
FREQUENT_PRE_TOKENS = 1 << 19
FREQUENT_MAX_BYTES = 32


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, n_frequent: int = FREQUENT_PRE_TOKENS
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each row, matching the `tokenizers` library with no tokens added.

    A special token that appears in the text counts as one token. Null and empty texts have zero bytes and tokens.
    Rows with the same id are counted separately. `tokenizer_file` is only needed on the driver. Very long texts are
    pre-tokenized in chunks, using a few times their size in memory, but a single pre-token is always encoded whole.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        pre_tokenizer = PreTokenizer(file.read())
    configure_arrow_batch_size(docs.sparkSession)
    vocabulary = store(_build_vocabulary(docs, pre_tokenizer), "vocabulary")
    token_counts = _sum_token_counts(
        _count_pre_tokens(docs, pre_tokenizer), vocabulary, n_frequent
    )
    doc_sizes = docs.select(
        document_key().alias("key"),
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
    )
    doc_stats = attach(doc_sizes, token_counts, key=F.col("key"))
    return doc_stats.select(
        "key.doc_id", "n_bytes", F.coalesce("n_tokens", F.lit(0)).alias("n_tokens")
    )


def _build_vocabulary(docs: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return each distinct `pre_token` with its corpus frequency `n` and its BPE token count `n_pieces`."""

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = [
                pre_tokens
                for pre_tokens, _ in pre_tokenizer.cut_in_pieces(batch["text"])
            ]
            pre_tokens, counts = (
                pa.chunked_array(chunks, pa.large_string()).value_counts().flatten()
            )
            yield pa.record_batch(
                {"pre_token": pre_tokens.cast(pa.string()), "n": counts}
            )

    count_pieces = make_text_udf(
        docs.sparkSession, pre_tokenizer.count_pieces, pa.int64()
    )
    batch_counts = docs.select("text").mapInArrow(
        count_per_batch, "pre_token string, n long"
    )
    return (
        batch_counts.groupBy("pre_token")
        .agg(F.sum("n").alias("n"))
        .withColumn("n_pieces", count_pieces("pre_token"))
    )


def _count_pre_tokens(docs: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return the count `n` of each `pre_token` per input row, with its key. `is_first` marks one entry per row."""

    def count_per_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            last_row_idx = -1
            for pre_tokens, parent_indices in pre_tokenizer.cut_in_pieces(
                batch["text"]
            ):
                encoded = pre_tokens.dictionary_encode()
                packed_keys, counts = np.unique(
                    parent_indices << 32 | encoded.indices.to_numpy(),
                    return_counts=True,
                )
                row_indices = packed_keys >> 32
                yield (
                    batch.select(["doc_id", "content"])
                    .take(row_indices)
                    .append_column(
                        "pre_token",
                        encoded.dictionary.cast(pa.string()).take(
                            packed_keys & 0xFFFFFFFF
                        ),
                    )
                    .append_column("n", pa.array(counts))
                    .append_column(
                        "is_first",
                        pa.array(np.diff(row_indices, prepend=last_row_idx) > 0),
                    )
                )
                last_row_idx = row_indices.max(initial=last_row_idx)

    keyed_docs = docs.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    return keyed_docs.mapInArrow(
        count_per_document,
        "doc_id long, content long, pre_token string, n long, is_first boolean",
    )


def _sum_token_counts(
    frequencies: DataFrame, vocabulary: DataFrame, n_frequent: int
) -> DataFrame:
    """Return (key, n_tokens). Frequent pre-tokens are aggregated map-side, so only rare ones are shuffled."""
    short_vocab = vocabulary.filter(F.octet_length("pre_token") <= FREQUENT_MAX_BYTES)
    frequent_vocab = short_vocab.filter(
        F.col("n") > _estimate_frequency_threshold(short_vocab, n_frequent)
    ).drop("n")
    # Duplicate rows share a key, so their combined total is divided by the number of copies.
    partial_counts = store(
        frequencies.join(F.broadcast(frequent_vocab), "pre_token", "left")
        .groupBy(
            "doc_id",
            "content",
            F.when(F.isnull("n_pieces"), F.col("pre_token")).alias("pre_token"),
        )
        .agg(
            F.expr("sum(n * nvl(n_pieces, 1)) AS n"),
            F.count_if("is_first").alias("n_copies"),
        ),
        "frequencies",
    )
    rare_counts = partial_counts.join(
        vocabulary.drop("n").hint("merge"), "pre_token"
    ).withColumn("n", F.expr("n * n_pieces"))
    return (
        partial_counts.filter("pre_token IS NULL")
        .unionByName(rare_counts.drop("n_pieces"))
        .groupBy("doc_id", "content")
        .agg(F.expr("sum(n) div sum(n_copies) AS n_tokens"))
        .select(F.struct("doc_id", "content").alias("key"), "n_tokens")
    )


def _estimate_frequency_threshold(vocabulary: DataFrame, n_frequent: int) -> int:
    """Return a frequency that at most `n_frequent` pre-tokens exceed, using a histogram with 16 bins per doubling."""
    histogram = vocabulary.groupBy(F.floor(F.log2("n") * 16)).agg(
        F.max("n").alias("top"), F.count("*").alias("size")
    )
    cumulative_count = 0
    for bin_max, bin_count in sorted(
        histogram.select("top", "size").collect(), reverse=True
    ):
        cumulative_count += bin_count
        if cumulative_count > n_frequent:
            return bin_max
    return 0
