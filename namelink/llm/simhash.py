"""Near-duplicate detection with SimHash: texts sharing most shingles have fingerprints close in Hamming distance."""

import itertools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.llm.batches import CHUNK_BYTES, make_text_udf
from namelink.llm.documents import deduplicate_documents, document_key, store
from namelink.llm.hamming_trie import SUBTREE_SIZE, find_hamming_edges
from namelink.operators.graph import connected_components
from namelink.operators.skew import lookup_join

_SEED = 42
_WORD_END_PATTERN = re.compile(rb"\s|\Z")


def simhash(text: bytes, shingle_words: int, chunk_bytes: int = CHUNK_BYTES) -> int:
    """Compute the signed 64-bit fingerprint of a UTF-8 text: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle is treated as one
    shingle, and a text with no words has fingerprint 0. Bits are counted in chunks, so even a very long text only
    needs working memory for about `chunk_bytes` of text plus its longest words.
    """
    bit_counts, n_shingles = 0, 0
    for shingles in _iter_shingles(text, shingle_words, chunk_bytes):
        hashes = np.frombuffer(
            b"".join(map(xxhash.xxh64_digest, shingles, itertools.repeat(_SEED))),
            np.uint8,
        )
        bits = np.unpackbits(hashes).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint32)
        n_shingles = n_shingles + len(bits)
    return int.from_bytes(
        np.packbits(bit_counts > n_shingles // 2).tobytes(), signed=True
    )


def _iter_shingles(
    text: bytes, shingle_words: int, chunk_bytes: int
) -> Iterator[Iterable[bytes]]:
    """For each chunk of the text, yield the shingles that end in that chunk."""
    words, n_words, start = [], 0, 0
    while start < len(text):
        stop = _WORD_END_PATTERN.search(text, start + chunk_bytes).start()
        chunk_words = text[start:stop].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        n_words, start = n_words + len(chunk_words), stop
    if n_words < shingle_words:
        yield [b" ".join(words)] if words else []


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    subtree_size: int = SUBTREE_SIZE,
) -> DataFrame:
    """Group near-duplicate documents and return (key, doc_id, fingerprint, component_id, is_first) for each row.

    Fingerprints within Hamming distance `max_distance` share an edge. `component_id` is the smallest id in the
    connected component, and is null only if all its ids are null. `is_first` marks the document with that id, with
    ties between texts broken deterministically. Null, empty and blank texts have fingerprint 0 and get no special
    handling. Only distinct fingerprints are searched, so exact duplicates add no search cost.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return pa.array([simhash(text, shingle_words) for text in contents], pa.int64())

    fingerprint = make_text_udf(docs.sparkSession, compute_fingerprints, pa.int64())(
        "text"
    )
    doc_fingerprints = store(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint")),
        "simhashes",
    )
    sort_key = F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key")
    fingerprint_groups = store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        "classes",
    )

    roots = connected_components(
        find_hamming_edges(
            fingerprint_groups.select("fingerprint"), max_distance, subtree_size
        )
    )
    with_roots = fingerprint_groups.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = store(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")), "classes"
    )
    canonical_keys = store(
        with_roots.groupBy("root").agg(F.min("first")["key"].alias("first")), "firsts"
    )
    canonical_by_fingerprint = lookup_join(
        with_roots.drop("first"), canonical_keys, "root"
    ).drop("root")
    return lookup_join(
        doc_fingerprints, canonical_by_fingerprint, "fingerprint"
    ).selectExpr(
        "key",
        "key.doc_id",
        "fingerprint",
        "first.doc_id AS component_id",
        "key = first AS is_first",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id, with all columns."""
    canonical_keys = (
        find_near_duplicate_groups(docs, shingle_words, max_distance)
        .filter("is_first")
        .select("key")
        .distinct()
    )
    # Use an inner join because Spark would push a semi-join below the deduplication step.
    return (
        deduplicate_documents(docs)
        .join(canonical_keys.hint("merge"), "key")
        .select("row.*")
    )
