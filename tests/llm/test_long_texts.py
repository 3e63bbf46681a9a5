"""Test that chunked processing of very long texts matches reference implementations and keeps memory usage low."""

import math
import re
import tracemalloc
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from namelink.llm.batches import CHUNK_BYTES, SpanHasher, long_span_hashes
from namelink.llm.hashed_text import N_FORM_FEATURES, TextFeatureHasher
from namelink.llm.pre_tokens import PreTokenizer
from namelink.llm.prefix_hashes import HASH_PARAMS, PrefixHasher
from namelink.llm.simhash import simhash
from namelink.llm.token_counts import count_tokens, tokenizer_path
from tests.llm.corpora import documents, prose

# Synthetic texts, built from fragments that exercise edge cases at chunk boundaries.
FRAGMENTS = [
    *"aaB7 \n\t'!\0é星😀　",
    "   ",
    "the ",
    "Wonderful",
    "NASA",
    "'ll",
    "'s",
    "<|endoftext|>",
    "x" * 40,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=80).map("".join)
BATCHES = st.lists(st.none() | TEXTS, min_size=1, max_size=4)
PIECE_BYTES = st.integers(1, 60)
N_FEATURES = 1 << 10


@cache
def cutter() -> PreTokenizer:
    return PreTokenizer(
        Path(tokenizer_path("byte_bpe_50k.json")).read_text(encoding="utf-8")
    )


def reference_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_words]), 42)
        for start in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_features(text: str, hasher: SpanHasher) -> dict[int, float]:
    def hash_to_bucket(token: bytes) -> int:
        hashes = hasher(
            np.frombuffer(token.lower(), np.uint8),
            np.array([0]),
            np.array([len(token)]),
        )
        return int(hashes[0]) % (N_FEATURES - N_FORM_FEATURES) + N_FORM_FEATURES

    def get_shape_id(token: bytes) -> int:
        patterns = (
            rb"[A-Z](.*[A-Z])?",
            rb"[^A-Za-z0-9\x80-\xff].*",
            rb"[a-z\x80-\xff].*",
            rb"[A-Z].*",
            rb"[0-9].*",
        )
        token_type = next(
            index
            for index, pattern in enumerate(patterns)
            if re.fullmatch(pattern, token)
        )
        return 3 * token_type + (len(token) > 1) + (len(token) > 4)

    tokens = re.findall(
        rb"[A-Za-z0-9\x80-\xff]+|[^\sA-Za-z0-9\x80-\xff]+", text.encode()
    )
    counts = Counter(map(hash_to_bucket, tokens))
    for count in list(counts.values()):
        counts[227 + min(int(math.log2(count)), 11)] += count
    counts.update(
        hash_to_bucket(token[:size])
        for token in tokens
        for size in (4, 5, 6, 7)
        if len(token) > size
    )
    counts.update(
        15 * get_shape_id(token) + get_shape_id(previous)
        for previous, token in zip(tokens, tokens[1:])
    )
    counts.update(
        224 + lag
        for lag in (1, 2)
        for a, b in zip(tokens, tokens[lag:])
        if a.lower() == b.lower()
    )
    return {
        feature: math.sqrt(count / len(tokens)) for feature, count in counts.items()
    }


def reference_span_hash(span: bytes) -> int:
    combined_hash = 0
    for prime, base in HASH_PARAMS:
        value = 0
        for byte in reversed(span):
            value = (value * base + byte + 1) % prime
        combined_hash = combined_hash << 31 | value
    return combined_hash


@settings(deadline=None, max_examples=300, database=None)
@given(TEXTS, st.integers(1, 5), PIECE_BYTES)
def test_chunked_simhash_matches_reference(text, shingle_words, chunk_bytes):
    assert simhash(
        text.encode(), shingle_words, chunk_bytes
    ) % 2**64 == reference_simhash(text.encode(), shingle_words)


@settings(deadline=None, max_examples=150, database=None)
@given(BATCHES, PIECE_BYTES | st.just(CHUNK_BYTES))
def test_chunked_features_match_reference(texts, chunk_bytes):
    rows, features, values = TextFeatureHasher(N_FEATURES, chunk_bytes)(
        pa.array(texts, pa.string())
    )
    hasher = SpanHasher()
    for row, text in enumerate(texts):
        expected = reference_features(text or "", hasher)
        assert features[rows == row].tolist() == sorted(expected)
        assert values[rows == row].tolist() == pytest.approx(
            [expected[feature] for feature in sorted(expected)]
        )


@settings(deadline=None, max_examples=300, database=None)
@given(BATCHES, PIECE_BYTES)
def test_pre_tokens_are_independent_of_chunk_size(texts, chunk_bytes):
    batch = pa.array(texts, pa.string())
    chunks, (pre_tokens, rows) = list(
        cutter().cut_in_pieces(batch, chunk_bytes)
    ), cutter().cut(batch)
    assert [
        token for tokens, _ in chunks for token in tokens.to_pylist()
    ] == pre_tokens.to_pylist()
    assert [row for _, row_indices in chunks for row in row_indices] == rows.tolist()


def test_span_hashes_are_correct_across_chunk_boundaries():
    text = prose(50_000, 1)
    data = text.encode()
    starts, lengths = np.array(
        [
            (0, len(data)),
            (len(data), 0),
            (3, 5),
            (8, 8),
            (CHUNK_BYTES - 3, CHUNK_BYTES + 9),
        ]
    ).T
    hashes = (
        PrefixHasher()
        .index(pa.array(["odd", None, text]))
        .hash(np.full(len(starts), 2), starts, lengths)
    )
    assert hashes.tolist() == [
        reference_span_hash(data[start : start + size])
        for start, size in zip(starts, lengths)
    ]
    spans = np.frombuffer(data, np.uint8), starts, starts + lengths
    assert long_span_hashes(*spans).tolist() == SpanHasher()(*spans).tolist()


def test_token_counts_are_correct_for_duplicate_multi_chunk_texts(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    text = prose(80_000, 2)
    rows = [(1, text), (1, text), (2, None), (3, "short"), (4, f"{text}<|endoftext|> ")]
    tokenizer = Tokenizer.from_file(path)
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert (
        sorted(
            count_tokens(documents(spark, rows), path)
            .select("doc_id", "n_tokens")
            .collect()
        )
        == expected
    )


OPERATIONS = {
    "simhash": lambda texts: simhash(texts.cast(pa.binary())[0].as_py(), 3),
    "prefix hashes": lambda texts: PrefixHasher().index(texts),
    "features": lambda texts: TextFeatureHasher(1 << 20)(texts),
    "pre-tokens": lambda texts: sum(
        len(rows) for _, rows in cutter().cut_in_pieces(texts)
    ),
}


@pytest.mark.parametrize(
    ("work", "gap"),
    [
        *((name, " ") for name in OPERATIONS),
        *((name, "") for name in OPERATIONS if name != "pre-tokens"),
    ],
)
def test_peak_memory_is_a_small_multiple_of_text_size(work, gap):
    texts = pa.array([prose(20_000, 3).replace(" ", gap) * 60])
    tracemalloc.start()
    try:
        OPERATIONS[work](texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * texts.nbytes


def test_tokens_differing_by_trailing_null_byte_are_not_counted_as_repeats():
    # Synthetic test input.
    text = "'\0a'll"
    _, features, _ = TextFeatureHasher(N_FEATURES)(pa.array([text]))
    assert features.tolist() == sorted(reference_features(text, SpanHasher()))
