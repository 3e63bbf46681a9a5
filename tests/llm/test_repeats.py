"""Tests for repeated passage removal against a brute-force sliding-window reference."""

import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest

from namelink.llm.batches import flatten_to_bytes
from namelink.llm.burrows_wheeler import (
    build_lcp_array,
    find_repeat_starts,
    build_suffix_array,
)
from namelink.llm.repeats import remove_repeats
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import assert_same_rows


def reference_span_removal(corpus: list[tuple], min_len: int) -> list[tuple]:
    """Return (doc_id, removed spans, remaining bytes) for each row."""
    texts = [(text or "").encode() for _, text in corpus]
    counts = Counter(
        text[start : start + min_len]
        for text in texts
        for start in range(len(text) - min_len + 1)
    )
    results = []
    for (doc_id, _), text in zip(corpus, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_len + 1):
            if counts[text[start : start + min_len]] > 1:
                removal_mask[start : start + min_len] = b"x" * min_len
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                remaining,
            )
        )
    return results


def assert_matches_reference(
    spark, corpus: list[tuple], min_len: int, **options
) -> None:
    output_rows = remove_repeats(
        documents(spark, corpus, "kept spans bytes start"), min_len, **options
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed_spans)), bytes(row.kept))
        for row in output_rows
    ]
    assert_same_rows(actual, reference_span_removal(corpus, min_len))


def test_suffix_array_and_capped_lcp_array_match_reference():
    rng = random.Random(0)
    for _ in range(100):
        text = bytes(rng.choices(b"\0\1\1\1\1\2\2", k=rng.randint(0, 80))) + b"\0"
        suffixes = [text[start:].partition(b"\0")[0] for start in range(len(text))]
        symbols, limit = np.frombuffer(text, np.uint8).astype(np.uint16), rng.randint(
            1, 9
        )
        order = build_suffix_array(symbols)
        assert order.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
        expected_lcp = [
            min(limit, len(commonprefix([suffixes[i], suffixes[j]])))
            for i, j in zip(order, order[1:])
        ]
        assert build_lcp_array(symbols[order - 1], limit).tolist() == [
            0,
            *expected_lcp,
            0,
        ]


def test_repeats_respect_string_boundaries_and_allow_any_byte():
    assert (
        find_repeat_starts(
            *flatten_to_bytes(pa.array([b"ab", b"cd", b"abcd", b""])), 3
        ).tolist()
        == []
    )
    assert find_repeat_starts(
        *flatten_to_bytes(pa.array([b"\0\xff\0", b"a\0\xff\0"])), 3
    ).tolist() == [0, 4]


def test_edge_case_rows_and_min_length_boundary(spark):
    passage = prose(200, 1).encode("ascii", "ignore").decode()
    corpus = [
        (1, f"<{passage[:399]}>"),
        (2, f"[{passage[:399]}]"),
        (3, f"<{passage[400:800]}>"),
        (4, f"[{passage[400:800]}]"),
        (5, "a" * 400),
        (6, "b" * 401),
        (7, "it " * 60_000),
        (8, f"{prose(100, 8)} | {prose(100, 8)}"),
        (9, f"{prose(100, 9)}é"),
        (10, f"{prose(100, 9)}è"),
        (11, prose(30_000, 9002)[2000:]),
        *make_edge_case_rows(prose(100, 2)),
    ]
    assert_matches_reference(spark, corpus, 400)


def test_skewed_anchors_are_split_without_missing_repeats(spark):
    rng = random.Random(1)

    def make_noise() -> str:
        return "".join(rng.choices("abé", k=rng.randint(0, 25)))

    passages = ["a common passage here", "shared words", "ab" * 9, ""]
    assert_matches_reference(
        spark,
        [
            (doc_id, make_noise() + rng.choice(passages) + make_noise())
            for doc_id in range(300)
        ],
        16,
        block_bytes=48,
    )


def test_empty_input_and_invalid_block_size(spark):
    assert_matches_reference(spark, [], 400)
    with pytest.raises(ValueError, match="twice the minimum length"):
        remove_repeats(documents(spark, []), 400, block_bytes=500)
