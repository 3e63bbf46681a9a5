"""Test prefix hashes against direct byte comparison."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql import functions as F

from namelink.llm.fingerprints import (
    CHECKPOINT_LENGTHS,
    add_common_extension,
    add_fingerprints,
    add_span_equality,
    compare_texts,
)
from namelink.llm.prefix_hashes import HASH_PARAMS
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.support import create_df


def places() -> tuple:
    return ("one", F.col("here")), ("other", F.col("there"))


@pytest.fixture(scope="module")
def questions(spark):
    rng = random.Random(0)

    def generate_text_and_offset() -> tuple[str, int]:
        return "".join(rng.choices("aaaaaab\0é", k=rng.randint(0, 30))), rng.randint(
            -1, 20
        )

    cases = [
        (*generate_text_and_offset(), *generate_text_and_offset(), rng.randint(-1, 5))
        for _ in range(600)
    ]
    cases += [
        (None, 0, "", 0, 0),
        ("a", None, "a", 0, None),
        ("x" * 300_000, 1, "x" * 300_000 + "y", 5, 299_995),
    ]
    return create_df(
        spark, "one string, here int, other string, there int, size int", cases
    )


def split_at_offset(text: str | None, offset: int | None) -> tuple[bytes, bytes] | None:
    content = (text or "").encode()
    return (
        (content[:offset][::-1], content[offset:])
        if offset is not None and 0 <= offset <= len(content)
        else None
    )


def test_common_extensions_in_both_directions(questions):
    forward_df = add_common_extension(questions, *places(), "ahead")
    for row in add_common_extension(
        forward_df, *places(), "behind", backward=True
    ).collect():
        splits = split_at_offset(row.one, row.here), split_at_offset(
            row.other, row.there
        )
        expected = (
            [len(commonprefix(pair)) for pair in zip(*splits)]
            if all(splits)
            else [None, None]
        )
        assert [row.behind, row.ahead] == expected


def test_span_equality(questions):
    for row in add_span_equality(questions, *places(), F.col("size")).collect():
        splits = split_at_offset(row.one, row.here), split_at_offset(
            row.other, row.there
        )
        assert row.spans_equal == (
            all(splits)
            and 0 <= row.size <= len(commonprefix([split[1] for split in splits]))
        )


def test_fingerprints_match_iff_texts_are_equal(spark):
    corpus = [(1, "a"), (2, "a\0"), (3, "\0a"), *make_edge_case_rows("a")]
    results = add_fingerprints(documents(spark, corpus, "fingerprint")).collect()
    pairs = {(row.text or "", row.fingerprint) for row in results}
    assert len(results) == len(corpus) and len(pairs) == len(dict(pairs)) == len(
        {value for _, value in pairs}
    )
    assert max(len(row.fingerprint) for row in results) < 700


def test_similarity_reflects_common_prefix_and_suffix(spark):
    text = prose(500, 1)
    half = len(text) // 2
    expected = {
        (text, text): (1, 1),
        (None, ""): (1, 1),
        (text, text[:half] + "#" * half): (0.38, 0.52),
        (text, text[half:]): (0.38, 0.52),
        (text, text[:half] + "#" + text[half:]): (0.78, 0.9999),
        (text, f"<{text}>"): (0, 0),
        (text, None): (0, 0),
        ("aa", "aaaa"): (0.5, 0.5),
    }
    for row in compare_texts(
        create_df(spark, "text string, copy string", expected), {"copy": "copy"}
    ).collect():
        low, high = expected[row.text, row.copy]
        assert low <= row.near_copy <= high


def test_handles_empty_input(spark):
    assert add_fingerprints(documents(spark, [])).collect() == []


def reference_fingerprint(text: bytes) -> str:
    def hash_bytes(part: bytes) -> str:
        high, low = (
            sum((byte + 1) * pow(base, i, p) for i, byte in enumerate(part)) % p
            for p, base in HASH_PARAMS
        )
        return f"{high << 31 | low:016x}"

    checkpoints = [size for size in CHECKPOINT_LENGTHS if size <= len(text)]
    prefixes = [text[:size] for size in checkpoints]
    suffixes = [text[-size:] for size in checkpoints]
    checkpoint_hashes = (
        "".join(hash_bytes(part)[-6:] for part in parts)
        for parts in (prefixes, suffixes)
    )
    return ":".join([str(len(text)), hash_bytes(text), *checkpoint_hashes])


def reference_similarity(left: bytes, right: bytes) -> float:
    match_lengths = len(commonprefix([left, right])), len(
        commonprefix([left[::-1], right[::-1]])
    )
    shared_bytes = sum(
        max(size for size in (0, *CHECKPOINT_LENGTHS) if size <= length)
        for length in match_lengths
    )
    return (
        1.0
        if left == right
        else min(shared_bytes, len(left), len(right)) / max(len(left), len(right))
    )


def test_fingerprints_and_similarity_match_reference(spark):
    rng = random.Random(5)
    texts = [prose(n_words, n_words) for n_words in range(60)]
    edit_spans = (
        (text, *sorted(rng.choices(range(len(text) + 1), k=2))) for text in texts
    )
    pairs = [
        (text, text[:start] + rng.choice(["", "#"]) + text[stop:])
        for text, start, stop in edit_spans
    ]
    for row in compare_texts(
        create_df(spark, "text string, copy string", pairs), {"edited": "copy"}
    ).collect():
        assert row.fingerprint == reference_fingerprint(row.text.encode())
        assert row.near_edited == pytest.approx(
            reference_similarity(row.text.encode(), row["copy"].encode())
        )
