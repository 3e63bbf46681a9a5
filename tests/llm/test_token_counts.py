"""Tests for token counting, using the Hugging Face tokenizers library as the reference."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from namelink.llm.pre_tokens import PreTokenizer
from namelink.llm.token_counts import count_tokens, tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import assert_same_rows

FRAGMENTS = [
    *"''stdmlSa  \n\t1!é²😀\0\x1c\x85\xa0\u3000\U0001e4d0",
    "re",
    "ve",
    "ll",
    "<|endoftext|>",
    "<|endof",
]


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(count)]


def reference_token_counts(path: str, texts: list[str | None]) -> list[int]:
    return list(
        map(
            len,
            Tokenizer.from_file(path).encode_batch(
                [text or "" for text in texts], False, False
            ),
        )
    )


def test_pre_tokenization_matches_tokenizers_library(path):
    texts = make_edge_case_texts(4000)
    pre_tokenizer = PreTokenizer(Path(path).read_text("utf-8"))
    pre_tokens, row_ids = pre_tokenizer.cut(pa.array(texts))
    counts = np.bincount(
        row_ids, pre_tokenizer.count_pieces(pre_tokens).to_numpy(), len(texts)
    )
    assert counts.tolist() == reference_token_counts(path, texts)
    plain_texts = [text for text in texts if "<|endoftext|>" not in text]
    reference = Tokenizer.from_file(path).pre_tokenizer
    expected = [
        text[start:stop]
        for text in plain_texts
        for _, (start, stop) in reference.pre_tokenize_str(text)
    ]
    assert pre_tokenizer.cut(pa.array(plain_texts))[0].to_pylist() == expected


@pytest.mark.parametrize("n_frequent", [0, 50])
def test_edge_case_rows_with_few_or_no_broadcast_pre_tokens(spark, path, n_frequent):
    corpus = [
        *enumerate(make_edge_case_texts(100)),
        *make_edge_case_rows("It's over<|endoftext|> now"),
    ]
    counts = reference_token_counts(path, [text for _, text in corpus])
    expected = [
        (doc_id, len((text or "").encode()), count)
        for (doc_id, text), count in zip(corpus, counts)
    ]
    assert_same_rows(
        count_tokens(
            documents(spark, corpus, "n n_tokens pre_token"), path, n_frequent
        ),
        expected,
    )


def test_empty_input(spark, path):
    assert count_tokens(documents(spark, []), path).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="Only byte-level"):
        count_tokens(documents(spark, []), tokenizer_path("word_bpe_49k.json"))
