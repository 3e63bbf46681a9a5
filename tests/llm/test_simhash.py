"""Tests for SimHash near-duplicate grouping against a brute-force pairwise reference."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from namelink.llm.hamming_trie import find_paths_within_distance, find_hamming_edges
from namelink.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpora import documents, count_text_shuffles, make_edge_case_rows, prose
from tests.support import assert_same_rows, create_df, rows


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(hashes, distance: int) -> list[tuple]:
    return [
        pair
        for pair in itertools.combinations(hashes, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= distance
    ]


def reference_components(corpus: list[tuple]) -> list[tuple]:
    """Return (doc_id, unsigned fingerprint, component_id) for each row."""
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in corpus]
    fingerprints = {fp for _, fp in hashed_rows}
    components = find_connected_components(fingerprints, close_pairs(fingerprints, 2))
    rows_with_id = [(doc_id, fp) for doc_id, fp in hashed_rows if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in hashed_rows
    ]


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    """Return signed fingerprints: chains of near neighbors, plus a dense cluster sharing the upper 56 bits."""
    rng = random.Random(0)
    fingerprints = set(range(0, 256, 5))
    for _ in range(25):
        fp = rng.getrandbits(64)
        for _ in range(10):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(fp - 2**63)
    return sorted(fingerprints)


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "two WORDS",
        "a b c d",
        "Ünï\xa0code\x1c\u212a \x0b x\x85y z z",
        prose(200, 1),
    ],
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode(), 3) % 2**64 == reference_simhash(text)


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert (
        simhash(b"A b\tc", 3)
        == spark.range(1).select(F.xxhash64(F.lit("a b c"))).first()[0]
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 5])
def test_trie_search_finds_each_pair_within_total_and_prefix_distance_once(
    clustered, distance
):
    paths = np.array(clustered)
    actual = np.concatenate(
        list(find_paths_within_distance(paths, paths[:0], 0, 0, distance))
    ).view(np.int64)
    pairs = close_pairs(clustered, distance)
    expected = [
        (a, b) for a, b in pairs if ((a ^ b) % 2**64 >> 32).bit_count() <= distance // 2
    ]
    assert sorted(map(tuple, np.sort(actual).tolist())) == expected


def test_splitting_oversized_subtrees_preserves_connected_components(spark, clustered):
    hashes = [fp for fp in clustered if not 0 <= fp < 256] + [
        i << 50 for i in range(0, 200, 3)
    ]
    edges = rows(
        find_hamming_edges(
            create_df(spark, "fingerprint long", hashes), 3, subtree_size=40
        )
    )
    assert find_connected_components(hashes, edges) == find_connected_components(
        hashes, close_pairs(hashes, 3)
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    base_text = prose(3000, 1)
    corpus = [
        *((doc_id, f"{base_text} {prose(2, doc_id)}") for doc_id in range(8)),
        *make_edge_case_rows(prose(50, 2)),
    ]
    docs = documents(spark, corpus, "fingerprint first root")
    expected = reference_components(corpus)
    actual = rows(
        find_near_duplicate_groups(docs).select("doc_id", "fingerprint", "component_id")
    )
    assert_same_rows(
        [(doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual],
        expected,
    )
    assert len({fp for _, fp, component_id in expected if component_id == 0}) > 1

    deduplicated_df = drop_near_duplicates(docs)
    expected_ids = [
        *{component_id for _, _, component_id in expected[:8]},
        -(2**63),
        9002,
        9003,
        9003,
        None,
    ]
    assert (
        deduplicated_df.columns == docs.columns
        and count_text_shuffles(deduplicated_df) == 1
    )
    assert_same_rows(
        deduplicated_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
