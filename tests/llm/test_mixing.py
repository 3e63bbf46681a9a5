"""Test that source mixing meets its targets exactly, fills blocks and interleaves sources evenly."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from namelink.llm import mixing
from namelink.llm.mixing import mix_sources, schedule_blocks, compute_source_targets
from tests.llm.corpora import count_text_shuffles, make_edge_case_rows, prose
from tests.support import assert_same_rows, create_df, rows

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = {"hot": 1, "small": 5, "wordless": 1, None: 2}
BLOCK = 64


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 150 + ["small"] * 5 + ["unwanted"] * 5
    regular_rows = [
        (doc_id, prose(rng.randint(1, 400), doc_id), source)
        for doc_id, source in enumerate(sources)
    ]
    return [
        *regular_rows,
        (500, " ", "wordless"),
        *((*row, None) for row in make_edge_case_rows("three more words")),
    ]


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return create_df(spark, SCHEMA, corpus).withColumns(
        dict.fromkeys(["size", "key", "epoch", "row_no"], F.lit("extra"))
    )


@pytest.fixture(scope="module")
def mix(docs):
    return mix_sources(docs, WEIGHTS, scale=1.2, max_repeats=2, block_words=BLOCK)


@pytest.fixture(scope="module")
def usage(mix):
    return mix.usage().collect()


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    assert compute_source_targets([10, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx(
        [20, 295 / 3, 590 / 3]
    )
    assert compute_source_targets([10, 100, 50], [3, 1, 2], 1.5, 2) == [20, 120, 100]
    assert compute_source_targets([10, 0, 50], [1, 1, 0], 5, 2) == [20, 0, 0]
    with pytest.raises(ValueError, match="negative"):
        compute_source_targets([1], [-1], 1, 1)


def test_schedule_approximates_source_proportions_throughout(spark):
    n_blocks = [5000, 0, 1, 1500, 3200]
    slots = sorted(rows(schedule_blocks(spark, n_blocks)))
    block_counts = Counter()
    for index, (slot, source, block) in enumerate(slots):
        assert (
            block == block_counts[source]
            and abs(block - slot * n_blocks[source] / sum(n_blocks)) < 6
        )
        assert slot == index or index > 0.99 * len(slots)
        block_counts[source] += 1
    assert [block_counts[source] for source in range(len(n_blocks))] == n_blocks


def test_each_source_meets_its_target(usage, corpus):
    expected = [
        (doc_id, len((text or "").split()), source) for doc_id, text, source in corpus
    ]
    assert_same_rows([(row.doc_id, row.size, row.source) for row in usage], expected)
    targets = {row.source: row.target for row in usage}
    for source, target in targets.items():
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
    assert all(
        row.taken <= (1 if row.source == "hot" else 2) * row.size for row in usage
    )
    assert all(row.taken == 2 * row.size for row in usage if row.source == "small")
    assert (
        targets[None] == pytest.approx(2 * targets["hot"])
        and targets["unwanted"] == targets["wordless"] == 0
    )
    assert sum(targets.values()) == pytest.approx(1.2 * sum(row.size for row in usage))


def test_spans_have_no_gaps_or_overlaps_within_documents_and_slots(mix, docs, usage):
    slots = defaultdict(list)
    mixed_rows = mix.documents(docs).collect()
    for doc in mixed_rows:
        words = [
            word
            for span in doc.spans
            for word in range(span.first_word, span.first_word + span.n_words)
        ]
        assert (
            words == list(range(doc.taken))
            and doc.taken <= len(doc.text.split())
            and doc.size == "extra"
        )
        for span in doc.spans:
            slots[span.slot] += range(span.slot_word, span.slot_word + span.n_words)
    assert sum(doc.taken for doc in mixed_rows) == sum(row.taken for row in usage)
    assert all(sorted(words) == list(range(len(words))) for words in slots.values())
    assert sum(len(words) != BLOCK for words in slots.values()) <= 3


def test_mix_is_independent_of_partitioning(docs, usage):
    repartitioned_mix = mix_sources(
        docs.repartition(3), WEIGHTS, scale=1.2, max_repeats=2, block_words=BLOCK
    )
    assert_same_rows(repartitioned_mix.usage(), map(tuple, usage))


def test_texts_are_shuffled_once_and_never_broadcast(mix, docs):
    assert count_text_shuffles(mix.documents(docs)) == 1


def test_heavily_duplicated_row_is_evenly_distributed_in_output_order(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(mixing, "_COPIES_PER_TASK", 7)
    docs = create_df(
        spark, SCHEMA, [(max(i, 0), "two words", "hot") for i in range(-99, 201)]
    )
    mixed_rows = mix_sources(docs, WEIGHTS, block_words=2).documents(docs).collect()
    ordered_ids = [doc.doc_id for doc in sorted(mixed_rows, key=lambda doc: doc.spans)]
    assert Counter(ordered_ids) == Counter(row.doc_id for row in docs.collect())
    assert all(
        20 < ordered_ids[start : start + 100].count(0) < 47 for start in (0, 100, 200)
    )


def test_handles_empty_input(spark):
    assert mix_sources(create_df(spark, SCHEMA, []), WEIGHTS).usage().collect() == []


@pytest.mark.parametrize("n_blocks", [[5, 0, 37, 1, 20], [64, 64], [1]])
def test_schedule_matches_van_der_corput_reference(spark, n_blocks):
    block_sources = [
        source for source, count in enumerate(n_blocks) for _ in range(count)
    ]
    block_counts, expected, slot = Counter(), [], 0
    while len(expected) < len(block_sources):
        point = sum(
            int(bit) / 2**position
            for position, bit in enumerate(reversed(f"{slot:b}"), 1)
        )
        source = block_sources[int(point * len(block_sources))]
        if block_counts[source] < n_blocks[source]:
            expected.append((slot, source, block_counts[source]))
            block_counts[source] += 1
        slot += 1
    assert_same_rows(schedule_blocks(spark, n_blocks), expected)
