"""Test benchmark decontamination against a dynamic programming edit distance reference."""

import random

import pytest

from namelink.llm.decontamination import (
    Matcher,
    find_leaks,
    infix_edit_distance,
    normalize_text,
)
from tests.llm.corpora import documents, make_edge_case_rows, get_physical_plan, prose
from tests.support import create_df

ITEMS = [(item_id, prose(12, item_id)) for item_id in range(6)]


def reference_edit_distance(pattern: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        previous_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    previous_row[j] + (pattern_char != text_char),
                    previous_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(text: str, n_edits: int, rng: random.Random) -> str:
    """Apply up to `n_edits` random character insertions, deletions or substitutions."""
    for _ in range(n_edits):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "a", "𠮷"])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def benchmark(spark, items):
    return create_df(spark, "item_id long, text string", items)


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            "".join(rng.choices("abc", k=rng.randint(min_length, 80)))
            for min_length in (1, 0)
        )
        assert infix_edit_distance(pattern, text) == reference_edit_distance(
            pattern, text
        )


def test_matcher_has_no_false_negatives_or_false_positives():
    rng = random.Random(1)
    items = [*ITEMS[:2], (7, "ab" * 20)]
    matcher = Matcher(items, 0.1, 20)
    match_counts = set()
    for seed in range(250):
        passage = add_typos(rng.choice(items)[1], rng.randint(0, 14), rng)
        text = (
            prose(rng.randint(0, 3), seed) + passage + prose(rng.randint(0, 3), -seed)
        )
        distances = [
            (item_id, reference_edit_distance(item, normalize_text(text)), len(item))
            for item_id, item in items
        ]
        expected = [
            (item_id, distance, size)
            for item_id, distance, size in distances
            if distance <= size // 10
        ]
        assert matcher.search(text) == expected
        match_counts.add(len(expected))
    assert match_counts >= {0, 1}


@pytest.mark.parametrize("block_chars", [10**6, 40])
def test_handles_edge_case_documents_and_items(spark, block_chars):
    leak = f"{ITEMS[1][1].upper().replace(' ', ' \n')} and {ITEMS[4][1][:20]}#{ITEMS[4][1][20:]}"
    items = [*ITEMS, ITEMS[1], (None, ITEMS[4][1]), (8, None), (9, " "), (10, "ka")]
    rows = make_edge_case_rows(leak)
    docs = documents(spark, rows, "leaks item_id")
    results = find_leaks(
        docs, benchmark(spark, items), block_chars=block_chars
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        expected = [(None, 1), (1, 0), (4, 1)] * (leak in (row.text or "")) + [
            (10, 0)
        ] * ("ka" in (row.text or ""))
        assert [match[:2] for match in row.leaks] == expected
        assert row.key == row.item_id == {"extra": 1}


def test_short_items_require_exact_match(spark):
    items = [(1, "What is 17 * 23?"), (2, "一个正方形的边长是五厘米，面积是多少？")]
    texts = [
        "So, what is 17 * 23? Think.",
        "What is 17 * 24?",
        f"问：{items[1][1]}答：",
    ]
    results = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    ).collect()
    assert [row.leaks for row in results] == [[(1, 0, 16)], [], [(2, 0, 19)]]


def test_multi_block_benchmark_scans_documents_twice(spark):
    rows_read = spark.sparkContext.accumulator(0)
    items = [(item_id, prose(12, item_id)) for item_id in range(60)]

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = create_df(spark, "doc_id long, text string", items)
    results = find_leaks(
        docs.mapInArrow(count_rows, docs.schema),
        benchmark(spark, items),
        block_chars=200,
    ).collect()
    assert {row.doc_id: row.leaks for row in results} == {
        item_id: [(item_id, 0, len(text))] for item_id, text in items
    }
    assert rows_read.value == 2 * len(items)


def test_handles_empty_inputs(spark):
    assert find_leaks(documents(spark, []), benchmark(spark, ITEMS)).collect() == []
    assert (
        find_leaks(documents(spark, ITEMS[:1]), benchmark(spark, [])).first().leaks
        == []
    )


def test_filtering_evaluates_udf_once_without_shuffle(spark):
    plan = get_physical_plan(
        find_leaks(documents(spark, ITEMS), benchmark(spark, ITEMS)).filter(
            "size(leaks) = 0"
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
