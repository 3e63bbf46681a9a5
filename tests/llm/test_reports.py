"""Integration tests for the built-in reports and the corpus pipeline, using the smallest sample dataset."""

import hashlib
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from namelink.llm import queries
from namelink.llm.documents import read_table, store
from namelink.llm.token_counts import tokenizer_path
from tests.llm.corpora import documents, make_edge_case_rows, prose
from tests.llm.test_licenses import reference_phrase_matches
from tests.llm.test_repeats import reference_span_removal
from tests.llm.test_simhash import reference_components
from tests.llm.test_token_counts import reference_token_counts
from tests.support import assert_same_rows, create_df, rows

SECRET_PATTERN = re.compile(r'(?i)(token = "|password=)[0-9a-f]{16}')


@pytest.fixture(scope="module")
def folder(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.001"))


def table(folder: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    return dict(table(folder, "documents", "doc_id", "text"))


@pytest.fixture(scope="module")
def contaminated(folder, texts) -> set[int]:
    benchmark_items = table(folder, "benchmark", "text")
    return {
        doc_id
        for doc_id, text in texts.items()
        if any(item in text for (item,) in benchmark_items)
    }


def test_secret_report(spark, folder, texts):
    report = queries.secret_report(spark, folder).collect()
    expected = {
        doc_id: len(SECRET_PATTERN.findall(text)) for doc_id, text in texts.items()
    }
    assert {row.doc_id: row.n_secrets for row in report} == expected
    assert not any(SECRET_PATTERN.search(row.text) for row in report)


def test_benchmark_leaks(spark, folder, contaminated):
    assert {
        row.doc_id
        for row in queries.benchmark_leaks(spark, folder).collect()
        if row.contaminated
    } == contaminated


def test_simhash_groups(spark, folder, texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_components(
            list(texts.items())
        )
    ]
    assert_same_rows(queries.simhash_groups(spark, folder), expected)


def test_pseudonymized_documents(spark, folder, texts):
    pii_pattern = re.compile(r"\S+@\S+\.com|\(\d{3}\) 555-\d{4}|(?:\d+\.){3}\d+")
    for row in queries.pseudonymized_documents(spark, folder).collect():
        assert not any(
            value in row.text for value in pii_pattern.findall(texts[row.doc_id])
        )
        assert (row.text == texts[row.doc_id]) == (row.n_pii == 0)


def test_license_report(spark, folder, texts):
    for row in queries.license_report(spark, folder).collect():
        n_words, matches = reference_phrase_matches(texts[row.doc_id])
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


def test_repeated_passages(spark, folder, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        + (bool(spans), remaining.decode(errors="replace"))
        for doc_id, spans, remaining in reference_span_removal(list(texts.items()), 400)
    ]
    assert_same_rows(queries.repeated_passages(spark, folder), expected)


def test_source_mix(spark, folder):
    per_source_df = (
        queries.source_mix(spark, folder)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    _, sizes, targets, sampled_sizes = zip(*sorted(rows(per_source_df)))
    rates = [target / (3, 1, 2)[i % 3] for i, target in enumerate(targets)]
    assert sum(targets) == pytest.approx(
        1.5 * sum(sizes)
    ) and sampled_sizes == pytest.approx(targets, abs=0.5)
    for rate, target, size in zip(rates, targets, sizes):
        assert rate == pytest.approx(max(rates)) or target == 2 * size


def test_token_report(spark, folder, texts):
    counts = reference_token_counts(
        tokenizer_path(queries.TOKENIZER_FILE), list(texts.values())
    )
    expected = [
        (doc_id, len(text.encode()), n, n > 512)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert_same_rows(queries.token_report(spark, folder), expected)


def test_quality_grades(spark, folder):
    keep_by_id = {
        row.doc_id: row.keep for row in queries.quality_grades(spark, folder).collect()
    }
    labels = table(folder, "labels", "doc_id", "quality", "toxic")
    assert all(
        keep_by_id[doc_id] == quality for doc_id, quality, toxic in labels if not toxic
    )


def test_pipeline_stages_transform_sample_with_edge_case_rows(
    spark, folder, texts, contaminated
):
    sample_df = read_table(spark, folder, "documents")
    good_ids = [
        doc_id
        for doc_id, *flags in table(folder, "labels", "doc_id", "quality", "toxic")
        if flags == [1, 0]
    ]
    clean_texts = [texts[doc_id] for doc_id in good_ids if doc_id not in contaminated]
    # This is a fake password.
    long_text = " ".join([*clean_texts, "password=c41f8e02b97d6a35e1"])
    edge_rows = [(None, long_text, None, None, None)] * 2 + [
        (1000, None, None, None, None),
        (1001, "", "en", "src0", 0),
    ]
    docs = sample_df.union(create_df(spark, sample_df.schema.toDDL(), edge_rows))
    docs = docs.withColumns(
        dict.fromkeys(
            ["keep", "leaks", "secrets", "original", "key", "a.b"], F.lit("extra")
        )
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, folder), name)
        stage_outputs.append(docs.collect())
    graded, deduplicated, decontaminated, scrubbed, mixed = stage_outputs

    assert {row.doc_id for row in graded} >= {*good_ids, None} and all(
        row.text for row in graded
    )
    component_ids = {
        component_id
        for _, _, component_id in reference_components([row[:2] for row in graded])
    }
    assert_same_rows(
        [row[:1] for row in deduplicated],
        [(component_id,) for component_id in component_ids],
    )
    assert (
        {row.doc_id for row in decontaminated}
        == component_ids - contaminated
        != component_ids
    )
    assert len(scrubbed) == len(decontaminated)
    assert all(
        row.n_chars == len(row.text) and not SECRET_PATTERN.search(row.text)
        for row in scrubbed
    )
    n_words = sum(len(row.text.split()) for row in scrubbed)
    assert sum(row.taken for row in mixed) == pytest.approx(1.5 * n_words, abs=11)
    assert {row[5:11] for row in mixed} == {("extra",) * 6}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stage_handles_edge_case_rows_in_isolation(
    spark, folder, name, stage
):
    # This is a fake password.
    secret, (item,) = "c41f8e02b97d6a35e1", table(folder, "benchmark", "text")[0]
    edge_rows = [
        *make_edge_case_rows(f"{item} password={secret}"),
        *[(7, prose(40, 7))] * 2,
    ]
    docs = documents(spark, edge_rows, "original leaks secrets").selectExpr(
        "*", "string(NULL) AS source", "0 AS n_chars"
    )
    result_df = stage(spark, docs, folder)
    if name == "source_mixing":
        n_words = sum(len((text or "").split()) for _, text in edge_rows)
        assert sum(row.taken for row in result_df.collect()) == pytest.approx(
            1.5 * n_words, abs=1
        )
        return
    assert result_df.columns == docs.columns
    if name == "simhash_near_dedup":
        assert sorted(
            (text or "").strip() for _, text in rows(result_df.select("doc_id", "text"))
        ) == sorted({(text or "").strip() for _, text in edge_rows})
    elif name == "benchmark_decontamination":
        assert_same_rows(
            result_df.select("doc_id", "text"),
            [row for row in edge_rows if item not in (row[1] or "")],
        )
    else:
        expected = [
            (doc_id, text and text.replace(secret, "[REDACTED]"))
            for doc_id, text in edge_rows
        ]
        assert_same_rows(result_df.select("doc_id", "text"), expected)


def test_pipeline_handles_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{folder}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
