"""End-to-end job tests on the synthetic edge-case tables: persisted output, failure recovery and idempotency."""

import logging
import shutil
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from namelink import cli
from namelink.operators import registry_changes
from namelink.operators.linking import link_nearest
from namelink.plans import full_lexicon, linkage, quarantine, relinking, term_model
from namelink.plans.resources import Resources
from namelink.plans.resumable import run_linkage
from namelink.plans.upkeep import StoredMatches
from namelink.queries import jobs
from namelink.sources import catalog, dictionary_files, tables, text_files
from namelink.sources.feature_tables import open_features, store_features
from namelink.workspace import Workspace
from tests.support import PlainSql, assert_same_rows, rows


@pytest.fixture(scope="module")
def odd(spark, odd_dir) -> Workspace:
    return Workspace.of(spark, odd_dir)


@pytest.fixture(scope="module")
def plain(odd_dir) -> PlainSql:
    return PlainSql.of(odd_dir)


@pytest.fixture(scope="module")
def base(odd, tmp_path_factory) -> Path:
    """Create a base directory with dictionaries and a corpus, but no trained model."""
    base_dir = tmp_path_factory.mktemp("base")
    resources = Resources.in_folder(str(base_dir))
    dictionary_files.write_lexicon(odd.table(tables.LEXICON), resources.lexicon)
    dictionary_files.write_gazetteer(odd.table(tables.GAZETTEER), resources.gazetteer)
    dictionary_files.write_suffixes(odd.table(tables.SUFFIXES), resources.suffixes)
    text_files.write_corpus(odd.table(tables.CORPUS), resources.corpus)
    return base_dir


def run_cli(spark, *args) -> None:
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_separate_cli_commands_with_threshold_and_candidate_limit(
    spark, odd_dir, base, plain
):
    registry, patents = (
        tables.table_path(odd_dir, name) for name in (tables.REGISTRY, tables.PATENTS)
    )
    run_cli(
        spark,
        f"--view=registry={registry}",
        "vectorize-registry",
        "registry",
        "registered",
        "--resources",
        base,
    )
    run_cli(
        spark,
        f"--view=patents={patents}",
        "vectorize-assignees",
        "patents",
        "filing",
        "--resources",
        base,
    )
    run_cli(
        spark,
        "match",
        "filing",
        "registered",
        "matches",
        "--threshold",
        0.6,
        "--candidates",
        2,
    )
    assert all(file.endswith(".orc") for file in spark.table("filing").inputFiles())
    expected = plain.relation("close_pairs").filter(
        "cosine > 0.6 AND candidate_rank <= 2 AND clash IS NULL"
    )
    assert_same_rows(
        spark.table("matches"),
        expected.select("patent_company, industry_company, sim").fetchall(),
    )

    session_args = (
        "--local=1",
        f"--warehouse={spark.conf.get('spark.sql.warehouse.dir')}",
    )
    command = (
        sys.executable,
        "-m",
        "namelink",
        *session_args,
        "match",
        "filing",
        "registered",
        "later.matches",
    )
    subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        check=True,
        capture_output=True,
        timeout=600,
    )
    assert_same_rows(
        catalog.open_table(spark, "later.matches").rows,
        plain.rows("match_feature_tables"),
    )


@pytest.fixture(scope="module")
def updated(odd, tmp_path_factory):
    """Return a featurizer whose model has been updated with names from the change feed."""
    path = str(tmp_path_factory.mktemp("model"))
    term_model.fit_model(odd.corpus, odd.segmenter, path)
    new_documents = registry_changes.new_name_documents(odd.table(tables.CHANGES))
    return replace(
        odd.featurizer,
        model=term_model.add_documents(new_documents, odd.segmenter, path),
    )


def test_relinking_equals_full_recompute_with_updated_model(spark, odd, updated):
    expected = link_nearest(*updated.store(odd.assignees.names, odd.registry.names))
    assert_same_rows(
        jobs.relink_after_model_update(spark, odd.data_dir), rows(expected)
    )


def test_rejects_model_mismatch_until_interrupted_refresh_completes(
    spark, odd, updated, monkeypatch
):
    store_features(odd.registry.features, "old")
    current_files = store_features(
        updated.featurize(odd.assignees.names), "new"
    ).inputFiles()
    with pytest.raises(ValueError, match="different term models"):
        linkage.match_feature_tables(spark, "new", "old", "mixed")

    def fail_during_write(features, table, **options):
        store_features(
            features.filter("if(size(vector) > 2, raise_error('power cut'), true)"),
            table,
            **options,
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(relinking, "store_features", fail_during_write)
        relinking.refresh_features(spark, "old", updated)
    with pytest.raises(ValueError, match="different term models"):
        linkage.match_feature_tables(spark, "new", "old", "mixed")

    for table in ("old", "new"):
        relinking.refresh_features(spark, table, updated)
    assert sorted(open_features(spark, "new").rows.inputFiles()) == sorted(
        current_files
    )
    refreshed = open_features(spark, "old").rows
    assert_same_rows(
        refreshed,
        rows(updated.featurize(odd.registry.names).select(*refreshed.columns)),
    )


def test_stored_matches_reject_model_mismatch(odd, updated, tmp_path):
    StoredMatches(str(tmp_path), odd.assignees.features, odd.featurizer).load_links(
        odd.links, odd.registry.features
    )
    with pytest.raises(ValueError, match="different term models"):
        StoredMatches(str(tmp_path), odd.assignees.features, updated)
    with pytest.raises(ValueError, match="made with the term model"):
        StoredMatches(
            str(tmp_path), updated.featurize(odd.assignees.names), updated
        ).refresh(odd.registry.names)


def test_link_files_overwrites_plain_text_output(spark, odd, base, plain, caplog):
    for name in ("assignee", "registry"):
        text_files.write_name_list(
            odd.table(tables.NAME_FILES).filter(F.col("list_name") == name),
            f"{base}/{name}",
        )
    (base / "matches").mkdir()
    (base / "matches" / "part-old.txt").write_text("stale\n")
    with caplog.at_level(logging.INFO, "namelink"):
        run_cli(spark, "link-files", base)
    output_lines = [
        line
        for file in base.glob("matches/part-*")
        for line in file.read_text("utf-8").splitlines()
    ]
    assert sorted(output_lines) == sorted(
        f"{a}\t{b}\t{sim:.2f}" for a, b, sim in plain.rows("link_name_files")
    )
    assert f"Wrote {len(output_lines)} matches" in caplog.text


def test_full_lexicon_is_written_without_overwriting_custom_lexicon(
    spark, odd, base, plain, tmp_path
):
    sources = [
        odd.in_catalog(name)
        for name in (tables.TAGGED_NAMES, tables.CORPUS, tables.REGISTRY)
    ]
    run_cli(spark, "build-lexicon", *sources, base / "lexicon.txt", tmp_path / "full")
    actual = dictionary_files.read_lexicon(spark, f"{tmp_path}/full")
    assert_same_rows(actual, plain.rows("build_full_lexicon", "word, freq, tag"))
    for output in (base, base / "lexicon.txt"):
        with pytest.raises(ValueError, match="custom lexicon"):
            full_lexicon.build_full_lexicon(
                spark, *sources, f"{base}/lexicon.txt", str(output)
            )


def test_query_command_writes_parquet(spark, odd_dir, plain, tmp_path):
    run_cli(spark, "query", "load_lexicon", odd_dir, tmp_path / "words")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/words"), plain.rows("load_lexicon")
    )


def test_training_requires_corpus_and_overwrites_existing_model(spark, base, tmp_path):
    paths = f"{tmp_path}/corpus.txt", f"{base}/lexicon.txt", f"{tmp_path}/model"
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        term_model.train_model(spark, *paths)
    with pytest.raises(FileNotFoundError, match="No term model"):
        term_model.load_model(spark, paths[2])
    for term in ("old", "new"):
        Path(paths[0]).write_text(f"{term}\n")
        term_model.train_model(spark, *paths)
    assert rows(term_model.load_model(spark, paths[2])) == [("new", 1, 0, 1.0, 0)]


def test_run_resumes_after_failed_stage(spark, odd, base, plain, tmp_path):
    resources = replace(Resources.in_folder(str(base)), model=f"{tmp_path}/model")
    args = spark, "patents", "registry", "resumed", str(tmp_path), resources
    patents = odd.table(tables.PATENTS)
    odd.table(tables.REGISTRY).createOrReplaceTempView("registry")
    failing_expr = F.expr(
        "if(patent_id = 100, raise_error('source went away'), chr_assignee)"
    )
    patents.withColumn("chr_assignee", failing_expr).createOrReplaceTempView("patents")
    with pytest.raises(Exception, match="source went away"):
        run_linkage(*args)

    # Simulate a new session: the files persist, but in-memory catalog entries do not.
    spark.sql("DROP TABLE resumed.registry_features")
    patents.createOrReplaceTempView("patents")
    outputs = (
        "train_tfidf_model",
        "registry_names",
        "assignee_names",
        "match_feature_tables",
    )
    expected = [
        (attempt, len(plain.rows(output)))
        for attempt, output in zip((1, 1, 2, 2), outputs)
    ]
    for _ in range(2):
        assert [row[1:] for row in rows(run_linkage(*args))] == expected
    assert_same_rows(spark.table("resumed.matches"), plain.rows("match_feature_tables"))

    shutil.rmtree(tmp_path / "tables" / "assignee_features.versions")
    assert [row.made_in_attempt for row in run_linkage(*args).collect()] == [1, 1, 4, 4]
    with pytest.raises(ValueError, match="other arguments"):
        run_linkage(*args, threshold=0.5)


def test_union_of_quarantined_and_accepted_rows_equals_input(odd, tmp_path):
    sources = odd.table(tables.REGISTRY), odd.table(tables.PATENTS)
    for source, result in zip(
        sources, quarantine.quarantine_records(*sources, str(tmp_path))
    ):
        assert_same_rows(
            result.accepted.union(result.rejected.drop("reason")), rows(source)
        )


def test_rejects_source_with_invalid_schema(odd, tmp_path):
    patents = (
        odd.table(tables.PATENTS)
        .drop("chr_assignee")
        .withColumn("patent_id", F.lit("1"))
    )
    with pytest.raises(
        ValueError,
        match="patent_id must be bigint but is string.*chr_assignee .* is missing",
    ):
        quarantine.quarantine_records(
            odd.table(tables.REGISTRY), patents, str(tmp_path)
        )


def test_refresh_is_idempotent(odd, plain, tmp_path):
    match_store = StoredMatches(str(tmp_path), odd.assignees.features, odd.featurizer)
    match_store.load_links(odd.links, odd.registry.features)
    current_companies = registry_changes.get_current_companies(
        odd.table(tables.REGISTRY), odd.table(tables.CHANGES)
    )
    expected = [
        row[:3] for row in plain.rows("refresh_match_table") if row[3] != "removed"
    ]
    match_store.refresh(current_companies)
    assert_same_rows(
        match_store.refresh(current_companies), [(*row, "kept") for row in expected]
    )
    assert_same_rows(match_store.pairs(), expected)
