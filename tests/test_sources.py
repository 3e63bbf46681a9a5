"""Tests for file I/O, catalog tables and persisted state. All data is synthetic."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest

from namelink.sources import catalog, dictionary_files, storage, text_files
from namelink.sources.state import BatchId, StateFolder, UpsertTable
from namelink.workspace import Workspace
from tests import odd_tables
from tests.support import assert_same_rows, create_df, rows


def test_every_header_is_skipped_even_when_files_are_split(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "甲\n" + '甲\r\n 乙,"丙"\t\n\n' * 200, encoding="utf-8"
    )
    (tmp_path / "blank_header.csv").write_text("\n丁", encoding="utf-8")
    (tmp_path / "only_header.csv").write_text("名称\n", encoding="utf-8-sig")
    (tmp_path / "empty.csv").touch()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert_same_rows(
            text_files.read_name_list(spark, str(tmp_path)),
            [("甲", 200), ('乙,"丙"', 200), ("丁", 1)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_long_name_list_is_written_in_order_across_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text_files, "MAX_LINES_PER_FILE", 4)
    lines = [("a.csv", line_no, f"line {line_no}") for line_no in (5, 2, 1, 4, 3)]
    text_files.write_name_list(
        create_df(spark, "file_name string, line_no int, line_text string", lines),
        f"{tmp_path}/list",
    )
    file_contents = sorted(
        file.read_text().splitlines() for file in tmp_path.rglob("part-*.txt")
    )
    assert file_contents == [
        ["company_name", "line 4", "line 5"],
        ["line 1", "line 2", "line 3"],
    ]


def test_read_lexicon_handles_bom_and_crlf(spark, tmp_path):
    (tmp_path / "words.txt").write_bytes("甲 3 city\r\n乙\r\n".encode("utf-8-sig"))
    assert_same_rows(
        dictionary_files.read_lexicon(spark, f"{tmp_path}/words.txt"),
        [("甲", 3, "city"), ("乙", None, None)],
    )


def test_read_lexicon_keeps_last_entry_across_splits_and_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "".join(f"甲 {freq} x\n乙 {freq}\n" for freq in range(500)), encoding="utf-8"
    )
    (tmp_path / "b.txt").write_text("乙 7\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert_same_rows(
            dictionary_files.read_lexicon(spark, str(tmp_path)),
            [("甲", 499, "x"), ("乙", 7, None)],
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lexicon_round_trip_preserves_edge_case_words(spark, tmp_path):
    words = [
        ("\ufeff甲", 1, None),
        ("乙 city", 2, None),
        ("丙 3", 0, "trade"),
        ("丁 ", 4, None),
        ("12", 5, "n"),
    ]
    for entries in ([("stale", 1, None)], words):
        dictionary_files.overwrite_lexicon(
            create_df(spark, "word string, freq long, tag string", entries),
            str(tmp_path),
        )
    assert_same_rows(dictionary_files.read_lexicon(spark, str(tmp_path)), words)


@pytest.mark.parametrize(
    "text", ['{"suffix": ["公司"', '{"suffix": 5}', "", "{}", "公司"]
)
def test_malformed_dictionary_raises(spark, tmp_path, text):
    (tmp_path / "broken.json").write_text(text, encoding="utf-8")
    with pytest.raises(Exception, match="broken.json"):
        dictionary_files.read_suffixes(spark, f"{tmp_path}/broken.json")


@pytest.mark.parametrize(
    "read", [dictionary_files.read_lexicon, dictionary_files.read_gazetteer]
)
def test_missing_dictionary_raises(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError):
        read(spark, f"{tmp_path}/absent")


def test_overwrite_table_handles_leftover_files_from_aborted_run(spark, tmp_path):
    catalog.create_database(spark, "remains", f"{tmp_path}/my tables")
    spark.range(9).write.parquet(f"{tmp_path}/my tables/numbers")
    assert rows(catalog.overwrite_table(spark.range(1), "remains.numbers")) == [(0,)]
    assert rows(catalog.overwrite_table(spark.range(5, 6), "remains.numbers")) == [(5,)]
    table = catalog.open_table(spark, "remains.numbers")
    assert (
        rows(spark.read.parquet(table.location)) == [(5,)] and table.summary is not None
    )


@pytest.mark.parametrize("new_type", ["bigint", "string"])
def test_overwrite_table_is_atomic_on_failure(spark, monkeypatch, new_type):
    def simulate_crash(*_):
        raise RuntimeError("power cut")

    table_name = f"crashing_{new_type}"
    original_rows = [(0,), (1,), (2,)]
    catalog.overwrite_table(spark.range(3), table_name)
    with pytest.raises(Exception, match="power cut"):
        catalog.overwrite_table(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('power cut')) AS id"),
            table_name,
        )
    assert_same_rows(catalog.open_table(spark, table_name).rows, original_rows)

    derived_df = (
        spark.table(table_name).filter("id = 2").selectExpr(f"{new_type}(id) AS id")
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(catalog, "_enter", simulate_crash)
        catalog.overwrite_table(derived_df, table_name)
    assert_same_rows(spark.table(table_name), original_rows)
    assert (
        rows(catalog.open_table(spark, table_name).rows)
        == rows(spark.table(table_name))
        == rows(derived_df)
    )


@pytest.mark.parametrize("n_rows", [0, 7])
def test_overwrite_table_writes_and_counts_rows_in_one_job(spark, caplog, n_rows):
    spark.sparkContext.setJobGroup(job_group := f"counting {n_rows}", "")
    with caplog.at_level(logging.INFO, "namelink"):
        catalog.overwrite_table(spark.range(9).filter(f"id < {n_rows}"), "counted")
    assert (
        catalog.open_table(spark, "counted").n_rows() == n_rows
        and f"Wrote {n_rows} rows to counted" in caplog.text
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) == 1


def test_externally_written_tables_are_found_unless_incomplete(spark, tmp_path):
    spark.range(4).write.saveAsTable("plain_numbers", path=str(tmp_path / "numbers"))
    assert catalog.open_table(spark, "plain_numbers").n_rows() == 4
    (tmp_path / "numbers" / "_temporary").mkdir()
    assert catalog.find_table(spark, "plain_numbers") is None


def test_compacted_table_is_still_complete(spark):
    catalog.overwrite_table(spark.range(0, 6, 1, 3), "compacted")
    spark.range(0, 6, 1, 1).write.insertInto("compacted", overwrite=True)
    table = catalog.open_table(spark, "compacted")
    assert (table.n_rows(), len(table.rows.inputFiles()), table.summary) == (6, 1, None)


def test_open_table_discovers_only_fully_written_tables(spark, tmp_path):
    for database in ("written", "found"):
        catalog.create_database(spark, database, str(tmp_path))
    catalog.overwrite_table(spark.range(0, 2, 1, 2), "written.numbers", "orc")
    assert_same_rows(catalog.open_table(spark, "found.numbers").rows, [(0,), (1,)])
    assert spark.table("found.numbers").count() == 2

    next(tmp_path.glob("numbers.versions/*/part-*")).unlink()
    spark.range(9).write.parquet(f"{tmp_path}/stopped")
    for table_name in ("found.numbers", "found.stopped", "found.absent"):
        with pytest.raises(FileNotFoundError, match="missing or incompletely written"):
            catalog.open_table(spark, table_name)


def test_upserts_deletes_and_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(UpsertTable, "MAX_PARTS", 2)
    schema, (first_batch, second_batch) = "key int, value string", (
        BatchId("stream", i) for i in range(2)
    )
    table = UpsertTable(spark, str(tmp_path), ["key"], schema, n_buckets=1)
    assert rows(table.read()) == []
    table.upsert(
        create_df(spark, schema, [(1, "a"), (2, "b"), (3, "c")]), batch_id=first_batch
    )
    table.upsert(
        create_df(spark, schema, [(1, None)]),
        create_df(spark, schema, [(2, "b"), (3, "c")]),
        batch_id=second_batch,
    )
    table.upsert(create_df(spark, schema, [(9, "replayed")]), batch_id=second_batch)
    assert rows(table.read()) == [(1, None)]
    table.upsert(
        create_df(spark, schema, [(2, "back")]), batch_id=BatchId("another stream", 1)
    )
    assert_same_rows(table.read(), [(1, None), (2, "back")])
    assert len(table.read().inputFiles()) == 1


def test_small_upsert_reads_and_rewrites_only_newer_parts_of_its_bucket(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MAX_PARTS", 2)
    snapshot_df = spark.range(8000).selectExpr("id", "md5(string(id)) AS value")
    table = UpsertTable(
        spark, str(tmp_path), ["id"], "id bigint, value string", n_buckets=8
    )
    table.overwrite(snapshot_df)
    original_files = set(table.read().inputFiles())
    changed_df = snapshot_df.filter("id = 7")
    table.upsert(changed_df)
    table.upsert(changed_df.limit(0), deletes=changed_df)

    reopened = UpsertTable(
        spark, str(tmp_path), ["id"], "id bigint, value string", n_buckets=3
    )
    assert (
        original_files < set(reopened.read().inputFiles())
        and len(reopened.rows_for(changed_df).inputFiles()) == 2
    )
    assert rows(reopened.rows_for(changed_df)) == [] and reopened.read().count() == 7999


def test_read_ignores_uncommitted_writes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"], "id bigint")
    table.overwrite(spark.range(1))
    StateFolder(spark, str(tmp_path)).write(
        spark.range(5).selectExpr("id", "false AS deleted")
    )
    (tmp_path / "manifests" / "torn.draft").write_text('{"parts": [')
    assert rows(table.read()) == [(0,)]


def test_scratch_tables_use_checkpoint_dir_and_cleanup_preserves_other_paths(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        type(spark.conf), "get", lambda conf, key, default=None: str(tmp_path)
    )
    (tmp_path / "other job").mkdir()
    with storage.temporary_scratch(spark):
        storage.materialize(spark.range(3), "numbers")
        assert list(tmp_path.rglob("*.parquet"))
    assert [path.name for path in tmp_path.iterdir()] == ["other job"]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_cached_workspace_is_invalidated_when_input_changes(spark, tmp_path: Path):
    data_dir = odd_tables.write(tmp_path, {"legal_suffixes": [(1, "公司")]})
    assert Workspace.of(spark, data_dir) is Workspace.of(spark, data_dir)
    assert Workspace.of(spark, data_dir).suffixes == ["公司"]
    odd_tables.write(tmp_path, {"legal_suffixes": [(1, "集团")]})
    assert Workspace.of(spark, data_dir).suffixes == ["集团"]
