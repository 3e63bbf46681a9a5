"""Test that streams neither lose nor duplicate records on failure, using the synthetic edge-case tables."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from namelink.plans.term_model import fit_model
from namelink.sources.state import UpsertTable
from namelink.sources.tables import CHANGES, PATENTS, REGISTRY
from namelink.streaming import patents, registry
from namelink.streaming.files import StreamSettings
from namelink.workspace import Workspace

NEW_NAME = "星河科技"
NEW_YEAR = "TIMESTAMP_NTZ '2022-01-01'"


def fail_once_after_write(table: UpsertTable, monkeypatch, batch_number: int) -> None:
    """Inject one failure after the batch is written to the table but before it is committed to the checkpoint."""
    original_upsert = table.upsert

    def upsert_then_fail(rows, batch_id):
        original_upsert(rows, batch_id=batch_id)
        if batch_id.number == batch_number:
            monkeypatch.undo()
            raise RuntimeError("power cut")

    monkeypatch.setattr(table, "upsert", upsert_then_fail)


def test_running_totals_reject_updates_from_another_checkpoint(
    spark, odd_dir, tmp_path
):
    workspace = Workspace.of(spark, odd_dir)
    table = patents.catalog_table(spark, f"{tmp_path}/table")
    workspace.table(PATENTS).write.parquet(input_dir := f"{tmp_path}/inbox")
    patents.start_catalog(
        input_dir, table, workspace.parser, StreamSettings(f"{tmp_path}/first")
    ).awaitTermination()
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        patents.start_catalog(
            input_dir, table, workspace.parser, StreamSettings(f"{tmp_path}/second")
        ).awaitTermination()


def test_streams_reject_mismatched_term_model(spark, odd_dir, tmp_path):
    workspace = Workspace.of(spark, odd_dir)
    settings = StreamSettings(f"{tmp_path}/progress")
    other_featurizer = replace(
        workspace.featurizer,
        model=fit_model(
            workspace.corpus.limit(9), workspace.segmenter, f"{tmp_path}/model"
        ),
    )
    table = patents.link_table(spark, f"{tmp_path}/links")
    with pytest.raises(ValueError, match="different term models"):
        patents.start_linking(
            str(tmp_path),
            table,
            workspace.registry.features,
            other_featurizer,
            settings,
        )
    registry.RegistryFeatures(
        spark, f"{tmp_path}/features", workspace.featurizer
    ).load_snapshot(workspace.table(REGISTRY))
    with pytest.raises(ValueError, match="made with the term model"):
        registry.RegistryFeatures(
            spark, f"{tmp_path}/features", other_featurizer
        ).start(str(tmp_path), settings)


def write_filings_to_inbox(
    workspace: Workspace, input_dir: str, first_id: int, last_id: int
) -> None:
    overrides = {
        "chr_assigneetype": F.lit("企业"),
        "chr_assignee": F.lit(NEW_NAME),
        "published_at": F.expr(NEW_YEAR),
    }
    filings_df = workspace.table(PATENTS).limit(1).withColumns(overrides)
    patent_ids = F.expr(f"explode(sequence({first_id}L, {last_id}L))")
    filings_df.withColumn("patent_id", patent_ids).write.parquet(
        input_dir, mode="append"
    )


def write_rename_to_inbox(workspace: Workspace, input_dir: str) -> None:
    overrides = {
        "change_type": F.lit("rename"),
        "company_name": F.lit(NEW_NAME),
        "changed_at": F.expr(NEW_YEAR),
    }
    workspace.table(CHANGES).limit(1).withColumns(overrides).write.parquet(input_dir)


@pytest.mark.parametrize(
    "arrivals", [[(1, 2000)], [(1, 1), (1, 2000)]], ids=["from the start", "later"]
)
def test_hot_key_is_distributed_across_all_state_partitions(
    spark, odd_dir, tmp_path, arrivals
):
    workspace = Workspace.of(spark, odd_dir)
    paths = [f"{tmp_path}/{name}" for name in (PATENTS, CHANGES, "hits")]
    settings = StreamSettings(f"{tmp_path}/progress", state_partitions=8)
    write_rename_to_inbox(workspace, paths[1])
    if len(arrivals) > 1:
        (tmp_path / PATENTS).mkdir()
        registry.start_new_name_filings(spark, *paths, settings).awaitTermination()
    for id_range in arrivals:
        write_filings_to_inbox(workspace, paths[0], *id_range)
        registry.start_new_name_filings(spark, *paths, settings).awaitTermination()
    rows_per_file = dict(
        registry.read_new_name_filings(spark, paths[2])
        .groupBy(F.input_file_name())
        .count()
        .collect()
    )
    assert (
        sum(count > 1 for count in rows_per_file.values()) == 8
        and sum(rows_per_file.values()) == 2000
    )


def test_change_is_replicated_only_to_cells_containing_patents(
    spark, odd_dir, tmp_path
):
    workspace = Workspace.of(spark, odd_dir)
    paths = [f"{tmp_path}/{name}" for name in (PATENTS, CHANGES, "hits")]
    write_filings_to_inbox(workspace, paths[0], 1, 1)
    write_rename_to_inbox(workspace, paths[1])
    query = registry.start_new_name_filings(
        spark, *paths, settings := StreamSettings(f"{tmp_path}/progress")
    )
    query.awaitTermination()
    # The largest operator state has three rows: the change in its two time buckets, plus the patent's cell.
    assert max(state.numRowsTotal for state in query.lastProgress.stateOperators) == 3
    with pytest.raises(ValueError, match="divided differently"):
        registry.start_new_name_filings(spark, *paths, settings, days=30)


def test_state_partition_count_is_independent_of_session_config(
    spark, odd_dir, tmp_path
):
    workspace = Workspace.of(spark, odd_dir)
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    workspace.table(PATENTS).write.parquet(f"{tmp_path}/inbox")
    table = patents.catalog_table(spark, f"{tmp_path}/table")
    settings = StreamSettings(
        f"{tmp_path}/progress", interval="1 second", state_partitions=3
    )
    query = patents.start_catalog(
        f"{tmp_path}/inbox", table, workspace.parser, settings
    )
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        query.processAllAvailable()
        assert {
            state.numShufflePartitions
            for state in query.recentProgress[0].stateOperators
        } == {3}
    finally:
        query.stop()
