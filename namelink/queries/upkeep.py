"""Queries that update stored tables from the registry change feed."""

from pyspark.sql import DataFrame, SparkSession

from namelink.operators import registry_changes
from namelink.plans import publishing, term_model
from namelink.plans.upkeep import StoredMatches, StoredRegistry
from namelink.sources.tables import CHANGES, REGISTRY, read_table
from namelink.streaming.replay import deliveries
from namelink.workspace import Workspace


def merge_registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply registrations, renames, mergers and cancellations to the stored registry in batches, and return it."""
    workspace = Workspace.of(spark, data_dir)
    stored_registry = StoredRegistry(
        spark, workspace.new_path("registry"), workspace.n_buckets(REGISTRY)
    )
    stored_registry.load_snapshot(workspace.table(REGISTRY))
    for batch in deliveries(workspace.table(CHANGES)):
        stored_registry.merge(batch)
    return stored_registry.companies()


def registry_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each company's name history with validity periods, so that former names can be matched."""
    workspace = Workspace.of(spark, data_dir)
    registry, changes = map(workspace.in_catalog, (REGISTRY, CHANGES))
    return publishing.publish_name_history(
        spark, registry, changes, workspace.new_table_name("history")
    )


def merger_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merger chains to each absorbed company's final successor, so that its links can be reassigned."""
    return registry_changes.merger_successors(read_table(spark, data_dir, CHANGES))


def refresh_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored links after registry changes, matching only new names, and return each link's status."""
    workspace = Workspace.of(spark, data_dir)
    path = workspace.new_path("matches")
    n_buckets = workspace.n_buckets(REGISTRY)
    stored_matches = StoredMatches(
        path, workspace.assignees.features, workspace.featurizer, n_buckets=n_buckets
    )
    stored_matches.load_links(workspace.links, workspace.registry.features)
    return stored_matches.refresh(
        registry_changes.get_current_companies(
            workspace.table(REGISTRY), workspace.table(CHANGES)
        )
    )


def update_tfidf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model, then update it with newly registered names without rereading the corpus."""
    workspace = Workspace.of(spark, data_dir)
    path = workspace.new_path("model")
    term_model.fit_model(workspace.corpus, workspace.segmenter, path)
    new_documents = registry_changes.new_name_documents(workspace.table(CHANGES))
    return term_model.add_documents(new_documents, workspace.segmenter, path).drop(
        "term_id"
    )
