"""Entity resolution queries that group linked names into organisations."""

from pyspark.sql import DataFrame, SparkSession

from namelink.operators import entities, greedy
from namelink.plans import publishing
from namelink.sources.tables import CHANGES, PATENTS, REGISTRY
from namelink.workspace import Workspace


def entity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each organisation's name variants and former names by following links and renames transitively."""
    workspace = Workspace.of(spark, data_dir)
    inputs = workspace.assignees.features, workspace.history, workspace.links
    return entities.cluster_names(*inputs, workspace.parser).select(
        "company_name", "entity_name", "n_names"
    )


def entity_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the name-to-entity mapping and one master record per entity with its preferred name and patents."""
    workspace = Workspace.of(spark, data_dir)
    sources = map(workspace.in_catalog, (PATENTS, REGISTRY, CHANGES))
    targets = map(workspace.new_table_name, ("entity_names", "entities"))
    return publishing.publish_entities(spark, *sources, *targets, workspace.resources())


def conflict_free_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked names without letting a name with no location merge same-named companies in different locations."""
    workspace = Workspace.of(spark, data_dir)
    return entities.build_conflict_free_groups(*workspace.features, workspace.links)


def one_to_one_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily reduce the links, best score first, to a one-to-one crosswalk between assignees and registry names."""
    return greedy.match_one_to_one(Workspace.of(spark, data_dir).links)
