"""Patent ownership queries over assignee names resolved to registry companies."""

from pyspark.sql import DataFrame, SparkSession

from namelink.operators import attribution
from namelink.operators.graph import page_rank
from namelink.operators.registry_changes import merger_successors
from namelink.operators.variants import find_branch_parents
from namelink.plans import publishing
from namelink.sources.storage import materialize
from namelink.sources.tables import CHANGES, PATENTS, REGISTRY
from namelink.workspace import Workspace


def attribute_patents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the attribution of each patent to its registry companies, splitting the credit equally among them."""
    workspace = Workspace.of(spark, data_dir)
    sources = map(workspace.in_catalog, (PATENTS, REGISTRY))
    target = workspace.new_table_name("attribution")
    return publishing.publish_attribution(
        spark, *sources, target, workspace.resources()
    )


def company_patent_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each company's patents across all the name variants it filed under."""
    workspace = Workspace.of(spark, data_dir)
    return attribution.summarize_portfolios(
        workspace.attribution, workspace.table(PATENTS), workspace.resolved
    )


def patents_by_successor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patents by their final owner after all mergers. Companies in a merger cycle keep their own patents."""
    workspace = Workspace.of(spark, data_dir)
    successors = merger_successors(workspace.table(CHANGES)).selectExpr(
        "company_id", "final_id AS owner_id"
    )
    return attribution.aggregate_by_owner(workspace.attribution, successors)


def patents_by_head_office(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate patents by head office, including those filed by its registered branches."""
    workspace = Workspace.of(spark, data_dir)
    names = workspace.registry.features.select("company_name", "company_id")
    branches = find_branch_parents(names, workspace.suffixes).join(
        names.toDF("branch_name", "company_id"), "branch_name"
    )
    head_offices = materialize(
        branches.selectExpr("company_id", "parent_id AS owner_id"), "head_offices"
    )
    return attribution.aggregate_by_owner(workspace.attribution, head_offices)


def regional_patent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up linked patents and filing companies per year at city, province and national level."""
    workspace = Workspace.of(spark, data_dir)
    return attribution.rollup_by_region(
        workspace.attribution, workspace.registry.features
    )


def leading_filers_by_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten companies by linked patent count for each trade parsed from company names."""
    workspace = Workspace.of(spark, data_dir)
    return attribution.get_top_filers(
        workspace.attribution, workspace.registry.features
    )


def co_assignee_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the jointly held patents for each pair of co-assignee companies."""
    workspace = Workspace.of(spark, data_dir)
    return attribution.count_co_assignee_pairs(
        workspace.table(PATENTS), workspace.resolved
    )


def collaboration_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's partner count and PageRank in the co-assignee network."""
    edges = materialize(
        co_assignee_network(spark, data_dir).toDF("a", "b", "weight"), "network"
    )
    return page_rank(edges).toDF("company_id", "n_partners", "score")


def assignee_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify changes to a patent's first assignee between publications as respelling, rename or transfer."""
    workspace = Workspace.of(spark, data_dir)
    return attribution.find_first_assignee_changes(
        workspace.table(PATENTS), workspace.history, workspace.featurizer
    )
