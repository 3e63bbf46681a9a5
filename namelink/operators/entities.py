"""Entity resolution: cluster names into organisations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.graph import connected_components
from namelink.operators.greedy import cluster_without_conflicts
from namelink.operators.names import explode_assignees
from namelink.operators.parsing import NameParser
from namelink.operators.sieve import sparse_join
from namelink.operators.skew import lookup_join
from namelink.sources.storage import materialize, materialize_all


def cluster_names(
    assignee_names: DataFrame, history: DataFrame, links: DataFrame, parser: NameParser
) -> DataFrame:
    """Return (company_name, city, entity_name, n_names) from the connected components of links and renames.

    A name with an empty core remains a singleton, since it would transitively merge unrelated organisations.
    """
    names = (
        assignee_names.select("company_name")
        .union(history.select("company_name"))
        .distinct()
    )
    names = materialize(parser.parse(names, ["city", "core"]), "names")
    renamed_ids = (
        history.groupBy("company_id").count().filter("count > 1").drop("count")
    )
    renamed_ids, coreless = materialize_all(
        [renamed_ids, names.filter("core = ''").select("company_name")], "names"
    )
    aliases = sparse_join(
        history.select("company_name", "company_id"),
        renamed_ids,
        "company_id",
        "left_semi",
    ).distinct()
    aliases = materialize(
        lookup_join(aliases, coreless, "company_name", "left_anti"), "names"
    )
    # Linking each of a company's names to its smallest name yields the same components as linking all pairs.
    min_names = aliases.groupBy("company_id").agg(F.min("company_name").alias("a"))
    rename_edges = (
        lookup_join(aliases, min_names, "company_id")
        .selectExpr("a", "company_name AS b")
        .distinct()
    )
    link_edges = links.filter("patent_core != '' AND industry_core != ''").select(
        "patent_company", "industry_company"
    )
    roots = connected_components(rename_edges.union(link_edges).filter("a != b"))
    return _with_group_labels(names.drop("core"), roots, "entity_name")


def build_conflict_free_groups(
    assignees: DataFrame, registry: DataFrame, links: DataFrame
) -> DataFrame:
    """Return (company_name, group_name, n_names), merging the best links first so that no two members conflict."""
    names = (
        assignees.select("company_name")
        .union(registry.select("company_name"))
        .distinct()
    )
    return _with_group_labels(
        names, cluster_without_conflicts(links, assignees, registry), "group_name"
    )


def build_master_records(
    entities: DataFrame, patents: DataFrame, history: DataFrame
) -> DataFrame:
    """Return one row per `cluster_names` entity, with its most used name and its company, patent and city counts."""
    members = entities.select("company_name", "entity_name")
    filings = (
        explode_assignees(patents, "patent_id")
        .toDF("patent_id", "company_name")
        .distinct()
    )

    def count_distinct_per_entity(df: DataFrame, column: str, alias: str) -> DataFrame:
        joined = lookup_join(df.select("company_name", column), members, "company_name")
        return joined.groupBy("entity_name").agg(F.count_distinct(column).alias(alias))

    return (
        entities.join(filings.groupBy("company_name").count(), "company_name", "left")
        .groupBy("entity_name")
        .agg(
            F.expr(
                "min(struct(-nvl(count, 0), company_name)).company_name AS preferred_name"
            ),
            F.count("*").alias("n_names"),
            F.expr("count(DISTINCT nullif(city, '')) AS n_cities"),
        )
        .join(
            count_distinct_per_entity(history, "company_id", "n_companies"),
            "entity_name",
            "left",
        )
        .join(
            count_distinct_per_entity(filings, "patent_id", "n_patents"),
            "entity_name",
            "left",
        )
        .fillna(0)
        .select(
            "entity_name",
            "preferred_name",
            "n_names",
            "n_companies",
            "n_patents",
            "n_cities",
        )
    )


def _with_group_labels(names: DataFrame, roots: DataFrame, label_col: str) -> DataFrame:
    """Add each name's group label (the smallest member) and group size. A name without a root is a singleton."""
    groups = roots.groupBy("root").agg(
        F.min("node").alias("smallest"), F.count("*").alias("size")
    )
    members = lookup_join(roots, groups, "root").withColumnRenamed(
        "node", "company_name"
    )
    return names.join(members, "company_name", "left").selectExpr(
        *names.columns,
        f"nvl(smallest, company_name) AS {label_col}",
        "nvl(size, 1) AS n_names",
    )
