"""Extract organisation names from registry and patent records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import drop_spaces, normalize_name

# Assignee types that are organisations: enterprise, college, research body, public body.
ORGANISATION_TYPES = ("企业", "大专院校", "科研单位", "机关团体")


def registry_names(registry: DataFrame) -> DataFrame:
    """Return distinct registry names with spaces removed, each with its minimum `company_id` and its `n_records`."""
    return (
        registry.withColumn("company_name", drop_spaces("company_name"))
        .filter("company_name != ''")
        .groupBy("company_name")
        .agg(F.min("company_id").alias("company_id"), F.count("*").alias("n_records"))
    )


def distinct_registry_names(registry: DataFrame) -> DataFrame:
    """Return the same names as `registry_names`, without the aggregates. Requires only a `company_name` column."""
    return (
        registry.select(drop_spaces("company_name").alias("company_name"))
        .filter("company_name != ''")
        .distinct()
    )


def is_held_by_organisation() -> Column:
    """Check whether a patent row's assignee type exactly matches one of the organisation types."""
    return F.col("chr_assigneetype").isin(*ORGANISATION_TYPES)


def split_assignees() -> Column:
    """Split a patent row's assignee list into its non-empty entries, preserving their order and raw text."""
    return F.array_remove(F.split("chr_assignee", "[;；]"), "")


def explode_assignees(patents: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode each patent row into one row per distinct organisation (`patent_company`), keeping the given `columns`."""
    assignee = F.explode(F.array_distinct(split_assignees())).alias("patent_company")
    return patents.filter(is_held_by_organisation()).select(*columns, assignee)


def assignee_names(patents: DataFrame) -> DataFrame:
    """Return the distinct organisation names on patents, each with its patent count as `n_patents`."""
    return (
        explode_assignees(patents, "patent_id")
        .groupBy(F.col("patent_company").alias("company_name"))
        .agg(F.count_distinct("patent_id").alias("n_patents"))
    )


def distinct_assignee_names(patents: DataFrame) -> DataFrame:
    """Return the same names as `assignee_names`, without counts. Requires only the assignee type and list columns."""
    return explode_assignees(patents).toDF("company_name").distinct()


def validate_registry(registry: DataFrame) -> DataFrame:
    """Add a `reason` column explaining why a registry row cannot be matched, or null if the row is valid."""
    reason = F.when(
        F.coalesce(drop_spaces("company_name"), F.lit("")) == "", "no_name"
    ).when(normalize_name("company_name") == "", "name_vanishes")
    return registry.withColumn("reason", reason)


def validate_patents(patents: DataFrame) -> DataFrame:
    """Add a `reason` column explaining why a patent row cannot be matched, or null if the row is valid."""
    reason = (
        F.when(~is_held_by_organisation().eqNullSafe(True), "type_excluded")
        .when(F.get(split_assignees(), 0).isNull(), "no_name")
        .when(
            F.forall(split_assignees(), lambda name: normalize_name(name) == ""),
            "name_vanishes",
        )
    )
    return patents.withColumn("reason", reason)
