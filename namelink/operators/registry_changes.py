"""Derive company states, name history and merger chains from the registry change feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import drop_spaces
from namelink.operators.graph import follow_to_end
from namelink.operators.sequences import Step, apply_per_key

NAMING_CHANGES = ("register", "rename")
REMOVAL_CHANGES = ("cancel", "merge")

# A company's state: its name (null once removed) and the change that produced it (null for snapshot rows).
STATE_SCHEMA = (
    "company_id bigint, company_name string, changed_at timestamp_ntz, change_id bigint"
)


def is_naming_change() -> Column:
    """Return whether a change is a registration or a rename."""
    return F.col("change_type").isin(*NAMING_CHANGES)


def is_valid_change() -> Column:
    """Return whether a change sets a non-empty company name or removes the company. Never null."""
    sets_name = is_naming_change() & (drop_spaces("company_name") != "")
    return (sets_name | F.col("change_type").isin(*REMOVAL_CHANGES)).eqNullSafe(True)


def snapshot_to_states(registry: DataFrame) -> DataFrame:
    """Return the state of every company that has a name in the snapshot."""
    named = registry.select(
        "company_id", drop_spaces("company_name").alias("company_name")
    ).filter("company_name != ''")
    return named.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
    )


def changes_to_states(changes: DataFrame) -> DataFrame:
    """Return the company state that results from each valid change."""
    name = F.when(is_naming_change(), drop_spaces("company_name")).alias("company_name")
    return changes.filter(is_valid_change()).select(
        "company_id", name, "changed_at", "change_id"
    )


def get_latest_states(changes: DataFrame) -> DataFrame:
    """Return each changed company's state after its latest valid change, ordered by event time and then change id."""
    return _max_per_key(
        changes_to_states(changes),
        ["company_id"],
        "changed_at",
        "change_id",
        "company_name",
    )


def filter_newer_states(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep incoming states newer than their company's stored state, so late and duplicate changes are ignored."""
    versions = stored.selectExpr(
        "company_id", "struct(changed_at, change_id) AS stored_version"
    )
    is_newer = (
        "stored_version IS NULL OR struct(changed_at, change_id) > stored_version"
    )
    return (
        incoming.join(versions, "company_id", "left")
        .filter(is_newer)
        .drop("stored_version")
    )


def get_current_companies(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the state of every company that still exists after all changes are applied."""
    states = snapshot_to_states(registry).union(changes_to_states(changes))
    return _max_per_key(
        states, ["company_id"], "changed_at", "change_id", "company_name"
    ).filter("company_name IS NOT NULL")


def build_name_history(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous period in which a company has the same name.

    `valid_from` is inclusive, `valid_to` is exclusive, and null is unbounded. The highest change id wins time ties.
    """
    deduplicated = _max_per_key(
        changes_to_states(changes),
        ["company_id", "changed_at"],
        "change_id",
        "company_name",
    )
    states = snapshot_to_states(registry).unionByName(deduplicated).drop("change_id")
    return apply_per_key(
        states, "company_id", "changed_at", "company_name", _build_validity_periods
    )


def merger_successors(changes: DataFrame) -> DataFrame:
    """Resolve companies whose latest valid change is a merger to a `final_id` after `n_steps`, or flag as `cyclic`."""
    valid = changes.filter(is_valid_change()).withColumn(
        "target", F.expr("if(change_type = 'merge', successor_id, NULL)")
    )
    mergers = _max_per_key(
        valid, ["company_id"], "changed_at", "change_id", "target"
    ).filter("target IS NOT NULL")
    successors = follow_to_end(mergers.selectExpr("company_id AS node", "target"))
    return successors.selectExpr(
        "node AS company_id",
        "target AS final_id",
        "n_steps",
        "target IS NULL AS cyclic",
    )


def new_name_documents(changes: DataFrame) -> DataFrame:
    """Return the name from each registration or rename as a training document (document_id, text)."""
    naming_changes = changes.filter(
        is_naming_change() & F.col("company_name").isNotNull()
    )
    return naming_changes.selectExpr(
        "change_id AS document_id", "company_name AS text"
    ).distinct()


def _build_validity_periods(states: DataFrame, neighbours: Step) -> DataFrame:
    transitions = neighbours(states).filter("NOT company_name <=> previous")
    periods = neighbours(transitions.select(*states.columns))
    named_periods = periods.filter("company_name IS NOT NULL").selectExpr(
        *states.columns, "next_time AS valid_to"
    )
    return neighbours(named_periods).selectExpr(
        "company_id",
        "position AS period_no",
        "company_name",
        "changed_at AS valid_from",
        "valid_to",
    )


def _max_per_key(df: DataFrame, keys: list[str], *columns: str) -> DataFrame:
    """Return the maximum struct of `columns` per key. An aggregate lets tasks reduce their rows before the shuffle."""
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*columns)).alias("last"))
        .select(*keys, "last.*")
    )
