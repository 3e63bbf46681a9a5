"""Incremental updates to the stored registry and match tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.compare import DEFAULT_THRESHOLD
from namelink.operators import registry_changes
from namelink.operators.features import Featurizer
from namelink.operators.linking import MATCH_COLUMNS, PAIR_COLUMNS, link
from namelink.operators.sieve import sparse_join
from namelink.operators.tfidf import model_version, require_same_model_version
from namelink.sources.state import UpsertTable
from namelink.sources.storage import materialize
from namelink.sources.tables import CHANGES, SCHEMAS


class StoredRegistry:
    """Current registry state. Deleted companies leave tombstones so late-arriving older changes cannot restore them."""

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int | None = None):
        schema = registry_changes.STATE_SCHEMA
        self._states = UpsertTable(
            spark, f"{folder}/companies", ["company_id"], schema, n_buckets
        )
        self._ignored = UpsertTable(
            spark,
            f"{folder}/ignored_changes",
            ["change_id"],
            SCHEMAS[CHANGES],
            n_buckets,
        )

    def load_snapshot(self, registry: DataFrame) -> None:
        """Overwrite the stored state with a registry snapshot."""
        self._states.overwrite(registry_changes.snapshot_to_states(registry))

    def merge(self, changes: DataFrame) -> None:
        """Upsert one batch from the change feed. Batches may arrive out of order or more than once."""
        self._ignored.upsert(
            changes.filter(~registry_changes.is_valid_change()).distinct()
        )
        incoming = registry_changes.get_latest_states(changes)
        self._states.upsert(
            registry_changes.filter_newer_states(
                incoming, self._states.rows_for(incoming)
            )
        )

    def companies(self) -> DataFrame:
        """Return (company_id, company_name, last_change_id) for active companies."""
        active = self._states.read().filter("company_name IS NOT NULL")
        return active.selectExpr(
            "company_id", "company_name", "change_id AS last_change_id"
        )

    def ignored_changes(self) -> DataFrame:
        """Return the changes rejected for an unknown type or a missing name."""
        return self._ignored.read()


class StoredMatches:
    """Links between a fixed set of assignees and a changing set of registry names.

    Every processed name has a marker row with an empty assignee in the same table as its pairs, so both are committed
    atomically and names without links are not reprocessed. All scores come from a single TF-IDF model version.
    """

    def __init__(
        self,
        folder: str,
        assignees: DataFrame,
        featurizer: Featurizer,
        threshold: float = DEFAULT_THRESHOLD,
        n_buckets: int | None = None,
    ):
        require_same_model_version(assignees, featurizer.model)
        schema = "patent_company string, industry_company string, sim double"
        self._table = UpsertTable(
            assignees.sparkSession, folder, PAIR_COLUMNS, schema, n_buckets
        )
        self._assignees = assignees
        self._featurizer = featurizer
        self._threshold = threshold

    def load_links(self, links: DataFrame, registry_names: DataFrame) -> None:
        """Overwrite the table with precomputed links for the given distinct registry names."""
        self._table.overwrite(
            _with_marker_rows(links, registry_names),
            model_version(self._featurizer.model),
        )

    def refresh(self, registry: DataFrame) -> DataFrame:
        """Match names that are new in `registry` and delete the pairs for names no longer in it.

        Returns all pairs from before or after the refresh, with `link_status` set to 'kept', 'added' or 'removed'.
        """
        self._table.require_model(model_version(self._featurizer.model))
        existing = self._table.read()
        changed_names = materialize(_find_changed_names(existing, registry), "names")
        new_names = changed_names.filter("present").select("company_name")
        removed_names = materialize(
            changed_names.filter("NOT present").selectExpr(
                "company_name AS industry_company"
            ),
            "names",
        )
        features = materialize(self._featurizer.featurize(new_names), "features")
        added = materialize(
            _with_marker_rows(
                link(self._assignees, features, self._threshold), features
            ),
            "added",
        )
        removed, unchanged = (
            sparse_join(existing, removed_names, "industry_company", how)
            for how in ("left_semi", "left_anti")
        )
        self._table.upsert(added, deletes=removed)
        return (
            unchanged.selectExpr(*MATCH_COLUMNS, "'kept' AS link_status")
            .union(added.selectExpr(*MATCH_COLUMNS, "'added'"))
            .union(removed.selectExpr(*MATCH_COLUMNS, "'removed'"))
            .filter("patent_company != ''")
        )

    def pairs(self) -> DataFrame:
        """The stored (patent_company, industry_company, sim)."""
        return self._table.read().filter("patent_company != ''")


def _find_changed_names(stored: DataFrame, registry: DataFrame) -> DataFrame:
    """Return (company_name, present) for unprocessed registry names and stored names no longer in the registry."""
    return (
        stored.selectExpr(
            "industry_company AS company_name",
            "patent_company = '' AS matched",
            "false AS present",
        )
        .union(registry.selectExpr("company_name", "false", "true"))
        .groupBy("company_name")
        .agg(F.max("matched").alias("matched"), F.max("present").alias("present"))
        .filter("NOT (matched AND present)")
        .drop("matched")
    )


def _with_marker_rows(links: DataFrame, registry_names: DataFrame) -> DataFrame:
    return links.select(*MATCH_COLUMNS).union(
        registry_names.selectExpr("''", "company_name", "NULL")
    )
