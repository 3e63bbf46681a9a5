"""Structured Streaming queries over the registry's change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namelink.functions.text import normalize_name
from namelink.operators import registry_changes
from namelink.operators.features import NUMBERED_FEATURE_SCHEMA, Featurizer
from namelink.operators.names import explode_assignees
from namelink.operators.skew import lookup_join
from namelink.operators.tfidf import MODEL_VERSION_KEY, model_version
from namelink.sources.state import BatchId, StateFolder, UpsertTable
from namelink.sources.storage import make_folder, materialize
from namelink.sources.tables import CHANGES, PATENTS
from namelink.streaming.files import StreamSettings

FILINGS_SCHEMA = "change_id bigint, patent_id bigint, published_at timestamp_ntz, company_id bigint, changed_at timestamp_ntz"

# Salted keys are hash-partitioned, so covering every partition takes several salts per partition.
_SALTS_PER_PARTITION = 8


class RegistryFeatures:
    """Each company's current name and features. Deletes leave a tombstone that takes precedence over late changes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        featurizer: Featurizer,
        n_buckets: int | None = None,
    ):
        schema = f"company_id bigint, changed_at timestamp_ntz, change_id bigint, {NUMBERED_FEATURE_SCHEMA}"
        self._table = UpsertTable(spark, path, ["company_id"], schema, n_buckets)
        self._featurizer = featurizer
        self._model = model_version(featurizer.model)

    def load_snapshot(self, registry: DataFrame) -> None:
        """Overwrite the table with a snapshot of the registry."""
        self._table.overwrite(
            self._with_features(registry_changes.snapshot_to_states(registry)),
            self._model,
        )

    def start(self, input_dir: str, settings: StreamSettings) -> StreamingQuery:
        """Insert, update and delete companies as changes arrive. Only changed names are vectorized."""
        self._table.require_model(self._model)

        def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
            latest_states = registry_changes.get_latest_states(batch_df)
            updates = registry_changes.filter_newer_states(
                self._with_features(latest_states), self._table.rows_for(batch_df)
            )
            self._table.upsert(updates, batch_id=batch_id)

        return settings.start_batches(
            settings.read(self._table.spark, input_dir, CHANGES), upsert_batch
        )

    def companies(self) -> DataFrame:
        """Return the `company_id` and features of all active companies."""
        self._table.require_model(self._model)
        active = (
            self._table.read()
            .filter("company_name IS NOT NULL")
            .drop("changed_at", "change_id")
        )
        return active.withMetadata("vector", {MODEL_VERSION_KEY: self._model})

    def _with_features(self, states: DataFrame) -> DataFrame:
        active = states.filter("company_name IS NOT NULL")
        features = materialize(
            self._featurizer.featurize(active.select("company_name").distinct()),
            "features",
        )
        tombstones = states.filter("company_name IS NULL")
        return lookup_join(active, features, "company_name").unionByName(
            tombstones, allowMissingColumns=True
        )


def start_new_name_filings(
    spark: SparkSession,
    patents_dir: str,
    changes_dir: str,
    path: str,
    settings: StreamSettings,
    days: int = 90,
) -> StreamingQuery:
    """Append to `path` each patent published under a name within `days` after its registration or adoption.

    Either side may arrive first and arbitrarily late, so the stream-stream join keeps state for both. Patents are
    salted so that every (name, time slot) key can span all state partitions, as any name may become a hot key at any
    time. A change is replicated to a salt only once that salt has a patent, so a rare name needs no more replicas than
    it has patents. The slot width and salt count are fixed for the lifetime of the checkpoint.
    """
    n_salts = _get_or_init_salt_count(spark, settings, days)
    mentions = explode_assignees(
        settings.read(spark, patents_dir, PATENTS), "patent_id", "published_at"
    )
    salt = F.pmod(F.xxhash64("patent_id", "published_at"), n_salts)
    filings = _add_name_and_slot_keys(
        mentions, "patent_company", "published_at", days
    ).withColumn("salt", F.nvl(salt, F.lit(0)))
    changes = settings.read(spark, changes_dir, CHANGES).filter(
        registry_changes.is_naming_change()
    )
    name_changes = (
        _add_name_and_slot_keys(changes, "company_name", "changed_at", days)
        .select("change_id", "company_id", "changed_at", "name", "slot")
        .dropDuplicates()
        .withColumn("slot", F.expr("explode(array(slot, slot + 1))"))
    )
    join_keys = ["name", "slot", "salt"]
    salted_changes = name_changes.join(
        filings.select(*join_keys).dropDuplicates(), ["name", "slot"]
    )
    matches = (
        filings.dropDuplicates()
        .join(salted_changes, join_keys)
        .filter(
            f"published_at >= changed_at AND published_at <= changed_at + INTERVAL {days} DAYS"
        )
        .select("change_id", "patent_id", "published_at", "company_id", "changed_at")
    )
    return settings.start(
        spark,
        matches.writeStream.format("parquet").option("path", make_folder(spark, path)),
    )


def read_new_name_filings(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows committed by `start_new_name_filings`."""
    return spark.read.schema(FILINGS_SCHEMA).parquet(path)


def _add_name_and_slot_keys(
    df: DataFrame, name_col: str, time: str, days: int
) -> DataFrame:
    """Add the normalized `name` and time `slot` join keys, dropping rows without a name or timestamp.

    Both keys and the timestamp are made non-nullable. Otherwise Spark would infer this only in some batches, depending
    on which source is empty, and then reject the state saved by another batch because of the schema mismatch.
    """
    non_null_cols = {
        "name": F.coalesce(normalize_name(name_col), F.lit("")),
        time: F.expr(f"coalesce({time}, TIMESTAMP_NTZ '1970-01-01')"),
        "slot": F.expr(f"coalesce(floor(unix_date(date({time})) / {days}), 0)"),
    }
    return (
        df.filter(f"{time} IS NOT NULL")
        .withColumns(non_null_cols)
        .drop(name_col)
        .filter("name != ''")
    )


def _get_or_init_salt_count(
    spark: SparkSession, settings: StreamSettings, days: int
) -> int:
    """Return the number of salts per name and time slot, which is fixed on the checkpoint's first run."""
    salt_state = StateFolder(spark, f"{settings.checkpoint}/division")
    if salt_state.manifest() is None:
        n_partitions = settings.state_partitions or int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        salt_state.commit(
            {"days": days, "n_cells": _SALTS_PER_PARTITION * n_partitions}
        )
    manifest = salt_state.manifest()
    if manifest["days"] != days or "n_cells" not in manifest:
        raise ValueError(
            f"The state in {settings.checkpoint} is divided differently ({manifest}); start a new checkpoint"
        )
    return manifest["n_cells"]
