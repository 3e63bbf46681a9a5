"""Structured Streaming queries over incoming patent records.

Late rows are always processed, so there are no watermarks and state grows with the number of distinct mentions. On a
cluster, use the RocksDB state store.
"""

import uuid
from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from namelink.functions.compare import COMPOSITION_FIELDS
from namelink.operators.features import Featurizer
from namelink.operators.linking import link
from namelink.operators.names import explode_assignees
from namelink.operators.parsing import NameParser
from namelink.operators.resolution import (
    deduplicate_registry_features,
    select_best_links,
)
from namelink.operators.skew import lookup_join
from namelink.operators.tfidf import model_version, require_same_model_version
from namelink.sources import catalog
from namelink.sources.feature_tables import (
    FeatureTable,
    TermIndex,
    open_features,
    store_features,
    store_term_index,
)
from namelink.sources.state import BatchId, UpsertTable
from namelink.sources.storage import materialize
from namelink.sources.tables import PATENTS
from namelink.streaming.files import StreamSettings

_BEST_LINK = (
    "patent_company string, industry_company string, company_id bigint, sim double"
)


class ResolvedNameCache:
    """Cache of the best link, or its absence, for every name seen by a table's streams, stored alongside the table.

    Most incoming names are cache hits and do not need to be linked again. This pins the registry, the model and the
    dictionaries for the lifetime of the table; a different model is rejected. The registry features are also stored
    alongside the table, bucketed by core name, so cache misses read only the matching buckets. A term index, which is
    several times larger, is built lazily the first time a small batch contains a name without a core.
    """

    def __init__(self, table: UpsertTable, registry: DataFrame, featurizer: Featurizer):
        require_same_model_version(registry, featurizer.model)
        path = f"{table.folder.path}/resolved_names"
        self._known = UpsertTable(
            table.spark, path, ["patent_company"], _BEST_LINK, table.n_buckets
        )
        self._known.require_model(model_version(featurizer.model))
        self._contenders, self._index = _load_or_create_candidates(
            registry, f"{table.folder.path}/registry"
        )
        self._featurizer = featurizer

    def resolve(self, batch_df: DataFrame) -> DataFrame:
        """Return (patent_company, industry_company, company_id, sim) per name in the batch, with nulls if unlinked."""
        cached = materialize(self._known.rows_for(batch_df), "known")
        new_names = materialize(
            batch_df.select("patent_company")
            .distinct()
            .join(cached, "patent_company", "left_anti"),
            "names",
        )
        if new_names.isEmpty():
            return cached
        features = materialize(
            self._featurizer.featurize(new_names.toDF("company_name")), "features"
        )
        candidates = self._contenders.partners_of(features, self._index)
        best_links = select_best_links(link(features, candidates), candidates)
        resolved = materialize(
            new_names.join(best_links, "patent_company", "left"), "resolved"
        )
        self._known.upsert(resolved)
        return cached.unionByName(resolved)


def _load_or_create_candidates(
    registry: DataFrame, folder: str
) -> tuple[FeatureTable, Callable[[], TermIndex]]:
    """Return the table of best-link candidates in `folder`, created on first use, and a lazy term index builder."""
    spark = registry.sparkSession
    database = f"namelink_{uuid.uuid5(uuid.NAMESPACE_URL, folder).hex}"
    catalog.create_database(spark, database, folder)
    existing = catalog.find_table(spark, table_name := f"{database}.contenders")
    if existing is None or existing.summary is None:
        if "company_id" not in registry.columns:
            registry = registry.withColumn("company_id", F.lit(None).cast("bigint"))
        store_features(
            deduplicate_registry_features(registry), table_name, carried=["company_id"]
        )
    candidates = open_features(spark, table_name)
    return candidates, cache(
        partial(store_term_index, candidates, f"{table_name}_by_term")
    )


def link_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> UpsertTable:
    """Return the sink table for `start_linking`."""
    return UpsertTable(
        spark,
        path,
        ["patent_id", "patent_company"],
        f"patent_id bigint, {_BEST_LINK}",
        n_buckets,
    )


def start_linking(
    input_dir: str,
    table: UpsertTable,
    registry: DataFrame,
    featurizer: Featurizer,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert the best link, if any, for each patent and name. `registry` holds each name's features and `company_id`.

    Rows do not depend on earlier input, so streams with different checkpoints may write to one table sequentially.
    """
    name_cache = ResolvedNameCache(table, registry, featurizer)

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(
            lookup_join(
                batch_df.distinct(),
                name_cache.resolve(batch_df),
                "patent_company",
                "left",
            ),
            batch_id=batch_id,
        )

    return settings.start_batches(
        explode_assignees(settings.read(table.spark, input_dir, PATENTS), "patent_id"),
        upsert_batch,
    )


def catalog_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> UpsertTable:
    """Return the sink table for `start_catalog`."""
    schema = (
        "company_name string, first_loaded_at timestamp_ntz, last_loaded_at timestamp_ntz, n_patents bigint, "
        "province string, city string, district string, core string"
    )
    return UpsertTable(
        spark, path, ["company_name"], schema, n_buckets, one_stream=True
    )


def start_catalog(
    input_dir: str, table: UpsertTable, parser: NameParser, settings: StreamSettings
) -> StreamingQuery:
    """Upsert each assignee spelling with its parsed fields, first and last load times and distinct patent count."""
    mentions = explode_assignees(
        settings.read(table.spark, input_dir, PATENTS), "patent_id", "loaded_at"
    )
    distinct_mentions = mentions.drop("loaded_at").dropDuplicates()
    assignee_stats = (
        mentions.drop("patent_id")
        .unionByName(distinct_mentions, allowMissingColumns=True)
        .groupBy(F.col("patent_company").alias("company_name"))
        .agg(
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count("patent_id").alias("n_patents"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        table.upsert(parser.parse(batch_df, COMPOSITION_FIELDS), batch_id=batch_id)

    return settings.start_batches(assignee_stats, upsert_batch)


def match_rate_table(
    spark: SparkSession, path: str, n_buckets: int | None = None
) -> UpsertTable:
    """Return the sink table for `start_match_rate`."""
    schema = "published_on date, n_mentions bigint, n_linked bigint, match_rate double"
    return UpsertTable(
        spark, path, ["published_on"], schema, n_buckets, one_stream=True
    )


def start_match_rate(
    input_dir: str,
    table: UpsertTable,
    registry: DataFrame,
    featurizer: Featurizer,
    settings: StreamSettings,
) -> StreamingQuery:
    """Upsert, per publication date, the counts of distinct mentions and of those linked to the `registry` features."""
    name_cache = ResolvedNameCache(table, registry, featurizer)
    published = settings.read(table.spark, input_dir, PATENTS).filter(
        "published_at IS NOT NULL"
    )
    distinct_mentions = explode_assignees(
        published, F.expr("date(published_at) AS published_on"), "patent_id"
    ).dropDuplicates()

    def upsert_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        daily_counts = (
            lookup_join(
                batch_df, name_cache.resolve(batch_df), "patent_company", "left"
            )
            .selectExpr(
                "published_on", "1L AS n_mentions", "nvl2(sim, 1L, 0L) AS n_linked"
            )
            .unionByName(table.rows_for(batch_df).drop("match_rate"))
            .groupBy("published_on")
            .agg(
                F.sum("n_mentions").alias("n_mentions"),
                F.sum("n_linked").alias("n_linked"),
            )
        )
        table.upsert(
            daily_counts.withColumn("match_rate", F.expr("n_linked / n_mentions")),
            batch_id=batch_id,
        )

    return settings.start_batches(distinct_mentions, upsert_batch)
