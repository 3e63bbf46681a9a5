"""Rerun matching after a term model change, using only the stored outputs of earlier jobs."""

import logging

from pyspark.sql import DataFrame, SparkSession

from namelink.functions.compare import COMPOSITION_FIELDS, DEFAULT_THRESHOLD
from namelink.operators.features import Featurizer, vectorize_names
from namelink.operators.similarity import DEFAULT_CANDIDATES
from namelink.operators.tfidf import model_version
from namelink.plans import linkage
from namelink.plans.resources import Resources
from namelink.sources import catalog
from namelink.sources.feature_tables import open_features, store_features

log = logging.getLogger(__name__)


def relink(
    spark: SparkSession,
    assignee_features: str,
    registry_features: str,
    match_table: str,
    resources: Resources,
    storage_folder: str | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    n_candidates: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Refresh feature tables built with an older model, then match them and overwrite `match_table`.

    `storage_folder` is the database location, needed if the database is neither in the catalog nor in the warehouse.
    """
    tables = assignee_features, registry_features, match_table
    databases = {table.rpartition(".")[0] for table in tables}
    if storage_folder and "" in databases:
        raise ValueError(
            "With a storage folder, tables must be named as database.table"
        )
    for database in databases if storage_folder else ():
        catalog.create_database(spark, database, storage_folder)
    featurizer = resources.load(spark)
    for table in (assignee_features, registry_features):
        refresh_features(spark, table, featurizer)
    return linkage.match_feature_tables(spark, *tables, threshold, n_candidates)


def refresh_features(spark: SparkSession, table: str, featurizer: Featurizer) -> None:
    """Recompute a feature table's vectors if their model version differs from the featurizer's.

    The table may hold the only copy of its names, so it is not replaced until the new vectors are complete.
    """
    features = open_features(spark, table)
    if model_version(features.rows) != model_version(featurizer.model):
        log.info("Renewing the vectors of %s", table)
        parsed = features.rows.select("company_name", *COMPOSITION_FIELDS)
        refreshed = vectorize_names(
            parsed, featurizer.parser.segmenter, featurizer.model
        )
        store_features(refreshed, table, n_buckets=features.n_buckets)
