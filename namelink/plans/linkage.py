"""Record linkage jobs that read catalog tables or text files and write features and matches."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from namelink.functions.compare import DEFAULT_THRESHOLD, round_to_decimals
from namelink.functions.text import normalize_name
from namelink.operators.features import attach_features, distinct_pair_names
from namelink.operators.linking import (
    MATCH_COLUMNS,
    PAIR_COLUMNS,
    link,
    link_with_line_counts,
    link_nearest,
    score_pairs,
)
from namelink.operators.names import distinct_assignee_names, distinct_registry_names
from namelink.operators.similarity import DEFAULT_CANDIDATES
from namelink.operators.skew import repeat_rows
from namelink.plans.resources import Resources
from namelink.sources.catalog import overwrite_table
from namelink.sources.feature_tables import (
    open_feature_blocks,
    open_features,
    store_features,
)
from namelink.sources.storage import materialize
from namelink.sources.tables import require_columns
from namelink.sources.text_files import read_name_list, write_match_list

log = logging.getLogger(__name__)

NAME_LISTS = ("assignee", "registry")


def vectorize_registry(
    spark: SparkSession, registry_table: str, feature_table: str, resources: Resources
) -> DataFrame:
    """Overwrite an ORC table with the vector and composition of each distinct registry name."""
    return store_features(
        resources.load(spark).featurize(read_registry_names(spark, registry_table)),
        feature_table,
    )


def vectorize_assignees(
    spark: SparkSession, patent_table: str, feature_table: str, resources: Resources
) -> DataFrame:
    """Overwrite an ORC table with the vector and composition of each distinct organization named on a patent."""
    return store_features(
        resources.load(spark).featurize(read_assignee_names(spark, patent_table)),
        feature_table,
    )


def match_feature_tables(
    spark: SparkSession,
    assignee_features: str,
    registry_features: str,
    match_table: str,
    threshold: float = DEFAULT_THRESHOLD,
    n_candidates: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Overwrite `match_table` with each assignee's nearest non-conflicting registry names, reading only feature tables.

    The features may be generated externally. Raises an error if they are incomplete or come from different term models.
    """
    assignees, registry = (
        open_features(spark, table).rows
        for table in (assignee_features, registry_features)
    )
    return overwrite_table(
        link_nearest(assignees, registry, n_candidates, threshold), match_table
    )


def match_feature_blocks(
    spark: SparkSession,
    assignee_blocks: str,
    registry_blocks: str,
    match_table: str,
    threshold: float = DEFAULT_THRESHOLD,
    n_candidates: int = DEFAULT_CANDIDATES,
) -> DataFrame:
    """Overwrite `match_table` with the matches between two tables that store features as sparse matrix blocks.

    Scores use the stored weights as is. The nearest-neighbor search covers the whole registry, so the result does not
    depend on how names are grouped into blocks.
    """
    assignees, registry = (
        open_feature_blocks(spark, table)
        for table in (assignee_blocks, registry_blocks)
    )
    return overwrite_table(
        link_nearest(assignees, registry, n_candidates, threshold), match_table
    )


def link_feature_tables(
    spark: SparkSession,
    assignee_features: str,
    registry_features: str,
    match_table: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Overwrite `match_table` with all pairs from two stored feature tables that satisfy the link rule."""
    return overwrite_table(
        stored_links(spark, assignee_features, registry_features, threshold),
        match_table,
    )


def stored_links(
    spark: SparkSession,
    assignee_features: str,
    registry_features: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the links between two feature tables. Tables written by `store_features` use a bucketed join."""
    feature_tables = [
        open_features(spark, table) for table in (assignee_features, registry_features)
    ]
    has_skew_stats = all(
        features.crowded_cores is not None for features in feature_tables
    )
    skewed_cores = (
        sorted({core for features in feature_tables for core in features.crowded_cores})
        if has_skew_stats
        else None
    )
    return link(
        *(features.rows for features in feature_tables), threshold, skewed_cores
    ).select(*MATCH_COLUMNS)


def link_assignees(
    spark: SparkSession,
    patent_table: str,
    registry_table: str,
    match_table: str,
    resources: Resources,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Overwrite `match_table` with all pairs of assignee and registry names that satisfy the link rule."""
    name_tables = read_assignee_names(spark, patent_table), read_registry_names(
        spark, registry_table
    )
    assignees, registry = resources.load(spark).store(*name_tables)
    return overwrite_table(
        link(assignees, registry, threshold).select(*MATCH_COLUMNS), match_table
    )


def link_with_learned_words(
    spark: SparkSession,
    patent_table: str,
    registry_table: str,
    match_table: str,
    words_folder: str,
    resources: Resources,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Overwrite `match_table` with the links found by segmenting out-of-lexicon text with a learned vocabulary.

    The vocabulary and its term model are loaded from `words_folder`, or learned from the corpus if missing.
    Each pair includes both names' tokens and a `gained` flag, true if the default segmenter and model do not link it.
    """
    featurizer = replace(resources, learned_words=words_folder).load(spark)
    features = featurizer.store(
        read_assignee_names(spark, patent_table),
        read_registry_names(spark, registry_table),
    )
    links = materialize(link(*features, threshold).select(*MATCH_COLUMNS), "links")
    tokenized = featurizer.parser.segmenter.with_words(
        distinct_pair_names(links), normalize_name("company_name"), "words"
    )
    tokenized = materialize(tokenized, "words")
    baseline_scores = score_pairs(
        links, replace(resources, learned_words=None).load(spark), threshold
    )
    tokens = (
        F.array_join(f"{side}.words", " ").alias(f"{side}_tokens")
        for side in ("patent", "industry")
    )
    enriched = attach_features(baseline_scores, tokenized, tokenized, ["words"])
    return overwrite_table(
        enriched.select(*MATCH_COLUMNS, *tokens, (~F.col("linked")).alias("gained")),
        match_table,
    )


def link_name_files(
    spark: SparkSession,
    base_folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    resources: Resources | None = None,
) -> DataFrame:
    """Link the `assignee` and `registry` name lists under `base_folder` and overwrite its `matches` with the result.

    Writes one match per pair of input lines, so duplicate names produce duplicate matches but are scored only once.
    The dictionaries and model are also loaded from `base_folder`, unless `resources` is given.
    """
    name_lists = [read_name_list(spark, f"{base_folder}/{name}") for name in NAME_LISTS]
    assignees, registry = (
        (resources or Resources.in_folder(base_folder)).load(spark).store(*name_lists)
    )
    pairs = link_with_line_counts(assignees, registry, threshold).select(
        *PAIR_COLUMNS, round_to_decimals("cosine", 2).alias("sim"), "copies"
    )
    observation = Observation()
    metrics = map(
        F.expr, ["nvl(sum(copies), 0) AS n_matches", "nvl(max(copies), 1) AS most"]
    )
    matches = repeat_rows(
        materialize(pairs.observe(observation, *metrics), "pairs"),
        "copies",
        observation.get["most"],
    )
    write_match_list(matches, f"{base_folder}/matches")
    log.info(
        "Wrote %d matches to %s/matches", observation.get["n_matches"], base_folder
    )
    return matches


def read_registry_names(spark: SparkSession, table: str) -> DataFrame:
    """Read the distinct company names from a registry table in the catalog."""
    return distinct_registry_names(
        require_columns(spark.table(table), "company_name string", f"registry {table}")
    )


def read_assignee_names(spark: SparkSession, table: str) -> DataFrame:
    """Read the distinct organization names from a patent table in the catalog."""
    required_schema = "chr_assigneetype string, chr_assignee string"
    return distinct_assignee_names(
        require_columns(spark.table(table), required_schema, f"patent table {table}")
    )
