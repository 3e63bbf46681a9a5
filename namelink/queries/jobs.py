"""End-to-end jobs that run on a directory of input tables."""

import uuid
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.operators.features import explode_feature_terms
from namelink.operators.registry_changes import new_name_documents
from namelink.plans import (
    full_lexicon,
    linkage,
    publishing,
    quarantine,
    relinking,
    term_model,
)
from namelink.session import run_concurrently
from namelink.sources import catalog, tables
from namelink.sources.text_files import write_name_list
from namelink.workspace import Workspace


def train_tfidf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the TF-IDF model on the corpus text files and save it for matching."""
    workspace = Workspace.of(spark, data_dir)
    input_paths = run_concurrently(
        spark, workspace.export_corpus, lambda: workspace.lexicon_file
    )
    return term_model.train_model(spark, *input_paths, workspace.model_path).select(
        "term", "df", "idf"
    )


def vectorize_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each registry name's vector and parsed components, and return one row per name and term."""
    return explode_feature_terms(
        spark.table(Workspace.of(spark, data_dir).registry.vectorize())
    )


def vectorize_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each assignee name's vector and parsed components, and return one row per name and term."""
    return explode_feature_terms(
        spark.table(Workspace.of(spark, data_dir).assignees.vectorize())
    )


def match_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the stored features: keep each assignee's ten nearest registry names, then drop those that conflict."""
    workspace = Workspace.of(spark, data_dir)
    assignees = workspace.assignees.feature_table()
    registry = workspace.registry.feature_table()
    return linkage.match_feature_tables(
        spark, assignees, registry, workspace.new_table_name("matches")
    )


def link_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all links from the stored feature tables alone, using a bucketed join."""
    workspace = Workspace.of(spark, data_dir)
    assignees = workspace.assignees.feature_table()
    registry = workspace.registry.feature_table()
    return linkage.link_feature_tables(
        spark, assignees, registry, workspace.new_table_name("links")
    )


def link_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the raw tables, find every registry name that could be the same organisation as each patent assignee."""
    workspace = Workspace.of(spark, data_dir)
    patents = workspace.in_catalog(tables.PATENTS)
    registry = workspace.in_catalog(tables.REGISTRY)
    return linkage.link_assignees(
        spark,
        patents,
        registry,
        workspace.new_table_name("links"),
        workspace.resources(),
    )


def apply_review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the links, excluding pairs reviewers rejected and including those they confirmed, with each one's status."""
    workspace = Workspace.of(spark, data_dir)
    sources = map(
        workspace.in_catalog, (tables.PATENTS, tables.REGISTRY, tables.REVIEWS)
    )
    return publishing.publish_reviewed_links(
        spark, *sources, workspace.new_table_name("links"), workspace.resources()
    )


def build_full_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lexicon extended with words from tagged names and the corpus, and count their registry occurrences."""
    workspace = Workspace.of(spark, data_dir)
    sources = map(
        workspace.in_catalog, (tables.TAGGED_NAMES, tables.CORPUS, tables.REGISTRY)
    )
    return full_lexicon.build_full_lexicon(
        spark, *sources, workspace.lexicon_file, workspace.new_path("lexicon")
    )


def link_with_learned_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link names, segmenting out-of-lexicon text with a learned vocabulary.

    Returns each pair's tokens and whether the pair was gained by that segmentation.
    """
    workspace = Workspace.of(spark, data_dir)
    sources = map(workspace.in_catalog, (tables.PATENTS, tables.REGISTRY))
    target = workspace.new_table_name("links")
    resources = replace(
        workspace.dictionary_resources, corpus=workspace.export_corpus()
    )
    return linkage.link_with_learned_words(
        spark, *sources, target, workspace.words_path, resources
    )


def relink_after_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the model between vectorising the registry and the assignees, then recompute stale features and match.

    The final job opens the same storage under a different database name to simulate a separate, later application.
    """
    workspace = Workspace.of(spark, data_dir)
    folder, initial_db, relink_db = workspace.new_path("storage"), *(
        f"run_{uuid.uuid4().hex[:12]}" for _ in range(2)
    )
    resources = replace(workspace.dictionary_resources, model=f"{folder}/model")
    catalog.create_database(spark, initial_db, folder)
    term_model.fit_model(workspace.corpus, workspace.segmenter, resources.model)
    linkage.vectorize_registry(
        spark,
        workspace.in_catalog(tables.REGISTRY),
        f"{initial_db}.registry",
        resources,
    )
    term_model.add_documents(
        new_name_documents(workspace.table(tables.CHANGES)),
        workspace.segmenter,
        resources.model,
    )
    linkage.vectorize_assignees(
        spark,
        workspace.in_catalog(tables.PATENTS),
        f"{initial_db}.assignees",
        resources,
    )
    return relinking.relink(
        spark,
        f"{relink_db}.assignees",
        f"{relink_db}.registry",
        f"{relink_db}.matches",
        resources,
        folder,
    )


def link_name_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link two name lists read from text files, and write the matches as TSV."""
    workspace = Workspace.of(spark, data_dir)
    folder = workspace.new_path("name_files")
    lines = workspace.table(tables.NAME_FILES)
    export_tasks = [
        partial(
            write_name_list,
            lines.filter(F.col("list_name") == name),
            f"{folder}/{name}",
        )
        for name in linkage.NAME_LISTS
    ]
    resources, *_ = run_concurrently(spark, workspace.resources, *export_tasks)
    return linkage.link_name_files(spark, folder, resources=resources)


def quarantine_unusable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the registry and patent rows that cannot be matched, and count them by record and reason."""
    sources = (
        spark.read.parquet(tables.table_path(data_dir, name))
        for name in (tables.REGISTRY, tables.PATENTS)
    )
    validation_results = quarantine.quarantine_records(
        *sources, Workspace.of(spark, data_dir).new_path("quarantine")
    )
    return quarantine.count_rejections(*validation_results)
