"""Queries that extract, normalise, segment, parse and vectorise names."""

from pyspark.sql import DataFrame, SparkSession

from namelink.functions.compare import LOCATION_FIELDS, composition_from_json
from namelink.functions.text import normalize_name, strip_white_space
from namelink.operators import names, parsing
from namelink.operators.segmentation import (
    Segmenter,
    Tokenizer,
    with_most_probable_segmentation,
)
from namelink.operators.sizing import repartition_if_small
from namelink.operators.tfidf import compute_term_weights
from namelink.plans import publishing
from namelink.sources.tables import PATENTS, REGISTRY, read_table
from namelink.workspace import Workspace


def registry_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct registry names with spaces removed, each with its minimum company id and record count."""
    return names.registry_names(read_table(spark, data_dir, REGISTRY))


def assignee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct organisation names in the patents' assignee lists, each with its patent count."""
    return names.assignee_names(read_table(spark, data_dir, PATENTS))


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each registry record's name for similarity scoring."""
    return read_table(spark, data_dir, REGISTRY).select(
        "company_id", normalize_name("company_name").alias("normalized_name")
    )


def segment_names(
    spark: SparkSession, data_dir: str, tokenizer: Tokenizer | None = None
) -> DataFrame:
    """Segment each registry name into tagged tokens, using longest match against the lexicon or the given tokenizer."""
    workspace = Workspace.of(spark, data_dir)
    segmenter = (
        Segmenter(workspace.lexicon, tokenizer) if tokenizer else workspace.segmenter
    )
    return parsing.tagged_tokens(
        _read_registry_records(spark, data_dir), segmenter, "company_id"
    ).drop("in_lexicon")


def segment_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most probable segmentation of each normalised registry name.

    This resolves overlapping words better than longest match.
    """
    lexicon = Workspace.of(spark, data_dir).lexicon
    segmented = with_most_probable_segmentation(
        _read_registry_records(spark, data_dir), normalize_name("company_name"), lexicon
    )
    return segmented.selectExpr(
        "company_id", "array_join(words, ' ') AS tokens", "log_prob"
    )


def split_legal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip development zones from each registry name and split it into stem, legal form and branch suffix."""
    suffixes = Workspace.of(spark, data_dir).suffixes
    return parsing.split_legal_form(
        repartition_if_small(_read_registry_records(spark, data_dir), "company_id"),
        suffixes,
    ).drop("company_name")


def extract_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the province, city and district in each registry name as full place names, plus the remaining core."""
    return (
        Workspace.of(spark, data_dir)
        .parser.written_places(_read_registry_records(spark, data_dir))
        .drop("company_name")
    )


def infer_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registry name's location fields, inferring a missing province or city from the place hierarchy."""
    parser = Workspace.of(spark, data_dir).parser
    return parser.parse(
        _read_registry_records(spark, data_dir), [*LOCATION_FIELDS, "inferred"]
    ).drop("company_name")


def parse_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each registry name into province, city, district, brand, trade, legal suffix and core."""
    return (
        Workspace.of(spark, data_dir)
        .parser.parse(_read_registry_records(spark, data_dir))
        .drop("company_name")
    )


def export_compositions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each assignee name's location and core as JSON for downstream systems, and parse it back into columns."""
    workspace = Workspace.of(spark, data_dir)
    patents = workspace.in_catalog(PATENTS)
    target = workspace.new_table_name("compositions")
    stored = publishing.publish_compositions(
        spark, patents, target, workspace.dictionary_resources
    )
    return stored.withColumn("parts", composition_from_json("composition_json")).select(
        *stored.columns, "parts.*"
    )


def vectorize_raw_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the saved model to each company's unnormalised business scope, returning one row per company and term."""
    workspace = Workspace.of(spark, data_dir)
    scope = strip_white_space("business_scope")
    return compute_term_weights(
        workspace.table(REGISTRY),
        "company_id",
        scope,
        workspace.segmenter,
        workspace.model,
    )


def _read_registry_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, REGISTRY).select("company_id", "company_name")
