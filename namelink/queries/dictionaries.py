"""Queries that load the dictionaries and report gaps in their coverage."""

from pyspark.sql import DataFrame, SparkSession

from namelink.operators import dictionaries, name_reports
from namelink.sources.dictionary_files import (
    read_gazetteer,
    read_lexicon,
    read_suffixes,
)
from namelink.sources.tables import GAZETTEER, REGISTRY, SUFFIXES, read_table
from namelink.workspace import Workspace


def load_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the words, frequencies and tags from the lexicon text file."""
    return read_lexicon(spark, Workspace.of(spark, data_dir).lexicon_file)


def load_name_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the gazetteer and legal suffix entries from their JSON files."""
    gazetteer_path, suffixes_path = Workspace.of(
        spark, data_dir
    ).export_name_dictionaries()
    places = dictionaries.flatten_gazetteer(read_gazetteer(spark, gazetteer_path))
    return places.unionByName(
        dictionaries.to_suffix_entries(read_suffixes(spark, suffixes_path))
    )


def district_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index from each district name to all cities and provinces with a district of that name."""
    return dictionaries.build_district_index(read_table(spark, data_dir, GAZETTEER))


def place_dictionary_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing and ambiguous gazetteer entries, and count the registry records affected by each."""
    workspace = Workspace.of(spark, data_dir)
    return name_reports.find_gazetteer_gaps(workspace.table(REGISTRY), workspace.parser)


def legal_suffix_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each legal suffix ends a registry name and is selected, to find any shadowed by earlier ones."""
    return name_reports.count_suffix_usage(
        read_table(spark, data_dir, REGISTRY), read_table(spark, data_dir, SUFFIXES)
    )
