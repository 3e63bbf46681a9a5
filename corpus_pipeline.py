"""Build a training mix from raw documents: filter by quality, deduplicate, decontaminate and redact secrets.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. `sf_dir` is the data
directory containing the `documents`, `labels` and `benchmark` tables. Every stage except the last preserves its input
columns, regardless of their names, and all stages accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.decontamination import find_leaks
from namelink.llm.documents import read_table, store
from namelink.llm.quality import (
    grade_documents,
    grades_from_labels,
    train_quality_model,
)
from namelink.llm.queries import standard_mix
from namelink.llm.secret_examples import generate_synthetic_findings
from namelink.llm.secret_scan import redact_secrets, train_secret_model
from namelink.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and toxic documents using a classifier trained on the labels. Null and blank texts count as junk."""
    ratings = grades_from_labels(read_table(spark, sf_dir, "labels"))
    model = train_quality_model(read_table(spark, sf_dir, "documents"), ratings)
    return (
        grade_documents(_with_original_row(docs), model)
        .filter("keep")
        .select("original.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the row with the smallest id per group.

    Null, empty and blank texts have no words, so they are treated as duplicates of each other.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Null and empty texts are kept; duplicates get the same result."""
    scanned_df = find_leaks(
        _with_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return scanned_df.filter(F.size("leaks") == 0).select("original.*")


def scrub_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update `n_chars` on affected rows. Keeps all rows; null and empty texts are unchanged."""
    scanned_df = redact_secrets(
        _with_original_row(docs),
        train_secret_model(generate_synthetic_findings(spark)),
        "original.source",
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("original.n_chars")
    )
    updated_row = (
        F.col("original").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return scanned_df.select(updated_row.alias("updated")).select("updated.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return one row per document occurrence, with its `epoch`, the words `taken` and their `spans` in the mix order.

    Documents that do not fit within their source's target, or that have no words, are excluded.
    """
    return standard_mix(docs).documents(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", scrub_secrets),
    ("source_mixing", mix_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each stage's output is written to Parquet and read back by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select `text` plus the full row as a struct, so an operator's output columns cannot overwrite input columns."""
    return docs.select("text", F.struct("*").alias("original"))
