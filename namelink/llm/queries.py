"""Predefined reports, each applying one operator with its production settings to a table in a data directory."""

import itertools
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.llm.clustering import cluster_points, quantize
from namelink.llm.decontamination import find_leaks
from namelink.llm.documents import read_table, store, text_or_empty
from namelink.llm.license_templates import BASE_TEMPLATES
from namelink.llm.licenses import scan_licenses
from namelink.llm.mixing import MixPlan, mix_sources
from namelink.llm.pseudonyms import pseudonymize
from namelink.llm.quality import (
    grade_documents,
    grades_from_labels,
    train_quality_model,
)
from namelink.llm.repeats import remove_repeats
from namelink.llm.secret_examples import generate_synthetic_findings
from namelink.llm.secret_scan import redact_secrets, train_secret_model
from namelink.llm.simhash import find_near_duplicate_groups
from namelink.llm.token_counts import count_tokens, tokenizer_path
from namelink.llm.warc import read_archive, with_responses, write_archive
from namelink.sources.storage import scratch_path

PSEUDONYM_SECRET_SETTING = "spark.namelink.pseudonym.secret"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with secrets redacted, along with its candidate and secret counts."""
    model = train_secret_model(generate_synthetic_findings(spark))
    return redact_secrets(
        read_table(spark, data_dir, "documents"), model, "source"
    ).select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        "text",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: the matched items, their minimum distance and maximum length."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias(
            "item_ids"
        ),
        F.array_min("leaks.distance").alias("min_distance"),
        F.array_max("leaks.n_chars").alias("longest_item"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the smallest ID in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of 2.
    """
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text with PII pseudonymized, along with the count and types of the replaced values.

    Set `spark.namelink.pseudonym.secret` in production: anyone can reverse pseudonyms generated with the default.
    """
    secret = spark.conf.get(PSEUDONYM_SECRET_SETTING, None)
    if secret is None:
        warnings.warn(
            f"{PSEUDONYM_SECRET_SETTING} is not set, so anyone can reverse these pseudonyms",
            stacklevel=2,
        )
        secret = "for demonstration only"
    return pseudonymize(read_table(spark, data_dir, "documents"), secret).select(
        "doc_id",
        "text",
        F.size("pii_kinds").cast("long").alias("n_pii"),
        _join_distinct_labels("pii_kinds").alias("pii_kinds"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license mentions per document. `n_base` through `base_labels` cover only the three base family names."""
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        _join_distinct_labels(base_matches["label"]).alias("base_labels"),
        _join_distinct_labels("licenses.label").alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of at least 400 bytes and report removal statistics and remaining text per document.

    The digest is computed over the remaining bytes. In `kept_text`, partial UTF-8 characters are replaced with U+FFFD.
    """
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=400
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed_spans") > 0).alias("has_repeats"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words `standard_mix` takes from each document, along with its source's size and target."""
    return standard_mix(read_table(spark, data_dir, "documents")).usage()


def standard_mix(docs_df: DataFrame) -> MixPlan:
    """Plan a mix with source weights 3, 1, 2, 3, ..., a budget of 150% of all words and at most 2 uses per document."""
    return mix_sources(
        docs_df, lambda _: itertools.cycle([3, 1, 2]), scale=1.5, max_repeats=2
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 512-token context window."""
    counts_df = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade (0 = toxic, 1 = junk, 2 = good) and whether it is likely to be good."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs_df, grades_from_labels(read_table(spark, data_dir, "labels"))
    )
    return grade_documents(docs_df, model).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write `pages` to a WARC archive in the scratch directory, then read it back and return each record's metadata.

    `payload_bytes` and `payload_digest` describe the full payload. For revisit records, `refers_to` is the page ID of
    the original response.
    """
    archive_dir = scratch_path(spark, "archive")
    write_archive(
        read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0
    )
    records_df = read_archive(spark, archive_dir).withColumn(
        "payload_bytes", F.length("payload").cast("long")
    )
    return with_responses(
        store(records_df.drop("payload"), "records"), "page_id", "payload_bytes"
    ).selectExpr(
        "page_id",
        "response.payload_bytes",
        "substring_index(payload_digest, ':', -1) AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', response.page_id, NULL) AS refers_to",
        "file",
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster assignments and inertia after 3 k-means iterations (k = 16) on vectors quantized to 1/64."""
    points_df = quantize(
        read_table(spark, data_dir, "embeddings"), n_dimensions=64, scale=64
    )
    clustering = cluster_points(points_df, n_clusters=16, n_rounds=3, seed=1)
    clusters = clustering.clusters().toArrow()
    cluster_stats_df = spark.createDataFrame(clusters).selectExpr(
        "cluster",
        "try_cast(inertia AS long) AS cluster_inertia",
        f"try_cast({sum(map(int, clusters['inertia'].to_pylist()))} AS long) AS inertia",
        "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256",
    )
    return clustering.assignments.join(F.broadcast(cluster_stats_df), "cluster").select(
        "vec_id",
        "cluster",
        "distance",
        "cluster_inertia",
        "inertia",
        "centroid_sha256",
        "n_candidates",
    )


def _join_distinct_labels(labels: Column | str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
