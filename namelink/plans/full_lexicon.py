"""Expand the custom lexicon into a full dictionary. No step limits the vocabulary size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namelink.functions.text import HAN
from namelink.learning.tagger import is_valid_annotation
from namelink.operators.segmentation import Segmenter
from namelink.operators.skew import top_n_per_key
from namelink.operators.tfidf import compute_document_frequencies
from namelink.sources import storage
from namelink.sources.dictionary_files import overwrite_lexicon, read_lexicon


def build_full_lexicon(
    spark: SparkSession,
    tagged_table: str,
    corpus_table: str,
    registry_table: str,
    lexicon_path: str,
    output_path: str,
) -> DataFrame:
    """Overwrite `output_path` with the lexicon plus all tagged-name and corpus words, and evaluate it on the registry.

    A missing frequency defaults to the word's count in the segmented corpus plus 1. Returns
    (word, origin, freq, tag, n_registry_uses), where `n_registry_uses` counts occurrences in registry names and
    business scopes using the reloaded dictionary. Any job can then use `output_path` as its lexicon.
    """
    if f"{storage.qualify_path(spark, lexicon_path)}/".startswith(
        f"{storage.qualify_path(spark, output_path).rstrip('/')}/"
    ):
        raise ValueError(f"Writing to {output_path} would overwrite the custom lexicon")
    corpus = spark.table(corpus_table).selectExpr("line_text AS text")
    vocabulary = build_vocabulary(
        read_lexicon(spark, lexicon_path), spark.table(tagged_table), corpus
    )
    vocabulary = storage.materialize(vocabulary, "words")
    word_counts = vocabulary.join(
        count_word_occurrences(corpus, Segmenter(vocabulary)), "word", "left"
    )
    overwrite_lexicon(
        word_counts.withColumn("freq", F.expr("nvl(freq, 1 + nvl(n_uses, 0))")),
        output_path,
    )

    saved_lexicon = storage.materialize(read_lexicon(spark, output_path), "lexicon")
    texts = spark.table(registry_table).selectExpr(
        "explode(array(company_name, business_scope)) AS text"
    )
    return (
        saved_lexicon.join(vocabulary.select("word", "origin"), "word")
        .join(count_word_occurrences(texts, Segmenter(saved_lexicon)), "word", "left")
        .selectExpr(
            "word", "origin", "freq", "tag", "nvl(n_uses, 0) AS n_registry_uses"
        )
    )


def build_vocabulary(
    lexicon: DataFrame, tagged_names: DataFrame, corpus: DataFrame
) -> DataFrame:
    """Return (word, origin, freq, tag), deduplicated by word with origin precedence 'lexicon', 'tagged', 'corpus'.

    New words must consist of two or more Han characters. Words from valid annotations are tagged with their most
    frequent role, with ties broken alphabetically. Corpus words come from segmenting the corpus with the lexicon.
    """
    spans = tagged_names.filter(is_valid_annotation()).selectExpr("inline(spans)")
    tagged_words = spans.groupBy("word").agg(
        F.mode("word_role", deterministic=True).alias("tag")
    )
    corpus_terms = compute_document_frequencies(corpus, Segmenter(lexicon))
    new_words = tagged_words.selectExpr(
        "word", "'tagged'", "NULL AS freq", "tag", "2"
    ).union(
        corpus_terms.selectExpr("term", "'corpus'", "NULL AS freq", "NULL AS tag", "3")
    )
    lexicon_words = lexicon.selectExpr(
        "word", "'lexicon' AS origin", "freq", "tag", "1 AS precedence"
    )
    candidates = lexicon_words.union(
        new_words.filter(F.col("word").rlike(rf"\A{HAN}{{2,}}+\z"))
    )
    return top_n_per_key(candidates, ["word"], ["precedence"], 1).drop(
        "precedence", "rank"
    )


def count_word_occurrences(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return (word, n_uses): each lexicon word's token count in the texts. Each distinct `text` is segmented once."""
    tokenized = segmenter.with_tokens(
        texts.groupBy("text").count(), F.col("text"), "text"
    )
    words = tokenized.selectExpr("count", "inline(text)").filter("tag IS NOT NULL")
    return words.groupBy("word").agg(F.sum("count").alias("n_uses"))
