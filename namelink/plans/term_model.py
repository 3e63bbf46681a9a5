"""Training, persistence and incremental updates for the TF-IDF model.

The model is stored as a table (term, df, added_df, idf, term_id) because its vocabulary grows with the corpus.
`added_df` is the part of the document frequency `df` contributed by documents added after training. Term ids are
assigned rarest first. Readers see the previous model until a new one is committed. The model version is a hash of
its counts, so retraining on the same corpus does not invalidate stored vectors.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from namelink.operators.segmentation import Segmenter, Tokenizer
from namelink.operators.tfidf import (
    MODEL_VERSION_KEY,
    compute_document_frequencies,
    with_idf,
    with_term_ids,
)
from namelink.session import run_concurrently
from namelink.sources.dictionary_files import load_segmenter
from namelink.sources.state import StateFolder
from namelink.sources.text_files import read_corpus

_TERMS_SCHEMA = "term string, df bigint, added_df bigint, idf double, term_id bigint"
_ADDED_DOCUMENTS_SCHEMA = "document_id bigint, text string"


def train_model(
    spark: SparkSession,
    corpus_path: str,
    lexicon_path: str,
    model_path: str,
    tokenizer: Tokenizer | None = None,
) -> DataFrame:
    """Train on text files with one document per line, overwrite the saved model, and return the new model."""
    corpus = read_corpus(spark, corpus_path)
    return fit_model(corpus, load_segmenter(spark, lexicon_path, tokenizer), model_path)


def fit_model(documents: DataFrame, segmenter: Segmenter, model_path: str) -> DataFrame:
    """Train on the `text` column of `documents`, overwrite the saved model, and return the new model."""

    def compute_frequencies() -> DataFrame:
        return with_term_ids(
            compute_document_frequencies(documents, segmenter)
        ).withColumn("added_df", F.expr("0L"))

    return _save_model(
        *run_concurrently(documents.sparkSession, compute_frequencies, documents.count),
        [],
        model_path,
    )


def add_documents(
    documents: DataFrame, segmenter: Segmenter, model_path: str
) -> DataFrame:
    """Incrementally update the saved model with distinct (document_id, text) rows and return it.

    The result is the same as including them in the training corpus. Previously added documents are skipped.
    """
    spark = documents.sparkSession
    folder = StateFolder(spark, model_path)
    manifest = folder.require_manifest("term model")
    existing_ids = folder.read(_ADDED_DOCUMENTS_SCHEMA, *manifest["added"]).select(
        "document_id"
    )
    part = folder.write(documents.join(existing_ids, "document_id", "left_anti"))
    new_documents = folder.read(_ADDED_DOCUMENTS_SCHEMA, part)
    model = load_model(spark, model_path)
    n_new = new_documents.count()
    if not n_new:
        return model
    frequencies = (
        model.drop("idf", "term_id")
        .union(
            compute_document_frequencies(new_documents, segmenter).select(
                "term", "df", "df"
            )
        )
        .groupBy("term")
        .agg(F.sum("df").alias("df"), F.sum("added_df").alias("added_df"))
    )
    return _save_model(
        with_term_ids(frequencies),
        manifest["n_documents"] + n_new,
        [*manifest["added"], part],
        model_path,
    )


def has_model(spark: SparkSession, model_path: str) -> bool:
    """Return whether a committed model exists at `model_path`."""
    return StateFolder(spark, model_path).manifest() is not None


def load_model(spark: SparkSession, model_path: str) -> DataFrame:
    """Load the saved model, assigning term ids if it was saved without them."""
    folder = StateFolder(spark, model_path)
    manifest = folder.require_manifest("term model")
    model = folder.read(_TERMS_SCHEMA, manifest["terms"])
    if not manifest.get("numbered"):
        model = with_term_ids(model.drop("term_id"))
    return model.withMetadata(
        "idf", {MODEL_VERSION_KEY: manifest.get("version", manifest["terms"])}
    )


def _save_model(
    frequencies: DataFrame, n_documents: int, added_parts: list[str], model_path: str
) -> DataFrame:
    folder = StateFolder(frequencies.sparkSession, model_path)
    digest = Observation()
    model = with_idf(frequencies, n_documents)
    terms_part = folder.write(
        model.observe(
            digest, F.expr("hex(nvl(bit_xor(xxhash64(term, df)), 0)) AS counts")
        )
    )
    version = f"{n_documents}-{digest.get['counts']}"
    folder.commit(
        {
            "terms": terms_part,
            "n_documents": n_documents,
            "added": added_parts,
            "version": version,
            "numbered": True,
        }
    )
    return load_model(folder.spark, model_path)
