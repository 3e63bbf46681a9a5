"""TF-IDF: document frequencies, frequency-ordered term ids and L2-normalized text vectors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.compare import l2_norm
from namelink.functions.text import strip_white_space
from namelink.operators.numbering import (
    BUCKET_COLUMN,
    ROW_KEY,
    repartition_by_bucket,
    apply_with_row_key,
    with_row_index,
)
from namelink.operators.segmentation import Segmenter
from namelink.operators.sizing import fits_broadcast
from namelink.operators.skew import lookup_join
from namelink.sources.storage import materialize, materialize_all

# If a model is too large to broadcast in full, broadcast only this many of its most frequent short terms.
COMMON_TERMS = 200_000
_COMMON_TERM_BYTES = 64

# Column metadata key for the model version, set on a model's `idf` column and each `vector` column derived from it.
MODEL_VERSION_KEY = "term_model"


def compute_document_frequencies(
    documents: DataFrame, segmenter: Segmenter
) -> DataFrame:
    """Return (term, df): the number of documents containing each term. The `text` is stripped but not normalized."""
    tokenized = segmenter.with_terms(
        documents.select("text"), strip_white_space("text"), "text"
    )
    return (
        tokenized.selectExpr("explode(array_distinct(text)) AS term")
        .groupBy("term")
        .agg(F.count("*").alias("df"))
    )


def with_idf(frequencies: DataFrame, n_documents: int) -> DataFrame:
    """Add the smoothed inverse document frequency, which is never below 1."""
    return frequencies.withColumn(
        "idf", F.log((1 + n_documents) / (1 + F.col("df"))) + 1
    )


def with_term_ids(frequencies: DataFrame) -> DataFrame:
    """Add a sequential, zero-based `term_id` in ascending order of document frequency."""
    return with_row_index(frequencies, ["df", "term"], "term_id")


def compute_term_weights(
    texts: DataFrame, key: str, text: Column, segmenter: Segmenter, model: DataFrame
) -> DataFrame:
    """Return (key, term, term_count, weight) per known term of each text, of any length. `key` must be unique."""

    def compute_weights(keyed: DataFrame) -> DataFrame:
        terms = segmenter.with_terms(keyed, F.col("term"), "term").withColumn(
            "term", F.explode_outer("term")
        )
        weight = F.col("count") * F.col("idf")
        norm = F.sqrt(
            F.sum(weight * weight).over(Window.partitionBy(key, BUCKET_COLUMN))
        )
        return lookup_join(
            terms.groupBy(*terms.columns).count(), model.select("term", "idf"), "term"
        ).select(
            key,
            "term",
            F.expr("int(count) AS term_count"),
            (weight / norm).alias("weight"),
        )

    return apply_with_row_key(texts.select(key, text.alias("term")), compute_weights)


def with_vector(
    names: DataFrame, text: Column, segmenter: Segmenter, model: DataFrame
) -> DataFrame:
    """Add each text's L2-normalized TF-IDF `vector`. Out-of-vocabulary terms are dropped before normalization.

    A vector lists (term, weight, term_id) in ascending order of document frequency. Term ids are model-specific, so
    the column metadata records the model version, and joins reject vectors with mismatched versions.
    """
    term_stats = (model if "term_id" in model.columns else with_term_ids(model)).select(
        "term", "term_id", "idf"
    )
    entry = "nvl2(idf, struct(term_id, term, term_count * idf AS weight), NULL)"
    normalized = "transform(_entries, e -> struct(e.term, e.weight / _length AS weight, e.term_id))"
    vector = F.expr(f"if(_length = 0, array(), {normalized})").alias(
        "vector", metadata=model.schema["idf"].metadata
    )

    def vectorize(keyed: DataFrame) -> DataFrame:
        tokenized = segmenter.with_terms(keyed, text, "_terms").withColumn(
            "_terms", F.array_join("_terms", " ")
        )
        return (
            with_term_entries(
                tokenized, term_stats, entry, F.desc("term_id"), COMMON_TERMS
            )
            .withColumn("_length", l2_norm("_entries"))
            .select(*keyed.columns, vector)
        )

    return apply_with_row_key(names, vectorize)


def encode_vector_terms(left: DataFrame, right: DataFrame) -> list[DataFrame]:
    """Encode each `vector` in two tables of distinct names as (term, weight), with ids as terms, rarest first.

    Joins shuffle and compare this representation. Existing model term ids are reused. If either side lacks them, as
    with externally generated vectors, ids are recomputed from term counts, and input terms may have any type and order.
    """
    require_same_model_version(left, right)
    tables = left, right
    if all(map(has_term_ids, tables)):
        vector = F.expr(
            "CAST(arrays_zip(vector.term_id, vector.weight) AS array<struct<term: long, weight: double>>)"
        )
        return [table.withColumn("vector", vector) for table in tables]

    terms = DataFrame.union(
        *(table.selectExpr("explode(vector.term) AS term") for table in tables)
    )
    ids = with_term_ids(terms.groupBy("term").agg(F.count("*").alias("df"))).drop("df")
    return materialize_all(
        [remap_term_ids(table.filter("size(vector) > 0"), ids) for table in tables],
        "vectors",
    )


def remap_term_ids(
    rows: DataFrame, ids: DataFrame, id_col: str = "term_id"
) -> DataFrame:
    """Rewrite each `vector` as sorted (term, weight), mapping terms to `id_col` in `ids`, which also has `term_id`."""
    by_term = "sort_array(transform(vector, e -> struct(e.term, e.weight)))"
    vector = F.expr(
        f"sort_array(zip_with(_entries, {by_term}, (id, e) -> struct(id.{id_col} AS term, e.weight)))"
    )
    term_type = (
        rows.schema["vector"].dataType.elementType["term"].dataType.simpleString()
    )
    entry = f"struct(CAST(term AS {term_type}), {id_col})"

    def remap_vectors(keyed: DataFrame) -> DataFrame:
        with_terms = keyed.withColumn("_terms", F.col("vector.term"))
        with_entries = with_term_entries(
            with_terms, ids, entry, F.desc("term_id"), COMMON_TERMS
        )
        return with_entries.withColumn("vector", vector).select(*rows.columns)

    return apply_with_row_key(rows, remap_vectors)


def has_term_ids(table: DataFrame) -> bool:
    """Return whether a table's vectors contain model term ids, which implies their terms are sorted rarest first."""
    return "term_id" in table.schema["vector"].dataType.elementType.names


def model_version(table: DataFrame) -> str | None:
    """Return the model version from a model's or vector table's metadata, or None if the model was never saved."""
    return table.schema["vector" if "vector" in table.columns else "idf"].metadata.get(
        MODEL_VERSION_KEY
    )


def require_same_model_version(*tables: DataFrame) -> None:
    """Raise ValueError if vectors or models differ in version, which would cause wrong scores and missed pairs."""
    if len(versions := set(map(model_version, tables)) - {None}) > 1:
        raise ValueError(
            f"The vectors come from different term models {sorted(versions)}; renew the older ones"
        )


def with_term_entries(
    tokenized: DataFrame,
    table: DataFrame,
    entry: str,
    frequency_desc: Column,
    n_common: int,
) -> DataFrame:
    """Replace `_terms` in keyed rows with sorted `_entries`: the non-null SQL `entry` values of the distinct terms.

    `entry` may reference `term_count` and the columns of `table`, the last of which is null only for unknown terms.
    The `n_common` most frequent terms use a broadcast join. Only rare terms, which cannot be hot keys, are shuffled to
    join a large table, and each input row is shuffled once, unexploded, to merge in the results. `_terms` may be a
    space-delimited string, which is smaller to shuffle than an array.
    """
    other_cols = tokenized.drop("_terms", *ROW_KEY).columns
    value_cols = table.drop("term").columns
    entries = F.expr(f"sort_array(collect_list(nvl2(term, {entry}, NULL))) AS _entries")

    def lookup_terms(rows: DataFrame, lookup_table: DataFrame) -> DataFrame:
        if dict(rows.dtypes)["_terms"] == "string":
            rows = rows.withColumn(
                "_terms", F.expr("array_remove(split(_terms, ' '), '')")
            )
        exploded = rows.selectExpr(
            "*", "posexplode_outer(array_distinct(_terms)) AS (_place, term)"
        )
        term_counts = exploded.withColumn(
            "term_count", F.expr("size(_terms) - size(array_remove(_terms, term))")
        )
        return term_counts.join(F.broadcast(lookup_table), "term", "left")

    if fits_broadcast(table):
        return (
            lookup_terms(tokenized, table).groupBy(*ROW_KEY, *other_cols).agg(entries)
        )
    short_terms = table.filter(F.octet_length("term") <= _COMMON_TERM_BYTES)
    tokenized, common_terms = materialize_all(
        [tokenized, short_terms.orderBy(frequency_desc).limit(n_common)], "terms"
    )
    unmatched = (
        lookup_terms(tokenized, common_terms)
        .filter(f"{value_cols[-1]} IS NULL AND term IS NOT NULL")
        .drop(*value_cols)
    )
    lookup_result = F.struct("term", "term_count", *value_cols)
    rare_terms = unmatched.join(table.hint("merge"), "term", "left").select(
        *ROW_KEY, lookup_result.alias("_rare")
    )
    combined = lookup_terms(
        repartition_by_bucket(
            tokenized.unionByName(rare_terms, allowMissingColumns=True), tokenized
        ),
        common_terms,
    ).select(
        *ROW_KEY,
        F.when(
            F.expr("_rare IS NULL AND nvl(_place, 0) = 0"), F.struct(*other_cols)
        ).alias("_others"),
        F.when(F.isnotnull(value_cols[-1]), lookup_result)
        .otherwise(F.col("_rare"))
        .alias("_answer"),
    )
    return (
        combined.select(*ROW_KEY, "_others", "_answer.*")
        .groupBy(*ROW_KEY)
        .agg(F.expr("collect_list(_others)[0] AS _others"), entries)
        .select(*ROW_KEY, "_others.*", "_entries")
    )
