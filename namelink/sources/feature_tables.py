"""Catalog feature tables, either written by this library (bucketed by core) or produced by other applications."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from namelink.functions.compare import (
    COMPOSITION_FIELDS,
    DEFAULT_THRESHOLD,
    composition_from_json,
    l2_norm,
)
from namelink.operators import skew
from namelink.operators.features import FEATURE_SCHEMA, NUMBERED_FEATURE_SCHEMA
from namelink.operators.postings import SCORE_TOLERANCE, build_term_postings
from namelink.operators.tfidf import (
    MODEL_VERSION_KEY,
    has_term_ids,
    model_version,
    require_same_model_version,
)
from namelink.sources import catalog
from namelink.sources.storage import materialize
from namelink.sources.tables import require_columns

# Table property holding the term model version. Other applications may also set it.
MODEL_PROPERTY = "namelink.term_model"

# Row counts are stored for the top N skewed cores. Any other core accounts for less than 1/N of the names.
MAX_COUNTED_CORES = 1000

_BLOCK_COLUMNS = {
    "company_names": "string",
    "compositions": "string",
    "features": "double",
    "indices": "long",
    "indptr": "int",
    "shape": "long",
}


@dataclass(frozen=True)
class TermIndex:
    """An inverted index of features by each `term` needed to find matches with cosine similarity above `threshold`."""

    rows: DataFrame
    location: str
    n_buckets: int
    threshold: float

    def partners_of(self, query_df: DataFrame) -> DataFrame:
        """Return distinct candidates covering all matches for the query features, reading only their term buckets."""
        require_same_model_version(query_df, self.rows)
        terms_df = materialize(
            _index_by_term(query_df, self.threshold).select("term").distinct(), "terms"
        )
        bucket_rows = (
            terms_df.select(_bucket("term", self.n_buckets)).distinct().collect()
        )
        postings_df = _read_buckets(
            query_df.sparkSession, self, (bucket for (bucket,) in bucket_rows)
        )
        return (
            skew.lookup_join(postings_df, terms_df, "term", "left_semi")
            .drop("term")
            .distinct()
        )


@dataclass(frozen=True)
class FeatureTable:
    """A table with one feature row per name, plus bucketing and skew metadata if written by `store_features`."""

    rows: DataFrame
    location: str | None = None
    n_buckets: int | None = None
    crowded_cores: Mapping[str, int] | None = None

    def partners_of(
        self,
        query_df: DataFrame,
        index: TermIndex | Callable[[], TermIndex] | None = None,
    ) -> DataFrame:
        """Return distinct candidates covering all possible links for the query features, using bucket pruning.

        Reads the buckets for the query cores and the empty core. Names without a core are looked up in `index`, a term
        index of this table, which covers matches down to its own threshold. Such names trigger a full scan if there is
        no index or if the cores already span most buckets, so a callable `index` is only evaluated when needed.
        """
        if not self.n_buckets:
            return self.rows
        cores = query_df.filter("size(vector) > 0").selectExpr(
            "core = '' AS anywhere", "explode(array(core, '')) AS core"
        )
        bucket_rows = (
            cores.select("anywhere", _bucket("core", self.n_buckets))
            .distinct()
            .collect()
        )
        buckets = sorted({bucket for _, bucket in bucket_rows})
        by_core = _read_buckets(query_df.sparkSession, self, buckets)
        if not any(has_empty_core for has_empty_core, _ in bucket_rows):
            return by_core
        if index is None or 2 * len(buckets) > self.n_buckets:
            return self.rows
        index = index() if callable(index) else index
        by_term = index.partners_of(query_df.filter("core = ''")).filter(
            ~_bucket("core", self.n_buckets).isin(buckets)
        )
        return by_core.unionByName(materialize(by_term, "partners"))


def store_features(
    features: DataFrame,
    table: str,
    carried: Sequence[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Overwrite an ORC table with features and the `carried` passthrough columns, and record the term model version.

    Rows are bucketed and sorted by core; `n_buckets` defaults to the session's shuffle partition count. Tables with the
    same bucket count can be joined without a shuffle, except for skewed cores, whose row counts are also stored.
    Vectors that lack term ids, such as external features from `validate_features`, are stored without them.
    """

    def summarize(written_df: DataFrame) -> dict:
        skewed_cores_df = (
            written_df.groupBy("core").count().filter(f"count > {skew.TILE_ROWS}")
        )
        core_counts = (
            skewed_cores_df.orderBy(F.desc("count"), "core")
            .limit(MAX_COUNTED_CORES)
            .collect()
        )
        return {"n_buckets": n_buckets, "crowded_cores": dict(core_counts)}

    n_buckets = n_buckets or int(
        features.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    base_schema = NUMBERED_FEATURE_SCHEMA if has_term_ids(features) else FEATURE_SCHEMA
    table_schema = StructType(
        [*StructType.fromDDL(base_schema), *(features.schema[name] for name in carried)]
    )
    properties = {MODEL_PROPERTY: model_version(features) or ""}
    return catalog.overwrite_table(
        features.to(table_schema),
        table,
        "orc",
        (n_buckets, "core"),
        properties,
        summarize,
    )


def store_term_index(
    features: FeatureTable, table: str, threshold: float = DEFAULT_THRESHOLD
) -> TermIndex:
    """Index a `store_features` table as an ORC table with the same bucket count, bucketed and sorted by term.

    The index is written only if it is missing, incomplete, or built for a different table version or threshold.
    """
    if not features.n_buckets:
        raise ValueError("Only features that are stored in buckets can be indexed")
    spark = features.rows.sparkSession
    version = model_version(features.rows)
    summary = {"features": features.location, "threshold": threshold}
    index_table = catalog.find_table(spark, table)
    if index_table is None or index_table.summary != summary:
        postings_df = _index_by_term(features.rows, threshold)
        catalog.overwrite_table(
            postings_df,
            table,
            "orc",
            (features.n_buckets, "term"),
            summarize=lambda _: summary,
        )
        index_table = catalog.open_table(spark, table)
    return TermIndex(
        _with_model_version(index_table.rows, version),
        index_table.location,
        features.n_buckets,
        threshold,
    )


def open_features(spark: SparkSession, table: str) -> FeatureTable:
    """Open a complete catalog table or view with the `FEATURE_SCHEMA` columns, in any format or location.

    Tables not written by `store_features`, or modified since, are passed through `validate_features`.
    """
    source = catalog.open_table(spark, table)
    version = source.properties.get(MODEL_PROPERTY)
    if source.summary:
        return FeatureTable(
            _with_model_version(source.rows, version), source.location, **source.summary
        )
    required_schema = ", ".join(
        f"{name} string" for name in ("company_name", *COMPOSITION_FIELDS)
    )
    df = require_columns(source.rows, required_schema, f"feature table {table}")
    version = version or model_version(df.select("vector"))
    vector = F.expr(
        "transform(vector, entry -> struct(string(entry.term) AS term, double(entry.weight) AS weight))"
    )
    features = df.withColumn("vector", vector).select(
        *StructType.fromDDL(FEATURE_SCHEMA).names
    )
    return FeatureTable(_with_model_version(validate_features(features), version))


def open_feature_blocks(spark: SparkSession, table: str) -> DataFrame:
    """Read and validate features from a catalog table of name blocks with compressed sparse row (CSR) matrices.

    Each row is a block with the arrays `company_names` and `compositions` (JSON), plus `features`, `indices`, `indptr`
    and `shape` in SciPy's CSR layout. Empty blocks are skipped, and inconsistent arrays raise an error. Terms are
    identified only by index, so the matrix width is used as the model version.
    """
    cast_exprs = (
        f"CAST({name} AS array<{element_type}>) AS {name}"
        for name, element_type in _BLOCK_COLUMNS.items()
    )
    blocks_df = (
        catalog.open_table(spark, table)
        .rows.selectExpr(*cast_exprs)
        .filter("size(company_names) > 0")
    )
    widths = [
        width for (width,) in blocks_df.selectExpr("get(shape, 1)").distinct().take(2)
    ]
    if len(widths) > 1:
        raise ValueError(
            f"The blocks of {table} come from different term models, with {widths} terms"
        )

    is_valid_sql = """size(compositions) = size(company_names) AND get(shape, 0) = size(company_names)
        AND size(indptr) = size(company_names) + 1 AND get(indptr, 0) = 0 AND indptr = sort_array(indptr)
        AND array_max(indptr) = size(features) AND size(indices) = size(features)
        AND forall(indices, term -> term >= 0 AND term < get(shape, 1))"""
    slice_row = "slice({}, indptr[i] + 1, indptr[i + 1] - indptr[i])".format
    vector_sql = f"zip_with({slice_row('indices')}, {slice_row('features')}, (term, weight) -> struct(term, weight))"
    record_sql = (
        f"struct(company_name, {vector_sql} AS vector, compositions[i] AS composition)"
    )
    records = F.expr(f"transform(company_names, (company_name, i) -> {record_sql})")
    message = F.concat(
        F.lit(f"The arrays do not fit together in the block of {table} for "),
        F.col("company_names")[0],
    )
    exploded_df = blocks_df.select(
        F.inline(_value_or_raise(F.expr(is_valid_sql), records, message))
    )
    features = exploded_df.select(
        "company_name",
        "vector",
        F.inline(F.array(composition_from_json("composition"))),
    )
    return validate_features(features).withMetadata(
        "vector", {MODEL_VERSION_KEY: f"{widths[0]} terms"} if widths else {}
    )


def validate_features(features: DataFrame) -> DataFrame:
    """Validate and deduplicate external features, dropping null names and treating null fields and vectors as empty.

    For each name, the row that sorts first is kept. Similarity search requires an L2 norm of at most 1, within float32
    precision. A vector with a larger norm, duplicate terms, a null term or a negative weight raises an error.
    """
    nonzero_sql = "filter(nvl(vector, array()), entry -> NOT entry.weight <=> 0)"
    df = (
        features.filter("company_name IS NOT NULL")
        .fillna("", COMPOSITION_FIELDS)
        .withColumn("vector", F.expr(nonzero_sql))
    )
    is_valid = (
        F.expr("forall(vector, entry -> entry.term IS NOT NULL AND entry.weight > 0)")
        & F.expr("size(array_distinct(vector.term)) = size(vector)")
        & (l2_norm("vector") <= 1 + SCORE_TOLERANCE / 10)
    )
    message = F.concat(
        F.lit("Not a vector of distinct terms, positive weights and length 1: "),
        "company_name",
    )
    deduped_df = skew.top_n_per_key(
        df, ["company_name"], [*COMPOSITION_FIELDS, "vector"], 1
    ).drop("rank")
    return materialize(
        deduped_df.withColumn(
            "vector", _value_or_raise(is_valid, F.col("vector"), message)
        ),
        "features",
    )


def _index_by_term(features: DataFrame, threshold: float) -> DataFrame:
    """Return one feature row per prefix `term`. Vectors without term ids are unordered, so every term is indexed."""
    postings_df = build_term_postings(
        features, threshold if has_term_ids(features) else 0.0
    )
    return postings_df.select(*features.columns, F.col("block").alias("term"))


def _bucket(column: str, n_buckets: int) -> Column:
    return F.pmod(F.hash(column), F.lit(n_buckets))


def _read_buckets(
    spark: SparkSession, table: FeatureTable | TermIndex, buckets: Iterable[int]
) -> DataFrame:
    file_glob = f"*_{{{','.join(f'{bucket:05}' for bucket in buckets)}}}.c*"
    return spark.read.schema(table.rows.schema).orc(
        table.location, pathGlobFilter=file_glob
    )


def _with_model_version(features: DataFrame, version: str | None) -> DataFrame:
    return features.withMetadata(
        "vector", {MODEL_VERSION_KEY: version} if version else {}
    )


def _value_or_raise(condition: Column, value: Column, message: Column) -> Column:
    return F.when(condition, value).otherwise(F.raise_error(message))
