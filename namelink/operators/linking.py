"""Name linking: two names match if their cosine similarity exceeds a threshold and their compositions are compatible."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.compare import (
    COMPOSITION_FIELDS,
    DEFAULT_THRESHOLD,
    LOCATION_FIELDS,
    compatible,
    cosine,
    exceeds_threshold,
    round_similarity,
)
from namelink.functions.text import normalize_name
from namelink.operators import skew
from namelink.operators.features import Featurizer, attach_features, distinct_pair_names
from namelink.operators.parsing import NameParser
from namelink.operators.postings import (
    MIN_COSINE_COLUMN,
    SCORE_TOLERANCE,
    build_exception_postings,
    build_term_postings,
)
from namelink.operators.sieve import BloomFilter
from namelink.operators.similarity import DEFAULT_CANDIDATES, nearest_pairs
from namelink.operators.sizing import (
    select_with_pushdown_barrier,
    fits_broadcast,
    input_bytes,
    materialize_summary,
)
from namelink.operators.skew import block_join, find_frequent_values, lookup_join
from namelink.operators.tfidf import encode_vector_terms
from namelink.session import run_concurrently
from namelink.sources.storage import materialize, materialize_all

PAIR_COLUMNS = ["patent_company", "industry_company"]
MATCH_COLUMNS = [*PAIR_COLUMNS, "sim"]

_FEATURE_COLUMNS = ("company_name", "vector", *COMPOSITION_FIELDS)

# The `term_id` field marks a vector as already encoded, so later steps do not encode it again.
_TERM_ID_VECTOR_TYPE = "array<struct<term_id: long, weight: double>>"


def link(
    assignees: DataFrame,
    registry: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    crowded_cores: Sequence[str] | None = None,
) -> DataFrame:
    """Return all pairs from two feature tables that satisfy the link rule.

    The columns are patent_company, industry_company, patent_core, industry_core, cosine and sim. If `crowded_cores`
    lists the skewed cores of both sides, all other cores are joined directly, which avoids a shuffle on bucketed tables.
    """
    pairs = _link(assignees, registry, threshold, crowded_cores=crowded_cores)
    return pairs.selectExpr(
        *PAIR_COLUMNS,
        "patent.core AS patent_core",
        "industry.core AS industry_core",
        "cosine",
        "sim",
    )


def link_with_line_counts(
    assignees: DataFrame, registry: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return linked pairs with their `cosine` and `copies`, the product of the two names' `n_lines` counts."""
    pairs = _link(assignees, registry, threshold, carried=["n_lines"])
    return pairs.selectExpr(
        *PAIR_COLUMNS, "cosine", "patent.n_lines * industry.n_lines AS copies"
    )


def link_nearest(
    assignees: DataFrame,
    registry: DataFrame,
    n: int = DEFAULT_CANDIDATES,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the links among each assignee's `n` nearest names. Incompatible names still count towards `n`.

    A link can only be displaced by a name that scores at least as high. A large registry is therefore searched only for
    assignees with links, and only down to their lowest link score, which keeps most names out of frequent terms' blocks.
    """
    if use_min_cosine := not fits_broadcast(registry):
        sides = encode_vector_terms(
            assignees.select(*_FEATURE_COLUMNS), registry.select(*_FEATURE_COLUMNS)
        )
        assignees, registry = (
            side.withColumn("vector", F.col("vector").cast(_TERM_ID_VECTOR_TYPE))
            for side in sides
        )
        assignees = _with_min_cosine(assignees, registry, threshold)
    candidates = nearest_pairs(
        assignees,
        registry,
        n,
        threshold,
        compared=COMPOSITION_FIELDS,
        floored=use_min_cosine,
    )
    return candidates.filter("compatible").select(*MATCH_COLUMNS)


def link_within(features: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Self-join a feature table and return (name_a, name_b, sim) for each linked pair, where name_a < name_b."""
    pairs = _link(features, features, threshold, "l.company_name < r.company_name")
    return pairs.select(*MATCH_COLUMNS).toDF("name_a", "name_b", "sim")


def link_normal_forms(
    assignees: DataFrame,
    registry: DataFrame,
    parser: NameParser,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Link on compositions parsed from normalized names. `recovered` flags pairs whose raw names are incompatible."""

    def parse_normalized(features: DataFrame) -> DataFrame:
        vectors = features.select(
            "company_name", "vector", F.struct(*COMPOSITION_FIELDS).alias("written")
        )
        return parser.parse(vectors, COMPOSITION_FIELDS, normalize_name("company_name"))

    sides = materialize_all(
        [parse_normalized(assignees), parse_normalized(registry)], "features"
    )
    pairs = _link(*sides, threshold, carried=["written"])
    return pairs.select(
        *MATCH_COLUMNS,
        (~compatible("patent.written", "industry.written")).alias("recovered"),
    )


def score_pairs(
    pairs: DataFrame, featurizer: Featurizer, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add `cosine`, `compatible` and `linked` columns. A pair with a null name scores 0 and is never compatible."""
    features = materialize(featurizer.featurize(distinct_pair_names(pairs)), "features")
    scored = select_with_pushdown_barrier(
        attach_features(pairs, features, features, ["vector", *COMPOSITION_FIELDS]),
        pairs.columns,
        cosine=F.coalesce(cosine("patent", "industry"), F.lit(0.0)),
        compatible=F.expr("patent IS NOT NULL AND industry IS NOT NULL")
        & compatible("patent", "industry"),
    )
    return scored.withColumn(
        "linked", F.col("compatible") & exceeds_threshold("cosine", threshold)
    )


def _with_min_cosine(
    assignees: DataFrame, registry: DataFrame, threshold: float
) -> DataFrame:
    """Return the assignees that may have a link, with a lower bound on their link scores in `MIN_COSINE_COLUMN`.

    A name with a missing or skewed core could have too many links to enumerate, so its bound is the threshold.
    """
    skewed_cores = find_frequent_values(registry, "core", skew.TILE_ROWS)
    annotated = assignees.withColumn(MIN_COSINE_COLUMN, F.lit(float(threshold)))
    uses_default_bound = F.expr("nvl(core, '') = ''")
    if skewed_cores is not None:
        if not skewed_cores.filter("core = ''").isEmpty():
            return annotated
        annotated = lookup_join(
            annotated, skewed_cores.withColumn("_crowded", F.lit(True)), "core", "left"
        )
        uses_default_bound |= F.isnotnull("_crowded")
    linked = (
        _link(
            annotated.filter(~uses_default_bound),
            registry,
            max(threshold - SCORE_TOLERANCE, 0.0),
            carried=["vector", *LOCATION_FIELDS],
        )
        .selectExpr("patent_company AS company_name", "patent.*", "cosine")
        .withColumn("vector", F.col("vector").cast(_TERM_ID_VECTOR_TYPE))
        .groupBy(*_FEATURE_COLUMNS)
        .agg(F.min("cosine").alias(MIN_COSINE_COLUMN))
    )
    return materialize(
        linked.union(annotated.filter(uses_default_bound).select(*linked.columns)),
        "floors",
    )


def _link(
    assignees: DataFrame,
    registry: DataFrame,
    threshold: float,
    condition: str = "true",
    carried: Sequence[str] = (),
    crowded_cores: Sequence[str] | None = None,
) -> DataFrame:
    """Return linked pairs, with each name's core and `carried` columns in the `patent` and `industry` structs.

    Linked names have equal cores unless one core is empty. The core is therefore the main join key, and only pairs
    with an empty core are matched on their rarest shared term.
    """
    sides = (
        side.select(*dict.fromkeys([*_FEATURE_COLUMNS, *carried]))
        for side in (assignees, registry)
    )
    left, right = encode_vector_terms(*sides)
    join_builders = partial(_join_on_core, left, right, crowded_cores), partial(
        _join_on_term, left, right, threshold
    )
    by_core, by_term = run_concurrently(left.sparkSession, *join_builders)
    fields = dict.fromkeys(["company_name", "vector", "core", "term", *carried])
    struct_exprs = [
        f"struct({', '.join(f'{side}.{field}' for field in fields)}) AS {side}"
        for side in "lr"
    ]
    candidates = reduce(
        DataFrame.union,
        (
            pairs.filter(condition).selectExpr(*struct_exprs)
            for pairs in by_core + by_term
        ),
    )
    output_columns = [
        F.col("l.company_name").alias("patent_company"),
        F.col("r.company_name").alias("industry_company"),
        F.struct("l.core", *(f"l.{name}" for name in carried)).alias("patent"),
        F.struct("r.core", *(f"r.{name}" for name in carried)).alias("industry"),
    ]
    is_first_match = F.expr(
        "l.term IS NULL OR l.term = get(array_intersect(l.vector.term, r.vector.term), 0)"
    )
    scored = select_with_pushdown_barrier(
        candidates, output_columns, cosine=F.when(is_first_match, cosine("l", "r"))
    )
    return scored.filter(exceeds_threshold("cosine", threshold)).withColumn(
        "sim", round_similarity("cosine")
    )


def _join_on_core(
    left: DataFrame, right: DataFrame, crowded_cores: Sequence[str] | None
) -> list[DataFrame]:
    """Return joins, aliased `l` and `r`, that together cover the pairs with equal cores and compatible locations."""
    sides = _block_by_core(left, right), _block_by_core(right, left)
    if crowded_cores is None:
        if not fits_broadcast(left) and not fits_broadcast(right):
            sides = _bloom_filter_larger_side(*sides)
        return [block_join(*sides, wildcards=LOCATION_FIELDS)]
    is_skewed = F.col("core").isin(crowded_cores)
    left_unskewed, right_unskewed = (side.filter(~is_skewed) for side in sides)
    unskewed_pairs = _compatible_join(
        left_unskewed, right_unskewed.hint("merge"), "core"
    )
    if not crowded_cores:
        return [unskewed_pairs]
    return [
        unskewed_pairs,
        block_join(
            *(side.filter(is_skewed) for side in sides), wildcards=LOCATION_FIELDS
        ),
    ]


def _join_on_term(
    left: DataFrame, right: DataFrame, threshold: float
) -> list[DataFrame]:
    """Return joins covering the location-compatible pairs where a core is empty, with one row per shared prefix term.

    Names without a core are usually rare. If they fit the broadcast limit, they are broadcast to avoid a shuffle.
    """
    left_postings = _block_by_term(left, threshold)
    right_postings = _block_by_term(right, threshold)
    coreless = materialize_summary(
        left_postings.selectExpr("*", "true AS is_left")
        .union(right_postings.selectExpr("*", "false"))
        .filter("core = ''")
    )
    if coreless is None:
        return []
    if not fits_broadcast(coreless):
        return [
            block_join(*sides, wildcards=LOCATION_FIELDS)
            for sides in build_exception_postings(
                left_postings, right_postings, "core = ''"
            )
        ]
    return [
        _compatible_join(
            F.broadcast(coreless.filter("is_left")), right_postings, "term"
        ),
        _compatible_join(
            left_postings.filter("core != ''"),
            F.broadcast(coreless.filter("NOT is_left")),
            "term",
        ),
    ]


def _compatible_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    return left.alias("l").join(
        right.alias("r"),
        F.expr(f"l.{key} = r.{key}") & compatible("l", "r", LOCATION_FIELDS),
    )


def _block_by_core(features: DataFrame, other_side: DataFrame) -> DataFrame:
    """Use the core as the blocking key. If only the other side is broadcastable, first semi-join on its cores."""
    if fits_broadcast(other_side) and not fits_broadcast(features):
        features = features.join(
            F.broadcast(other_side.select("core")), "core", "left_semi"
        )
    return features.filter("core != '' AND size(vector) > 0").selectExpr(
        "*", "core AS block", "bigint(NULL) AS term"
    )


def _bloom_filter_larger_side(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply a Bloom filter to the larger table to drop most rows with no matching core before the shuffle."""
    if input_bytes(left) <= input_bytes(right):
        return left, BloomFilter(left, "core").sift(right)
    return BloomFilter(right, "core").sift(left), right


def _block_by_term(features: DataFrame, threshold: float) -> DataFrame:
    return build_term_postings(features, threshold).selectExpr(
        *features.columns, "block", "block AS term"
    )
