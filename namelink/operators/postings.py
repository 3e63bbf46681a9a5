"""Inverted index postings for joining two sets of vectors without comparing all pairs.

A posting indexes a name under a `block` of `n_keys` of its terms, whose weights have L2 norm `head`. It covers the
pairs whose shared terms, among the first `cut` terms of its vector, are exactly those of the block. Each pair therefore
belongs to one block and needs no deduplication. By Cauchy-Schwarz, its score is bounded by the norms of what the two
postings can share: their block terms and the suffixes after `cut`.

This is the prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search" (2007), with the
L2 norm bounds of Anastasiu and Karypis, "L2AP" (2014). It has no false negatives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.operators.sieve import BloomFilter
from namelink.operators.sizing import fits_broadcast, materialize_summary
from namelink.operators.skew import lookup_join
from namelink.sources.storage import materialize

# Bounds are relaxed by this tolerance to allow for 32-bit weights and the rounding of scores before comparison.
SCORE_TOLERANCE = 1e-5

# Maximum number of blocks whose score bounds are broadcast.
MAX_BOUNDED_BLOCKS = 100_000

# Optional column with a per-name threshold. Pairs with a lower cosine may be pruned.
MIN_COSINE_COLUMN = "min_cosine"

_TAIL_EXPR = "slice(vector, cut + 1, size(vector))"
_SQUARED_UPPER_BOUND_EXPR = (
    f"aggregate({_TAIL_EXPR}.weight, head * head, (total, w) -> total + w * w)"
)

JoinSides = tuple[DataFrame, DataFrame]


def build_term_postings(vectors: DataFrame, threshold: float) -> DataFrame:
    """Index each name under every term that could be the rarest one it shares with a similar name.

    A suffix of common terms with too little weight to reach the threshold is skipped, so legal forms are not join keys.
    """
    if threshold < 0:
        raise ValueError(f"The threshold must not be negative: {threshold}")
    prefix_terms = vectors.selectExpr(
        "*", f"posexplode({_prefix_filter_sql('vector', '1D', threshold)})"
    )
    return prefix_terms.selectExpr(
        *vectors.columns,
        "col.term AS block",
        "1 AS n_keys",
        "col.weight AS head",
        "pos + 1 AS cut",
    )


def prune_by_min_cosine(postings: DataFrame) -> DataFrame:
    """Keep the postings whose score upper bound reaches their name's `MIN_COSINE_COLUMN`."""
    return postings.filter(
        f"sqrt({_SQUARED_UPPER_BOUND_EXPR}) > {MIN_COSINE_COLUMN} - {SCORE_TOLERANCE}D"
    )


def prune_by_upper_bound(
    postings: DataFrame, small_side: DataFrame, threshold: Column | float
) -> DataFrame:
    """Drop most `build_term_postings` rows that cannot exceed the threshold with any posting of a much smaller side."""
    upper_bound = F.expr(f"sqrt({_SQUARED_UPPER_BOUND_EXPR})")
    required_bound = F.min(
        F.try_divide(F.lit(threshold) - SCORE_TOLERANCE, upper_bound)
    ).alias("_needed")
    blocks = small_side.groupBy(F.col("block").alias("_term")).agg(
        required_bound, F.count("*").alias("_n")
    )
    same_block = F.col("block") == F.col("_term")
    can_match = upper_bound > F.col("_needed")
    if fits_broadcast(small_side):
        return postings.join(F.broadcast(blocks), same_block & can_match, "left_semi")
    largest = materialize(
        blocks.orderBy(F.desc("_n"), "_term").limit(MAX_BOUNDED_BLOCKS), "blocks"
    )
    return (
        BloomFilter(small_side, "block")
        .sift(postings)
        .join(F.broadcast(largest), same_block & ~can_match, "left_anti")
    )


def next_terms_sql(threshold: float) -> str:
    """Return SQL for the entries after a posting's `cut` that could be the next term shared with a similar name."""
    return _prefix_filter_sql(_TAIL_EXPR, _SQUARED_UPPER_BOUND_EXPR, threshold)


def split_postings(postings: DataFrame, threshold: float) -> DataFrame:
    """Split the postings flagged `_split` by their next shared term. Block keys are strings that list their terms.

    Each yields one posting per next term, plus a `closed` posting for the pairs that share no further term. The score
    of those pairs depends only on `key_weights`. Unflagged postings pass through unchanged.
    """

    def posting_sql(
        block: str, weights: str, head: str, cut: str, closed: bool = False
    ) -> str:
        fields = f"{block} AS block, {weights} AS key_weights, {head} AS head, {cut} AS cut, {closed} AS closed"
        return f"struct({fields})"

    extended = posting_sql(
        "block || ' ' || e.term",
        "key_weights || array(e.weight)",
        "hypot(head, e.weight)",
        "cut + i + 1",
    )
    closed = posting_sql(
        "block || '.'", "key_weights", "head", "size(vector)", closed=True
    )
    closed_or_empty = (
        f"if(head > {threshold - SCORE_TOLERANCE}D, array({closed}), array())"
    )
    children = f"transform({next_terms_sql(threshold)}, (e, i) -> {extended}) || {closed_or_empty}"
    unchanged = f"array({posting_sql('block', 'key_weights', 'head', 'cut')})"
    exploded = postings.selectExpr(
        "* EXCEPT (block, key_weights, head, cut)",
        f"inline(if(_split, {children}, {unchanged}))",
    )
    return exploded.withColumn("n_keys", F.size("key_weights"))


def _prefix_filter_sql(entries: str, squared_bound: str, threshold: float) -> str:
    """Return SQL for the prefix of `entries` at which the remaining score upper bound still exceeds the threshold."""
    merge_sql = f"struct(seen.n + int(seen.rest > {threshold**2 - SCORE_TOLERANCE}D) AS n, seen.rest - weight * weight AS rest)"
    prefix_length = f"aggregate({entries}.weight, struct(0 AS n, {squared_bound} AS rest), (seen, weight) -> {merge_sql}).n"
    return f"slice({entries}, 1, {prefix_length})"


def build_exception_postings(
    left: DataFrame, right: DataFrame, exception_sql: str
) -> list[JoinSides]:
    """Return join sides for only the pairs in which a name satisfies `exception_sql`, or an empty list if none does.

    Exceptions are expected to be rare. Other names are kept only under terms that occur in an exception on the
    opposite side, so most of them are never shuffled.
    """
    terms = [
        side.filter(exception_sql).selectExpr("block", f"{is_left} AS from_left")
        for side, is_left in ((left, True), (right, False))
    ]
    exception_blocks = materialize_summary(terms[0].union(terms[1]).distinct())
    if exception_blocks is None:
        return []

    def build_side(postings: DataFrame, condition: str) -> DataFrame:
        matched = lookup_join(postings, exception_blocks, "block").filter(condition)
        return matched.withColumn(
            "block", F.expr("if(from_left, '<', '>') || block")
        ).drop("from_left")

    return [
        (
            build_side(left, f"from_left = ({exception_sql})"),
            build_side(right, f"from_left OR ({exception_sql})"),
        )
    ]
