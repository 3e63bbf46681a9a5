"""Exact cosine similarity joins between two tables of (company_name, vector).

Names are blocked on the id of the rarest term they share. A term that is frequent on both sides, such as a large city,
would still produce too many pairs, so its block is split by the next shared term, recursively while any sub-block is
skewed. Where no further term is shared, the cost is proportional to the output size. A nearest-neighbour search needs
only the top few names there, which keeps it linear in the number of names.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.compare import (
    DEFAULT_THRESHOLD,
    SIM_DECIMALS,
    compatible,
    round_similarity,
)
from namelink.operators.posting_search import (
    TILE_ROWS,
    find_oversized_blocks,
    search_postings,
)
from namelink.operators.postings import (
    MIN_COSINE_COLUMN,
    SCORE_TOLERANCE,
    JoinSides,
    prune_by_min_cosine,
    next_terms_sql,
    split_postings,
    build_term_postings,
    prune_by_upper_bound,
)
from namelink.operators.sizing import fits_broadcast, input_bytes, materialize_summary
from namelink.operators.skew import lookup_join, top_n_per_key
from namelink.operators.tfidf import (
    COMMON_TERMS,
    encode_vector_terms,
    require_same_model_version,
)
from namelink.sources.storage import materialize

DEFAULT_CANDIDATES = 10

# A block is skewed if both sides have more postings than this. Within a single tile, the task does its own splitting.
CROWDED_POSTINGS = TILE_ROWS

# The registry is pruned to what the assignees could match if it is more than this many times their size.
_LOPSIDED = 4

# After a split, a pair is evaluated once per additional term it shares. If a block's average pair shares more than
# this many, splitting would only multiply the work, so the block is searched unsplit, tile by tile.
_MAX_GROWTH = 4


def similar_pairs(
    assignees: DataFrame, registry: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """(patent_company, industry_company, sim) for every pair whose cosine exceeds the threshold."""
    return _search(assignees, registry, threshold, None, threshold)


def nearest_pairs(
    assignees: DataFrame,
    registry: DataFrame,
    n: int = DEFAULT_CANDIDATES,
    threshold: float = DEFAULT_THRESHOLD,
    min_reach: float = 0.0,
    compared: Sequence[str] = (),
    n_scored: Accumulator | None = None,
    comparisons: Mapping[str, Column] | None = None,
    floored: bool = False,
) -> DataFrame:
    """Return each assignee's `n` most similar registry names above the threshold, with `sim` and `candidate_rank`.

    The ranking covers the whole registry, with ties broken by ascending name. A `min_reach` above the threshold makes
    the search approximate: it skips pairs sharing only a suffix of common terms with at most that norm in one vector.
    If `compared` lists fields, a `compatible` column reports whether they are compatible, without an extra join.
    Custom `comparisons` can replace that column; they read the fields from the `patent` and `industry` structs.
    `n_scored` counts the pairs whose dot product was computed. If `floored` is set, each assignee must have a
    `MIN_COSINE_COLUMN`, and its ranking is complete only down to that cosine.
    """
    if n < 1:
        raise ValueError(f"The number of candidates must be positive: {n}")
    pairs = _search(
        assignees,
        registry,
        threshold,
        n,
        max(min_reach, threshold),
        compared,
        n_scored,
        floored,
    )
    if compared:
        comparison_columns = comparisons or {
            "compatible": compatible("patent", "industry", compared)
        }
        pairs = pairs.withColumns(dict(comparison_columns)).drop("patent", "industry")
    ranked = top_n_per_key(
        pairs, ["patent_company"], [F.desc("sim"), "industry_company"], n
    )
    return ranked.withColumnRenamed("rank", "candidate_rank")


def find_names_with_candidates(
    assignees: DataFrame, registry: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the distinct `patent_company` values that `similar_pairs` would produce.

    For most names, one common term and its maximum registry weight prove that a match exists. The rest are searched.
    """
    require_same_model_version(assignees, registry)
    high_weight_terms = (
        registry.selectExpr("inline(vector)")
        .filter(F.col("weight") > threshold)
        .groupBy("term")
    )
    term_stats = high_weight_terms.agg(
        F.max("weight").alias("heaviest"), F.count("*").alias("n")
    ).filter("n > 1")
    max_weights = F.broadcast(
        materialize(
            term_stats.orderBy(F.desc("n"), "term").limit(COMMON_TERMS), "terms"
        )
    )
    entries = assignees.selectExpr("company_name", "inline(vector)").join(
        max_weights, "term"
    )
    matched = (
        entries.filter(
            F.col("weight") * F.col("heaviest") > threshold + SCORE_TOLERANCE
        )
        .select("company_name")
        .distinct()
    )
    matched = materialize(matched, "names")
    remaining = materialize(
        assignees.join(matched, "company_name", "left_anti"), "features"
    )
    return (
        nearest_pairs(remaining, registry, 1, threshold)
        .select("patent_company")
        .union(matched)
    )


def _search(
    assignees: DataFrame,
    registry: DataFrame,
    threshold: float,
    limit: int | None,
    prefix_threshold: float,
    compared: Sequence[str] = (),
    n_scored: Accumulator | None = None,
    floored: bool = False,
) -> DataFrame:
    passthrough = {"fields": F.struct(*compared)} if compared else {}
    columns = ["company_name", "vector", *passthrough]
    if floored:
        registry, columns = registry.withColumn(MIN_COSINE_COLUMN, F.lit(0.0)), [
            *columns,
            MIN_COSINE_COLUMN,
        ]
    sides = (
        side.withColumns(passthrough).select(*columns) for side in (assignees, registry)
    )
    assignees, registry = encode_vector_terms(*sides)
    left = build_term_postings(assignees, prefix_threshold)
    right = build_term_postings(registry, prefix_threshold)
    is_left_small = fits_broadcast(assignees) or _LOPSIDED * input_bytes(
        assignees
    ) < input_bytes(registry)
    if floored:
        left = prune_by_min_cosine(left)
        right = prune_by_upper_bound(right, left, F.col(MIN_COSINE_COLUMN))
    elif is_left_small and not fits_broadcast(registry):
        right = prune_by_upper_bound(right, left, threshold)
    block_sizes = find_oversized_blocks(left, right)
    skewed_blocks = block_sizes and _crowded(block_sizes)
    if skewed_blocks is not None:
        left, right = _split_skewed_blocks(
            (left, right), skewed_blocks, threshold, limit
        )
        block_sizes = find_oversized_blocks(left, right)
    pairs = search_postings(
        left, right, block_sizes, threshold, limit, list(passthrough), n_scored
    )
    fields = (
        [F.col("left_fields").alias("patent"), F.col("right_fields").alias("industry")]
        if compared
        else []
    )
    return pairs.select(
        "patent_company",
        "industry_company",
        round_similarity("cosine").alias("sim"),
        *fields,
    )


def _crowded(block_sizes: DataFrame) -> DataFrame | None:
    """Given (block, n_left, n_right), return (block, n_pairs) for blocks skewed on both sides, or None if none are."""
    skewed_blocks = block_sizes.filter(f"least(n_left, n_right) > {CROWDED_POSTINGS}")
    return materialize_summary(
        skewed_blocks.selectExpr(
            "string(block) AS block", "1D * n_left * n_right AS n_pairs"
        )
    )


def _split_skewed_blocks(
    postings: JoinSides,
    skewed_blocks: DataFrame | None,
    threshold: float,
    limit: int | None,
) -> JoinSides:
    """Split skewed blocks one level at a time, counting sub-block sizes first to decide if a split is worthwhile."""
    left, right = postings
    combined = left.selectExpr("*", "true AS is_left").union(
        right.selectExpr("*", "false")
    )
    pending = combined.withColumns(
        {"block": F.col("block").cast("string"), "key_weights": F.array("head")}
    )
    unsplit, closed = [], []
    while skewed_blocks is not None:
        sub_blocks = materialize(
            lookup_join(pending, skewed_blocks, "block")
            .selectExpr(
                "block",
                "n_pairs",
                "is_left",
                f"explode({next_terms_sql(threshold)}.term) AS term",
            )
            .groupBy("block", "n_pairs", "term")
            .agg(
                F.expr("count_if(is_left) AS n_left"),
                F.expr("count_if(NOT is_left) AS n_right"),
            ),
            "parts",
        )
        should_split = F.expr(
            f"sum(1D * n_left * n_right) <= {_MAX_GROWTH} * max(n_pairs) AS _split"
        )
        zero_counts = skewed_blocks.selectExpr("*", "NULL", "0", "0")
        to_split = materialize_summary(
            sub_blocks.union(zero_counts)
            .groupBy("block")
            .agg(should_split)
            .filter("_split")
        )
        if to_split is None:
            break
        children = materialize(
            split_postings(lookup_join(pending, to_split, "block"), threshold),
            "postings",
        )
        unsplit.append(lookup_join(pending, to_split, "block", "left_anti"))
        closed.append(children.filter("closed"))
        pending = children.filter("_split AND NOT closed").select(*pending.columns)
        skewed_blocks = _crowded(
            sub_blocks.join(to_split, "block").withColumn(
                "block", F.expr("block || ' ' || term")
            )
        )

    def union_side(tables: list[DataFrame], condition: str) -> DataFrame:
        return reduce(
            DataFrame.union,
            (df.filter(condition).select(*pending.columns) for df in tables),
        )

    right_closed = closed
    if limit and closed:
        right_closed = [
            materialize(
                _prune_dominated_postings(
                    union_side(closed, "NOT is_left"), limit, threshold
                ),
                "postings",
            )
        ]
    new_left = union_side([pending, *unsplit, *closed], "is_left")
    new_right = union_side([pending, *unsplit, *right_closed], "NOT is_left")
    return new_left.select(*left.columns), new_right.select(*right.columns)


def _prune_dominated_postings(
    postings: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Drop closed postings that are outranked by `n` others in their block for every possible match.

    Ties between equal weights are broken by name. Among postings with proportional weights, a larger `head` norm scores
    higher, but is only guaranteed to rank higher if it leads by a full quantization step, which survives rounding.
    """
    quantized_norm = f"floor(head * {threshold * 10**SIM_DECIMALS / 4}D)"
    direction = "transform(key_weights, weight -> floor(weight / head * 1e9 + 0.5D))"
    norm_window = Window.partitionBy("block", "direction").orderBy(F.desc("step"))
    top_postings = (
        top_n_per_key(postings, ["block", "key_weights"], ["company_name"], n)
        .selectExpr("*", f"{quantized_norm} AS step", f"{direction} AS direction")
        .withColumn("rank", F.dense_rank().over(norm_window))
        .filter(f"rank <= {n + 1}")
    )
    return top_postings.select(*postings.columns)
