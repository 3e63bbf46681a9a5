"""Matching for name variants that term vectors miss: misspelled cores, abbreviations, branches and near-duplicates."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.compare import COMPOSITION_FIELDS, LOCATION_FIELDS
from namelink.functions.text import (
    character_ngrams,
    split_characters,
    drop_spaces,
    normalize_name,
)
from namelink.operators.parsing import split_legal_form
from namelink.operators.sizing import select_with_pushdown_barrier, repartition_if_small
from namelink.operators.skew import block_join, lookup_join
from namelink.sources.storage import materialize

MIN_MISSPELLED_LENGTH = 4
MIN_BRAND_LENGTH = 2


def find_misspelled_cores(assignees: DataFrame, registry: DataFrame) -> DataFrame:
    """Return pairs of parsed names with compatible locations whose cores have a Levenshtein distance of 1.

    Distinct cores are blocked on the prefix and suffix around a gap. The gap either replaces one character or falls
    between two, so a single blocking key finds both substitutions and insertions on either side.
    """

    def build_block_keys(names: DataFrame) -> DataFrame:
        cores = (
            names.filter(F.length("core") >= MIN_MISSPELLED_LENGTH)
            .select("core")
            .distinct()
        )
        gaps = repartition_if_small(cores, "core").selectExpr(
            "core", "explode(sequence(0, 2 * length(core))) AS gap"
        )
        prefix = "left(core, shiftright(gap, 1))"
        suffix = "substr(core, shiftright(gap + 1, 1) + 1)"
        return gaps.selectExpr("core", f"xxhash64({prefix}, {suffix}) AS block")

    is_single_edit = F.expr("l.core != r.core AND levenshtein(l.core, r.core, 1) = 1")
    core_pairs = block_join(
        build_block_keys(assignees), build_block_keys(registry), is_single_edit
    ).selectExpr("l.core AS block", "r.core AS near_core")
    left, right = (
        df.selectExpr("core AS block", "company_name", *COMPOSITION_FIELDS)
        for df in (assignees, registry)
    )
    candidates = block_join(left, materialize(core_pairs.distinct(), "cores"))
    candidates = candidates.selectExpr(
        "near_core AS block", "company_name", *COMPOSITION_FIELDS
    )
    return block_join(candidates, right, wildcards=LOCATION_FIELDS).selectExpr(
        "l.company_name AS patent_company",
        "r.company_name AS industry_company",
        "l.core AS patent_core",
        "r.core AS industry_core",
    )


def find_abbreviations(assignee_names: DataFrame, registry: DataFrame) -> DataFrame:
    """Return pairs where the assignee name is a parsed registry name's brand followed by a subsequence of its trade.

    Names are blocked on the brand and the next character. `n_candidates` counts the registry matches per assignee.
    """
    stripped_names = assignee_names.select(
        "company_name", drop_spaces("company_name").alias("bare")
    )
    assignee_prefixes = (
        stripped_names.filter(F.length("bare") >= MIN_BRAND_LENGTH)
        .selectExpr("*", f"explode(sequence({MIN_BRAND_LENGTH}, length(bare))) AS cut")
        .withColumn("block", F.expr("xxhash64(cut, left(bare, cut + 1))"))
    )
    registry_prefixes = (
        registry.filter(F.length("brand") >= MIN_BRAND_LENGTH)
        .withColumn(
            "following",
            F.explode(F.array_append(F.array_distinct(split_characters("trade")), "")),
        )
        .selectExpr(
            "company_name",
            "brand",
            "trade",
            "following",
            "xxhash64(length(brand), brand || following) AS block",
        )
    )
    subsequence_end = F.aggregate(
        split_characters(F.expr("substr(bare, cut + 1)")),
        F.lit(1),
        lambda start, char: F.nullif(F.position(char, "trade", start), F.lit(0)) + 1,
    )
    prefix_matches = F.expr(
        "left(bare, cut) = brand AND substr(bare, cut + 1, 1) = following AND bare != r.company_name"
    )
    pairs = block_join(
        assignee_prefixes,
        registry_prefixes,
        prefix_matches & subsequence_end.isNotNull(),
    )
    pairs = materialize(
        pairs.selectExpr(
            "l.company_name AS patent_company", "r.company_name AS industry_company"
        ),
        "pairs",
    )
    return lookup_join(
        pairs,
        pairs.groupBy("patent_company").agg(F.count("*").alias("n_candidates")),
        "patent_company",
    )


def find_branch_parents(
    registry_names: DataFrame, suffixes: Sequence[str]
) -> DataFrame:
    """Return each branch with its parent: the longest non-branch registry name that is a prefix of the branch name."""
    parsed = split_legal_form(registry_names, suffixes).select(
        "company_name", "company_id", "branch_tail"
    )
    names = materialize(parsed, "names")
    parents = names.filter("branch_tail = ''").selectExpr(
        "company_name AS parent_name", "company_id AS parent_id"
    )
    prefixes = (
        names.filter("branch_tail != ''")
        .selectExpr(
            "company_name AS branch_name",
            "branch_tail",
            "explode(sequence(1, length(company_name) - 1)) AS cut",
        )
        .withColumn("parent_name", F.left("branch_name", "cut"))
    )
    return (
        lookup_join(prefixes, parents, "parent_name", "left")
        .groupBy("branch_name", "branch_tail")
        .agg(
            F.expr(
                "max_by(struct(parent_name, parent_id), nvl2(parent_id, cut, NULL)) AS parent"
            )
        )
        .select("branch_name", "branch_tail", "parent.*")
    )


def link_by_bigram_jaccard(
    assignee_names: DataFrame,
    registry_names: DataFrame,
    threshold: Fraction = Fraction(7, 10),
) -> DataFrame:
    """Return pairs whose normalized names have a character-bigram `jaccard` similarity of at least `threshold`.

    Uses lossless prefix filtering: with bigrams sorted rarest first, matching names must share a prefix bigram, so only
    prefixes are joined (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"The threshold must be above 0 and at most 1: {threshold}")
    numerator, denominator = (
        Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
    )
    names = assignee_names.selectExpr("company_name", "true AS is_assignee")
    names = repartition_if_small(
        names.union(registry_names.selectExpr("company_name", "false")), "company_name"
    )
    names = materialize(
        names.withColumn("form", normalize_name("company_name")), "names"
    )
    bigram_sets = materialize(_with_bigrams_rarest_first(names), "bigrams")
    prefixes = bigram_sets.selectExpr("*", "bigint(size(bigrams)) AS n").selectExpr(
        "*",
        f"posexplode(slice(bigrams, 1, int(n * {denominator - numerator} DIV {denominator}) + 1)) AS (skipped, block)",
    )

    def meets_threshold(overlap: str) -> str:
        return f"{overlap} * {numerator + denominator} >= (l.n + r.n) * {numerator}"

    positional_filter = F.expr(
        meets_threshold("least(l.n - l.skipped, r.n - r.skipped)")
    )
    is_first_overlap = "NOT arrays_overlap(slice(l.bigrams, 1, l.skipped), slice(r.bigrams, 1, r.skipped))"
    pairs = select_with_pushdown_barrier(
        block_join(
            prefixes.filter("is_assignee"),
            prefixes.filter("NOT is_assignee"),
            positional_filter,
        ),
        [
            F.expr(f"struct({side}.company_name, {side}.n) AS {side}")
            for side in ("l", "r")
        ],
        shared=F.expr(
            f"if({is_first_overlap}, bigint(size(array_intersect(l.bigrams, r.bigrams))), NULL)"
        ),
    )
    return pairs.filter(meets_threshold("shared")).selectExpr(
        "l.company_name AS patent_company",
        "r.company_name AS industry_company",
        "shared / (l.n + r.n - shared) AS jaccard",
    )


def _with_bigrams_rarest_first(names: DataFrame) -> DataFrame:
    """Return (company_name, is_assignee, bigrams): each `form`'s distinct bigrams by ascending document frequency."""
    bigrams = names.withColumn(
        "bigram", F.explode(F.array_distinct(character_ngrams("form", 2)))
    ).drop("form")
    return (
        lookup_join(
            bigrams, materialize(bigrams.groupBy("bigram").count(), "counts"), "bigram"
        )
        .groupBy("company_name", "is_assignee")
        .agg(
            F.expr("sort_array(collect_list(struct(count, bigram))).bigram AS bigrams")
        )
    )
