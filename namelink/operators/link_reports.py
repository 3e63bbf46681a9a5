"""Diagnostic reports on a set of links: which pairs were accepted or rejected, and why."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.compare import (
    DEFAULT_THRESHOLD,
    exceeds_threshold,
    first_conflict,
)
from namelink.operators.features import attach_features
from namelink.operators.linking import MATCH_COLUMNS, PAIR_COLUMNS
from namelink.operators.segmentation import Segmenter
from namelink.operators.similarity import find_names_with_candidates
from namelink.sources.storage import materialize

THRESHOLD_PERCENTS = (30, 40, 50, 60, 70, 80, 90)


def explode_thresholds(
    scores: DataFrame, percents: Sequence[int] = THRESHOLD_PERCENTS
) -> DataFrame:
    """Replicate each row per `threshold_pct`, with a `passes` flag for whether its `cosine` exceeds the threshold.

    An all-null row is appended so that every threshold appears in an aggregate even if there are no scores.
    """
    padded = scores.union(
        scores.sparkSession.range(0, 1, 1, 1).selectExpr(
            *["NULL"] * len(scores.columns)
        )
    )
    exploded = padded.withColumn("threshold_pct", F.explode(F.lit(list(percents))))
    return exploded.withColumn(
        "passes", exceeds_threshold("cosine", F.col("threshold_pct") / 100)
    )


def threshold_sweep(
    links: DataFrame,
    assignee_names: DataFrame,
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Count the pairs and names that pass each threshold, and compute their coverage of assignee names."""

    def get_max_scores(name_col: str) -> DataFrame:
        return (
            links.groupBy(name_col)
            .agg(F.max("cosine").alias("cosine"))
            .select(F.lit(name_col), "cosine")
        )

    items = (
        links.selectExpr("'pair' AS item", "cosine")
        .union(get_max_scores("patent_company"))
        .union(get_max_scores("industry_company"))
        .union(assignee_names.selectExpr("'name'", "NULL"))
    )
    return (
        explode_thresholds(items, percents)
        .groupBy("threshold_pct")
        .agg(
            F.expr("count_if(passes AND item = 'pair') AS n_pairs"),
            F.expr("count_if(passes AND item = 'patent_company') AS n_assignees"),
            F.expr(
                "count_if(passes AND item = 'industry_company') AS n_registry_names"
            ),
            F.expr(
                "try_divide(count_if(passes AND item = 'patent_company'), count_if(item = 'name')) AS coverage"
            ),
        )
    )


def find_rejected_candidates(candidates: DataFrame) -> DataFrame:
    """Return conflicting pairs with the first conflicting field and its two values. Features must be attached."""
    return (
        candidates.select(
            *MATCH_COLUMNS, first_conflict("patent", "industry").alias("conflict")
        )
        .filter("conflict IS NOT NULL")
        .select(*MATCH_COLUMNS, "conflict.*")
        .toDF(*MATCH_COLUMNS, "conflict_field", "patent_value", "industry_value")
    )


def find_unmatched_assignees(
    assignees: DataFrame,
    registry: DataFrame,
    links: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Return the assignees without a link, with their `n_patents` and the `reason` they are unmatched."""
    linked = links.selectExpr("patent_company AS company_name").distinct()
    unmatched = assignees.select("company_name", "vector", "n_patents").join(
        linked, "company_name", "left_anti"
    )
    unmatched = materialize(unmatched, "unmatched")
    names_with_candidates = find_names_with_candidates(
        unmatched, registry, threshold
    ).withColumn("found", F.lit(True))
    reason = """CASE WHEN size(vector) = 0 THEN 'no_known_term'
                     WHEN found IS NULL THEN 'no_similar_name'
                     ELSE 'all_conflict' END"""
    return (
        unmatched.withColumnRenamed("company_name", "patent_company")
        .join(names_with_candidates, "patent_company", "left")
        .selectExpr("patent_company", f"{reason} AS reason", "n_patents")
    )


def explain_links(
    links: DataFrame, assignees: DataFrame, registry: DataFrame, segmenter: Segmenter
) -> DataFrame:
    """Return one row per link and shared term, with the term's tag, cosine `contribution` and `score_share`."""
    terms = (
        attach_features(links, assignees, registry, ["vector"])
        .selectExpr(
            *PAIR_COLUMNS, "cosine", "industry.vector AS other", "inline(patent.vector)"
        )
        .withColumn(
            "contribution",
            F.expr(
                "weight * get(other, int(array_position(other.term, term)) - 1).weight"
            ),
        )
        .filter("contribution IS NOT NULL")
        .selectExpr(
            *PAIR_COLUMNS,
            "term",
            "contribution",
            "contribution / cosine AS score_share",
        )
    )
    return segmenter.with_tag(terms, "term", "tag").select(
        *PAIR_COLUMNS, "term", "tag", "contribution", "score_share"
    )


def compare_links(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two link sets, labelling each pair 'kept', 'gained' or 'lost', with its `old_sim` and `new_sim`."""
    joined = old.selectExpr(*PAIR_COLUMNS, "sim AS old_sim").join(
        new.selectExpr(*PAIR_COLUMNS, "sim AS new_sim"), PAIR_COLUMNS, "full"
    )
    status = "CASE WHEN old_sim IS NULL THEN 'gained' WHEN new_sim IS NULL THEN 'lost' ELSE 'kept' END AS link_status"
    return joined.selectExpr(*PAIR_COLUMNS, status, "old_sim", "new_sim")
