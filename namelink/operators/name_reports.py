"""Reports on how well the dictionaries and the term model cover the input names."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namelink.functions.compare import NAME_FIELDS
from namelink.functions.lookup import build_lookup
from namelink.functions.text import normalize_name
from namelink.operators.dictionaries import to_suffix_list
from namelink.operators.parsing import NameParser, split_legal_form
from namelink.operators.segmentation import Segmenter
from namelink.operators.sizing import repartition_if_small


def find_gazetteer_gaps(registry: DataFrame, parser: NameParser) -> DataFrame:
    """Return the place names whose parent the gazetteer cannot resolve, with the `problem` and `n_records` affected."""
    province = build_lookup(parser.gazetteer.city_provinces)(F.col("city"))
    parent_counts = {
        district: len(parents)
        for district, parents in parser.gazetteer.district_parents.items()
    }
    n_parents = build_lookup(parent_counts, "int")(F.col("district"))
    problems_sql = """stack(2,
        if(province IS NULL, 'no_province', NULL), city,
        CASE WHEN n_parents IS NULL THEN 'no_parent' WHEN n_parents > 1 THEN 'several_parents' END, district
    ) AS (problem, place_name)"""
    return (
        parser.written_places(registry.select("company_name"))
        .withColumns({"province": province, "n_parents": n_parents})
        .selectExpr(problems_sql)
        .filter("problem IS NOT NULL AND place_name != ''")
        .groupBy("problem", "place_name")
        .agg(F.count("*").alias("n_records"))
    )


def count_suffix_usage(registry: DataFrame, suffixes: DataFrame) -> DataFrame:
    """For each legal form, count the records that end with it and those for which it is the first matching entry."""
    ordered_suffixes = to_suffix_list(suffixes)
    suffix_array = F.lit(ordered_suffixes).cast("array<string>")
    # Matching depends only on the last few characters, so pre-aggregate by them before testing every suffix.
    tail = F.right(
        F.concat("stem", "legal_form"),
        F.lit(max(map(len, ordered_suffixes), default=0)),
    )
    usage = (
        split_legal_form(
            repartition_if_small(registry.select("company_name")), ordered_suffixes
        )
        .select("legal_form", tail.alias("tail"))
        .groupBy("legal_form", "tail")
        .count()
        .withColumn(
            "suffix",
            F.explode(
                F.filter(suffix_array, lambda suffix: F.endswith("tail", suffix))
            ),
        )
        .groupBy("suffix")
        .agg(
            F.sum("count").alias("n_ending"),
            F.expr("sum(if(suffix = legal_form, count, 0)) AS n_chosen"),
        )
    )
    positions = (
        suffixes.filter("suffix != ''")
        .groupBy("suffix")
        .agg(F.min("list_pos").alias("list_pos"))
    )
    return positions.join(usage, "suffix", "left").fillna(0)


def find_unknown_terms(
    assignee_names: DataFrame,
    registry_names: DataFrame,
    segmenter: Segmenter,
    model: DataFrame,
) -> DataFrame:
    """Return out-of-vocabulary terms, each with per-side counts of the names that contain it and an example name."""
    names = _union_sides(assignee_names, registry_names, "company_name")
    return (
        segmenter.with_terms(names, normalize_name("company_name"), "terms")
        .withColumn("term", F.explode(F.array_distinct("terms")))
        .groupBy("term")
        .agg(*_count_names_per_side(), F.min("company_name").alias("example_name"))
        .join(model, "term", "left_anti")
    )


def compute_parse_coverage(assignees: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the count and share of each side's parsed names for every combination of `filled_fields`."""
    filled_fields = F.concat_ws(
        ",", *(F.expr(f"if({field} = '', NULL, '{field}')") for field in NAME_FIELDS)
    )
    return (
        _union_sides(assignees, registry, *NAME_FIELDS)
        .groupBy("side", filled_fields.alias("filled_fields"))
        .agg(F.count("*").alias("n_names"))
        .withColumn(
            "side_share",
            F.col("n_names") / F.sum("n_names").over(Window.partitionBy("side")),
        )
    )


def find_shared_cores(assignees: DataFrame, registry: DataFrame) -> DataFrame:
    """Return cores shared by multiple parsed registry names, with counts of names, cities and names with no location."""
    return (
        _union_sides(assignees, registry, *NAME_FIELDS)
        .groupBy("core")
        .agg(
            *_count_names_per_side(),
            F.expr(
                "count(DISTINCT if(side = 'registry' AND city != '', city, NULL)) AS n_cities"
            ),
            F.expr(
                "count_if(side = 'registry' AND province || city || district = '') AS n_placeless"
            ),
        )
        .filter("n_registry_names >= 2")
    )


def _union_sides(assignees: DataFrame, registry: DataFrame, *columns: str) -> DataFrame:
    return registry.selectExpr("'registry' AS side", *columns).union(
        assignees.selectExpr("'assignee'", *columns)
    )


def _count_names_per_side() -> list:
    return [
        F.expr(f"count_if(side = '{side}') AS n_{side}_names")
        for side in ("registry", "assignee")
    ]
