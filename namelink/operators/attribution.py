"""Join name links back to patent records and aggregate patent holdings.

`resolved` always maps each linked `patent_company` to a single `company_id` and its `sim`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import drop_spaces
from namelink.operators.features import Featurizer
from namelink.operators.linking import score_pairs
from namelink.operators.names import (
    split_assignees,
    is_held_by_organisation,
    explode_assignees,
)
from namelink.operators.sequences import with_lag_lead
from namelink.operators.sieve import prefilter_lookup
from namelink.operators.skew import block_join, lookup_join, top_n_per_key
from namelink.sources.storage import materialize


def attribute_patents(patents: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return one row per patent and company, with the first publication year, max `sim` and evenly split `credit`."""
    holdings = (
        lookup_join(explode_assignees(patents, "patent_id"), resolved, "patent_company")
        .groupBy("patent_id", "company_id")
        .agg(F.max("sim").alias("sim"))
    )
    holdings = materialize(holdings, "holdings")
    patent_stats = (
        patents.selectExpr("patent_id", "year(published_at) AS year", "0 AS holders")
        .union(holdings.selectExpr("patent_id", "NULL", "1"))
        .groupBy("patent_id")
        .agg(F.min("year").alias("patent_year"), F.sum("holders").alias("holders"))
        .filter("holders > 0")
    )
    return lookup_join(holdings, patent_stats, "patent_id").selectExpr(
        "patent_id", "company_id", "patent_year", "sim", "1 / holders AS credit"
    )


def summarize_portfolios(
    attribution: DataFrame, patents: DataFrame, resolved: DataFrame
) -> DataFrame:
    """Return each company's patent count, credit, year range and most frequent class across all its name variants."""
    totals = attribution.groupBy("company_id").agg(
        F.count("*").alias("n_patents"),
        F.sum("credit").alias("patent_credit"),
        F.min("patent_year").alias("first_year"),
        F.max("patent_year").alias("last_year"),
    )
    spelling_counts = resolved.groupBy(
        "company_id", F.col("industry_company").alias("company_name")
    ).agg(F.count("*").alias("n_spellings"))
    tech_classes = (
        patents.filter("tech_class IS NOT NULL")
        .select("patent_id", "tech_class")
        .distinct()
    )
    main_classes = (
        lookup_join(
            attribution.select("patent_id", "company_id"), tech_classes, "patent_id"
        )
        .groupBy("company_id", "tech_class")
        .count()
        .groupBy("company_id")
        .agg(F.expr("min(struct(-count, tech_class)).tech_class AS main_class"))
    )
    return (
        totals.join(spelling_counts, "company_id")
        .join(main_classes, "company_id", "left")
        .select(
            "company_id",
            "company_name",
            "n_patents",
            "patent_credit",
            "n_spellings",
            "first_year",
            "last_year",
            "main_class",
        )
    )


def aggregate_by_owner(attribution: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate patents by `owner_id`, given a (company_id, owner_id) mapping for companies owned by another.

    `n_companies` counts the holders rolled up into an owner; `n_own_patents` counts the patents it holds directly.
    """
    return (
        lookup_join(attribution, owners, "company_id", "left")
        .withColumn("owner_id", F.coalesce("owner_id", "company_id"))
        .groupBy("owner_id")
        .agg(
            F.count_distinct("company_id").alias("n_companies"),
            F.count_distinct("patent_id").alias("n_patents"),
            F.expr("count_if(company_id = owner_id) AS n_own_patents"),
            F.sum("credit").alias("patent_credit"),
        )
    )


def rollup_by_region(attribution: DataFrame, registry: DataFrame) -> DataFrame:
    """Roll up yearly patents, companies and credit by city, province and country, using parsed registry names."""
    locations = registry.select("company_id", "province", "city")
    grouping_sets = [
        ["patent_year", "province", "city"],
        ["patent_year", "province"],
        ["patent_year"],
    ]
    return (
        lookup_join(
            attribution.filter("patent_year IS NOT NULL"), locations, "company_id"
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            F.expr(
                "array('city', 'province', 'country')[grouping(province) + grouping(city)] AS area_level"
            ),
            F.count_distinct("patent_id").alias("n_patents"),
            F.count_distinct("company_id").alias("n_companies"),
            F.sum("credit").alias("patent_credit"),
        )
        .fillna("")
        .select(
            "patent_year",
            "area_level",
            "province",
            "city",
            "n_patents",
            "n_companies",
            "patent_credit",
        )
    )


def get_top_filers(
    attribution: DataFrame, registry: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` companies by patent count in each trade, with their share of that trade's patents."""
    trades = registry.filter("trade != ''").select(
        "company_id", "company_name", "trade"
    )
    filers = (
        attribution.groupBy("company_id")
        .agg(F.count("*").alias("n_patents"))
        .join(trades, "company_id")
    )
    return (
        top_n_per_key(filers, ["trade"], [F.desc("n_patents"), "company_id"], n)
        .join(filers.groupBy("trade").agg(F.sum("n_patents").alias("total")), "trade")
        .selectExpr(
            "trade",
            "rank AS trade_rank",
            "company_id",
            "company_name",
            "n_patents",
            "n_patents / total AS trade_share",
        )
    )


def count_co_assignee_pairs(patents: DataFrame, resolved: DataFrame) -> DataFrame:
    """Return (company_a, company_b, n_patents) for companies listed as co-assignees in the same patent row."""
    joint_patents = patents.filter(F.size(split_assignees()) > 1)
    row_key = F.expr("unhex(sha2(patent_id || ';' || chr_assignee, 256))")
    assignees = explode_assignees(joint_patents, "patent_id", row_key.alias("block"))
    assignees, resolved = prefilter_lookup(assignees, resolved, "patent_company")
    holders = (
        lookup_join(assignees, resolved, "patent_company")
        .select("block", "patent_id", "company_id")
        .distinct()
    )
    holders = materialize(holders, "holders")
    return (
        block_join(
            holders, holders.drop("patent_id"), F.expr("l.company_id < r.company_id")
        )
        .groupBy(
            F.expr("l.company_id AS company_a"), F.expr("r.company_id AS company_b")
        )
        .agg(F.count_distinct("patent_id").alias("n_patents"))
    )


def find_first_assignee_changes(
    patents: DataFrame, history: DataFrame, featurizer: Featurizer
) -> DataFrame:
    """Find publications whose first assignee differs from the previous publication's, and classify each change.

    A change is 'respelled' if the names pass the link rule, else 'renamed' if both appear in one company's name
    history, and 'transferred' otherwise.
    """
    publications = (
        patents.filter(is_held_by_organisation())
        .select("patent_id", "published_at", F.get(split_assignees(), 0).alias("lead"))
        .dropna()
        .groupBy("patent_id", "published_at")
        .agg(F.min("lead").alias("lead"))
    )
    changes = (
        with_lag_lead(publications, "patent_id", "published_at", "lead")
        .filter("previous != lead")
        .selectExpr(
            "patent_id",
            "published_at",
            "previous AS patent_company",
            "lead AS industry_company",
        )
        .withColumns(
            {
                "old": drop_spaces("patent_company"),
                "new": drop_spaces("industry_company"),
            }
        )
    )
    changes = materialize(changes, "changes")
    renames = _filter_same_company_pairs(
        changes.select("old", "new").distinct(), history
    )
    return lookup_join(
        score_pairs(changes, featurizer), renames, ["old", "new"], "left"
    ).selectExpr(
        "patent_id",
        "published_at",
        "patent_company AS old_name",
        "industry_company AS new_name",
        "CASE WHEN linked THEN 'respelled' WHEN renamed THEN 'renamed' ELSE 'transferred' END AS change_kind",
    )


def _filter_same_company_pairs(pairs: DataFrame, history: DataFrame) -> DataFrame:
    """Keep (old, new) pairs where one company has used both names. Only companies with the rarer name are probed."""
    company_names = history.select("company_name", "company_id").distinct()
    name_counts = company_names.groupBy("company_name").count()
    for side in ("old", "new"):
        pairs = lookup_join(pairs, name_counts.toDF(side, f"n_{side}"), side)
    probes = materialize(
        pairs.selectExpr("old", "new", "if(n_old <= n_new, old, new) AS block"),
        "probes",
    )
    return (
        block_join(probes, company_names.toDF("block", "company_id"))
        .selectExpr(
            "old", "new", "if(l.block = old, new, old) AS company_name", "company_id"
        )
        .transform(lookup_join, company_names, company_names.columns, "left_semi")
        .selectExpr("old", "new", "true AS renamed")
        .distinct()
    )
