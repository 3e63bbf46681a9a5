"""Resolve each assignee name to a single registry company from its candidate links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.compare import COMPOSITION_FIELDS
from namelink.functions.text import drop_spaces, normalize_name
from namelink.operators.sieve import BloomFilter, prefilter_lookup
from namelink.operators.sizing import materialize_unless_scan, fits_broadcast
from namelink.operators.skew import block_join, lookup_join, top_n_per_key
from namelink.sources.storage import materialize, materialize_all

# Struct fields that rank links: highest score first, with ties broken by name in ascending order.
_LINK_SORT_FIELDS = "-sim AS negated_sim, industry_company"

_PUBLICATION_KEY = ("patent_id", "published_at", "patent_company")
_ALWAYS_VALID = "valid_from IS NULL AND valid_to IS NULL"


def select_best_links(links: DataFrame, registry_names: DataFrame) -> DataFrame:
    """Return the best link for each linked assignee name as (patent_company, industry_company, company_id, sim)."""
    best = (
        links.groupBy("patent_company")
        .agg(F.expr(f"min(struct({_LINK_SORT_FIELDS})) AS best"))
        .selectExpr(
            "patent_company", "best.industry_company", "-best.negated_sim AS sim"
        )
    )
    return _with_company_id(best, registry_names).select(
        "patent_company", "industry_company", "company_id", "sim"
    )


def deduplicate_registry_features(registry: DataFrame) -> DataFrame:
    """Deduplicate registry features by vector and composition, keeping the name that sorts first.

    Duplicates tie for every assignee, so only one spelling of a name can be the best link. In a large registry, only
    names whose feature hash may be repeated are shuffled and compared.
    """
    feature_columns = [*COMPOSITION_FIELDS, "vector"]

    def deduplicate(names: DataFrame) -> DataFrame:
        return top_n_per_key(names, feature_columns, ["company_name"], 1).drop("rank")

    if fits_broadcast(registry):
        return deduplicate(registry)
    hashed = materialize_unless_scan(registry).withColumn(
        "_digest", F.xxhash64(*feature_columns)
    )
    duplicate_filter = BloomFilter(
        materialize(hashed.groupBy("_digest").count().filter("count > 1"), "digests"),
        "_digest",
    )
    return (
        duplicate_filter.rejects(hashed)
        .union(deduplicate(duplicate_filter.sift(hashed)))
        .drop("_digest")
    )


def select_best_matches(
    assignee_names: DataFrame, registry_names: DataFrame, links: DataFrame
) -> DataFrame:
    """Return every assignee name with its best link, if any. `runner_up_sim` and `n_links` indicate ambiguity."""
    best_links = (
        top_n_per_key(links, ["patent_company"], [F.desc("sim"), "industry_company"], 2)
        .groupBy("patent_company")
        .agg(
            F.min_by("industry_company", "rank").alias("industry_company"),
            F.max("sim").alias("sim"),
            F.expr("max(if(rank = 2, sim, NULL)) AS runner_up_sim"),
        )
    )
    return (
        assignee_names.selectExpr("company_name AS patent_company")
        .join(links.groupBy("patent_company").count(), "patent_company", "left")
        .join(_with_company_id(best_links, registry_names), "patent_company", "left")
        .selectExpr(
            "patent_company",
            "industry_company",
            "company_id",
            "sim",
            "runner_up_sim",
            "nvl(count, 0) AS n_links",
        )
    )


def match_by_tier(
    assignee_names: DataFrame, registry_names: DataFrame, links: DataFrame
) -> DataFrame:
    """Match each assignee using the first `tier` that finds a name: 'exact', 'normalized', 'similar' or 'none'."""
    registry = registry_names.select(
        "company_name", normalize_name("company_name").alias("normal_form")
    )
    exact = registry.selectExpr(
        "company_name AS bare_name", "struct('exact', company_name, 1L) AS exact"
    )
    normalized = registry.groupBy("normal_form").agg(
        F.expr("struct('normalized', min(company_name), count(*)) AS normalized")
    )
    similar = links.groupBy("patent_company").agg(
        F.expr(
            f"struct('similar', min(struct({_LINK_SORT_FIELDS})).industry_company, count(*)) AS similar"
        )
    )
    matches = assignee_names.select(
        F.col("company_name").alias("patent_company"),
        drop_spaces("company_name").alias("bare_name"),
        normalize_name("company_name").alias("normal_form"),
    )
    for tier in (similar, exact, normalized):
        matches = lookup_join(matches, tier, tier.columns[0], "left")
    tier_exprs = (
        "exact",
        "if(normal_form = '', NULL, normalized)",
        "similar",
        "struct('none', NULL, 0L)",
    )
    match_schema = (
        "struct<tier: string, industry_company: string, n_candidates: bigint>"
    )
    first_match = F.coalesce(*(F.expr(tier).cast(match_schema) for tier in tier_exprs))
    return matches.select("patent_company", first_match.alias("choice")).select(
        "patent_company", "choice.*"
    )


def resolve_as_of(
    publications: DataFrame, links: DataFrame, history: DataFrame
) -> DataFrame:
    """Resolve each distinct (patent_id, published_at, patent_company) to the best linked name valid at that time.

    For most names the best candidate is always valid, so a lookup is enough. Only the rest need a point-in-time join.
    """
    periods = history.groupBy(
        F.col("company_name").alias("block"), "valid_from", "valid_to"
    ).agg(F.min("company_id").alias("company_id"))
    candidates = block_join(
        links.withColumn("block", F.col("industry_company")), periods
    ).selectExpr(
        "patent_company",
        "valid_from",
        "valid_to",
        f"struct({_LINK_SORT_FIELDS}, company_id) AS candidate",
    )
    publications, candidates = materialize_all(
        [publications.select(*_PUBLICATION_KEY).distinct(), candidates], "dated"
    )
    best_link_expr = F.expr(
        f"min(struct(candidate AS best, NOT ({_ALWAYS_VALID}) AS passing)) AS leader"
    )
    best_links = (
        candidates.groupBy("patent_company")
        .agg(best_link_expr)
        .select("patent_company", "leader.*")
    )
    best_links = materialize(best_links, "leaders")
    as_of_filter = BloomFilter(best_links.filter("passing"), "patent_company")
    return (
        lookup_join(
            as_of_filter.rejects(publications),
            best_links.filter("NOT passing"),
            "patent_company",
            "left",
            stored=True,
        )
        .select(*_PUBLICATION_KEY, "best")
        .union(
            _with_best_candidate_as_of(
                as_of_filter.sift(publications), as_of_filter.sift(candidates)
            )
        )
        .selectExpr(
            *_PUBLICATION_KEY,
            "best.company_id",
            "best.industry_company",
            "-best.negated_sim AS sim",
        )
    )


def _with_best_candidate_as_of(
    publications: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Add the `best` candidate that is valid at each publication's time.

    Candidates are pruned before the join to publications, first per name and then per name and month: a candidate
    that ranks below one valid for the whole interval can never be selected.
    """
    publications = publications.withColumn(
        "month", F.expr("trunc(date(published_at), 'month')")
    )
    join_keys = ["patent_company", "month"]
    start, end = (
        F.expr(f"CAST(add_months(month, {months}) AS timestamp_ntz)")
        for months in (0, 1)
    )
    candidates = _contenders(candidates, ["patent_company"], F.expr(_ALWAYS_VALID))
    monthly = lookup_join(
        candidates, publications.select(*join_keys).distinct(), "patent_company"
    )
    pruned = _contenders(
        monthly.filter(_is_valid_between(since=end, until=start)),
        join_keys,
        _is_valid_between(since=start, until=end),
    )
    as_of = F.col("published_at")
    return (
        lookup_join(publications, pruned, join_keys, "left")
        .groupBy(*_PUBLICATION_KEY)
        .agg(
            F.min(
                F.when(_is_valid_between(since=as_of, until=as_of), F.col("candidate"))
            ).alias("best")
        )
    )


def _contenders(
    candidates: DataFrame, keys: list[str], is_valid_throughout: Column
) -> DataFrame:
    """Drop candidates that rank below their key's best candidate satisfying `is_valid_throughout`, if there is one."""
    candidates = materialize(candidates, "candidates")
    cutoffs = (
        candidates.filter(is_valid_throughout)
        .groupBy(*keys)
        .agg(F.min("candidate").alias("lasting"))
    )
    return (
        lookup_join(candidates, cutoffs, keys, "left")
        .filter("nvl(candidate <= lasting, true)")
        .drop("lasting")
    )


def _is_valid_between(since: Column, until: Column) -> Column:
    """Return whether a period starts at or before `since` and ends after `until`. Null bounds are unbounded."""
    has_started = F.col("valid_from") <= since
    not_ended = F.col("valid_to") > until
    return F.coalesce(has_started, F.lit(True)) & F.coalesce(not_ended, F.lit(True))


def _with_company_id(df: DataFrame, registry_names: DataFrame) -> DataFrame:
    company_ids = registry_names.selectExpr(
        "company_name AS industry_company", "company_id"
    )
    return lookup_join(
        *prefilter_lookup(df, company_ids, "industry_company"), "industry_company"
    )
