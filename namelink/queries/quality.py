"""Linkage quality reports: thresholds, rejected candidates, match explanations and model fit."""

from pyspark.sql import DataFrame, SparkSession

from namelink.functions.compare import COMPOSITION_FIELDS
from namelink.functions.text import normalize_name
from namelink.learning import judgements
from namelink.operators import link_reports, name_reports
from namelink.operators.features import vectorize_names
from namelink.operators.linking import link, score_pairs
from namelink.plans.term_model import fit_model
from namelink.sources.storage import materialize_all
from namelink.sources.tables import REVIEWS
from namelink.workspace import Workspace


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count links and linked names at thresholds from 0.3 to 0.9, for run reporting and threshold tuning."""
    workspace = Workspace.of(spark, data_dir)
    return link_reports.threshold_sweep(workspace.links, workspace.assignees.features)


def rejected_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate matches that failed verification, each with its conflicting field."""
    return link_reports.find_rejected_candidates(
        Workspace.of(spark, data_dir).candidates
    )


def unmatched_assignees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unmatched assignees, each with the reason and its number of unattributed patents."""
    workspace = Workspace.of(spark, data_dir)
    return link_reports.find_unmatched_assignees(*workspace.features, workspace.links)


def explain_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each link's score by shared term, to identify links based only on locations or legal forms."""
    workspace = Workspace.of(spark, data_dir)
    return link_reports.explain_links(
        workspace.links, *workspace.features, workspace.segmenter
    )


def unknown_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the out-of-vocabulary terms that the model drops from current names, to help decide when to retrain."""
    workspace = Workspace.of(spark, data_dir)
    names = workspace.assignees.names, workspace.registry.names
    return name_reports.find_unknown_terms(*names, workspace.segmenter, workspace.model)


def parse_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which fields the parser populates on each side. Empty fields act as wildcards in matching."""
    workspace = Workspace.of(spark, data_dir)
    return name_reports.compute_parse_coverage(*workspace.parsed)


def shared_cores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cores shared by multiple registry names.

    These indicate corporate groups, same-named companies in other cities, and sources of ambiguous links.
    """
    workspace = Workspace.of(spark, data_dir)
    return name_reports.find_shared_cores(*workspace.parsed)


def retrained_model_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which links would be kept, gained or lost by retraining the model on the current normalised names."""
    workspace = Workspace.of(spark, data_dir)
    parsed_dfs = [
        df.select("company_name", *COMPOSITION_FIELDS) for df in workspace.features
    ]
    documents = (
        parsed_dfs[0]
        .union(parsed_dfs[1])
        .select(normalize_name("company_name").alias("text"))
    )
    retrained_model = fit_model(
        documents, workspace.segmenter, workspace.new_path("trial_model")
    )
    features = materialize_all(
        [
            vectorize_names(df, workspace.segmenter, retrained_model)
            for df in parsed_dfs
        ],
        "features",
    )
    return link_reports.compare_links(workspace.links, link(*features))


def evaluate_link_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall against reviewer labels at each threshold, with and without the conflict check."""
    workspace = Workspace.of(spark, data_dir)
    return judgements.evaluate_link_rule(
        score_pairs(
            judgements.judged_pairs(workspace.table(REVIEWS)), workspace.featurizer
        )
    )


def evaluate_linkage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the full registry for names with a confirmed match, and report each stage's output count and recall."""
    workspace = Workspace.of(spark, data_dir)
    labeled_pairs = judgements.judged_pairs(workspace.table(REVIEWS))
    return judgements.recall_by_stage(
        labeled_pairs, workspace.registry.features, workspace.featurizer
    )
