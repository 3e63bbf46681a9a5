"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from namelink.functions.compare import DEFAULT_THRESHOLD
from namelink.operators.similarity import DEFAULT_CANDIDATES
from namelink.plans import (
    full_lexicon,
    linkage,
    publishing,
    relinking,
    resumable,
    term_model,
)
from namelink.plans.resources import Resources
from namelink.queries import all_queries
from namelink.session import build_session
from namelink.sources.storage import temporary_scratch

_RESOURCE_PATHS = (
    "lexicon",
    "gazetteer",
    "suffixes",
    "model",
    "corpus",
    "learned_words",
)
_SESSION_OPTIONS = ("local", "conf", "view", "warehouse", "hive", "job")


def write_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a predefined query on a folder of input tables, and write its result to a new Parquet folder."""
    all_queries()[name](spark, data_dir).write.parquet(output)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Argument names match the parameter names of the corresponding job."""
    parser = argparse.ArgumentParser(
        prog="namelink", description="Link Chinese organisation names with Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.add_argument(
        "--view",
        action="append",
        default=[],
        metavar="NAME=PATH",
        help="let Parquet files stand in for a table",
    )
    parser.add_argument(
        "--warehouse",
        metavar="FOLDER",
        help="where tables are stored, and found by later commands",
    )
    parser.add_argument(
        "--hive",
        action="store_true",
        help="use the cluster's Hive metastore as the catalog",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    resources, threshold, candidates = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    resources.add_argument(
        "--resources",
        required=True,
        metavar="FOLDER",
        help="holds the dictionaries and the model",
    )
    for name in _RESOURCE_PATHS[:-1]:
        resources.add_argument(
            f"--{name}",
            metavar="PATH",
            help=f"the {name}, if not in the resources folder",
        )
    resources.add_argument(
        "--learned-words",
        metavar="FOLDER",
        help="cut unknown text by the words learned there",
    )
    threshold.add_argument(
        "--threshold",
        type=float,
        default=DEFAULT_THRESHOLD,
        help="the cosine a pair must exceed",
    )
    candidates.add_argument(
        "--candidates",
        dest="n_candidates",
        type=int,
        default=DEFAULT_CANDIDATES,
        help="nearest names per assignee",
    )

    def add_command(
        name: str, job: Callable, positionals: str, *parents: argparse.ArgumentParser
    ) -> None:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        for positional in positionals.split():
            subparser.add_argument(
                positional,
                choices=sorted(all_queries()) if positional == "name" else None,
            )
        subparser.set_defaults(job=job)

    tables = "patent_table registry_table"
    features = "assignee_features registry_features"
    add_command("train", term_model.train_model, "corpus_path lexicon_path model_path")
    add_command(
        "vectorize-registry",
        linkage.vectorize_registry,
        "registry_table feature_table",
        resources,
    )
    add_command(
        "vectorize-assignees",
        linkage.vectorize_assignees,
        "patent_table feature_table",
        resources,
    )
    add_command(
        "match",
        linkage.match_feature_tables,
        f"{features} match_table",
        threshold,
        candidates,
    )
    block_args = "assignee_blocks registry_blocks match_table"
    add_command(
        "match-blocks", linkage.match_feature_blocks, block_args, threshold, candidates
    )
    add_command(
        "link-features",
        linkage.link_feature_tables,
        f"{features} match_table",
        threshold,
    )
    add_command(
        "link", linkage.link_assignees, f"{tables} match_table", resources, threshold
    )
    add_command("link-files", linkage.link_name_files, "base_folder", threshold)
    add_command(
        "run",
        resumable.run_linkage,
        f"{tables} database run_folder",
        resources,
        threshold,
        candidates,
    )
    add_command(
        "relink",
        relinking.relink,
        f"{features} match_table",
        resources,
        threshold,
        candidates,
    )
    add_command(
        "link-learned",
        linkage.link_with_learned_words,
        f"{tables} match_table words_folder",
        resources,
        threshold,
    )
    classified_args = f"{tables} review_table accepted_table classifier_path"
    add_command(
        "link-classified",
        publishing.publish_classified_links,
        classified_args,
        resources,
    )
    reviewed_args = f"{tables} review_table match_table"
    add_command(
        "link-reviewed",
        publishing.publish_reviewed_links,
        reviewed_args,
        resources,
        threshold,
    )
    lexicon_args = "tagged_table corpus_table registry_table lexicon_path output_path"
    add_command("build-lexicon", full_lexicon.build_full_lexicon, lexicon_args)
    add_command(
        "attribute",
        publishing.publish_attribution,
        f"{tables} attribution_table",
        resources,
        threshold,
    )
    add_command(
        "compositions",
        publishing.publish_compositions,
        "patent_table composition_table",
        resources,
    )
    add_command(
        "history",
        publishing.publish_name_history,
        "registry_table change_table history_table",
    )
    entity_args = f"{tables} change_table member_table master_table"
    add_command(
        "entities", publishing.publish_entities, entity_args, resources, threshold
    )
    add_command("query", write_query, "name data_dir output")
    return parser


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the job selected by the parsed options, then clean up its scratch tables."""
    job_kwargs = {
        name: value
        for name, value in vars(options).items()
        if name not in _SESSION_OPTIONS
    }
    if "resources" in job_kwargs:
        path_overrides = {
            name: path for name in _RESOURCE_PATHS if (path := job_kwargs.pop(name))
        }
        job_kwargs["resources"] = replace(
            Resources.in_folder(options.resources), **path_overrides
        )
    for name, path in _parse_key_value_pairs(options.view).items():
        spark.read.parquet(path).createOrReplaceTempView(name)
    with temporary_scratch(spark):
        options.job(spark, **job_kwargs)


def session_settings(options: argparse.Namespace) -> dict[str, str]:
    """Build the Spark configuration from the parsed options."""
    settings = {
        "spark.sql.warehouse.dir": options.warehouse,
        "spark.sql.catalogImplementation": options.hive and "hive",
    }
    return {
        key: value for key, value in settings.items() if value
    } | _parse_key_value_pairs(options.conf)


def main(argv: Sequence[str] | None = None) -> None:
    """Start a session, run one job and stop the session."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("namelink").setLevel(logging.INFO)
    with build_session(options.local, session_settings(options)) as spark:
        run(spark, options)


def _parse_key_value_pairs(assignments: Sequence[str]) -> dict[str, str]:
    return {
        key: value
        for key, _, value in (assignment.partition("=") for assignment in assignments)
    }
