"""End-to-end linkage pipeline that can resume after an interruption."""

import logging
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from namelink.functions.compare import DEFAULT_THRESHOLD
from namelink.operators.similarity import DEFAULT_CANDIDATES
from namelink.plans import linkage, term_model
from namelink.plans.resources import Resources
from namelink.sources import catalog
from namelink.sources.state import StateFolder

log = logging.getLogger(__name__)

OUTPUT_TABLES = ("registry_features", "assignee_features", "matches")

_REPORT_SCHEMA = pa.schema(
    {"stage": pa.string(), "made_in_attempt": pa.int32(), "n_items": pa.int64()}
)


def run_linkage(
    spark: SparkSession,
    patent_table: str,
    registry_table: str,
    database: str,
    run_folder: str,
    resources: Resources,
    threshold: float = DEFAULT_THRESHOLD,
    n_candidates: int = DEFAULT_CANDIDATES,
    check: Callable[[str, DataFrame], None] | None = None,
) -> DataFrame:
    """Train, vectorise both sides and match; return (stage, made_in_attempt, n_items).

    OUTPUT_TABLES are written to `database`, which is created under `run_folder` if it does not exist. A journal in that
    folder records each completed stage. A rerun with the same arguments skips completed stages and recomputes the
    rest, regardless of any partial output from an interrupted attempt. `check` is called on each new output before
    its stage is marked complete, and can raise to abort the run.
    """
    if resources.corpus is None:
        raise ValueError("A run trains its model, so its resources must name a corpus")
    training_paths = resources.corpus, resources.lexicon, resources.model
    inputs = [
        patent_table,
        registry_table,
        *training_paths,
        resources.gazetteer,
        resources.suffixes,
    ]
    journal = _StageJournal(
        spark, f"{run_folder}/journal", [*inputs, database, threshold, n_candidates]
    )
    catalog.create_database(spark, database, f"{run_folder}/tables")
    registry, assignees, matches = (f"{database}.{name}" for name in OUTPUT_TABLES)

    # Each stage has two callables: one runs it, and one counts its output (None if the output is missing).
    stages = {
        "train_tfidf_model": (
            partial(
                term_model.train_model, spark, *training_paths, resources.tokenizer
            ),
            partial(_count_terms, spark, resources.model),
        ),
        "vectorize_registry": (
            partial(
                linkage.vectorize_registry, spark, registry_table, registry, resources
            ),
            partial(_count_rows, spark, registry),
        ),
        "vectorize_assignees": (
            partial(
                linkage.vectorize_assignees, spark, patent_table, assignees, resources
            ),
            partial(_count_rows, spark, assignees),
        ),
        "match_feature_tables": (
            partial(
                linkage.match_feature_tables,
                spark,
                assignees,
                registry,
                matches,
                threshold,
                n_candidates,
            ),
            partial(_count_rows, spark, matches),
        ),
    }
    report = []
    for stage, (run_stage, count_output) in stages.items():
        n_items = count_output() if stage in journal.finished else None
        if n_items is None:
            journal.keep_only([row["stage"] for row in report])
            log.info("Attempt %d runs %s", journal.attempt, stage)
            output = run_stage()
            if check:
                check(stage, output)
            journal.finish(stage)
            n_items = count_output()
        report.append(
            {
                "stage": stage,
                "made_in_attempt": journal.finished[stage],
                "n_items": n_items,
            }
        )
    return spark.createDataFrame(pa.Table.from_pylist(report, _REPORT_SCHEMA))


class _StageJournal:
    """Tracks which attempt completed each stage. Opening the journal starts a new attempt."""

    def __init__(self, spark: SparkSession, path: str, arguments: list):
        self._folder = StateFolder(spark, path)
        self._arguments = arguments
        manifest = self._folder.manifest() or {
            "arguments": arguments,
            "attempt": 0,
            "finished": {},
        }
        if manifest["arguments"] != arguments:
            raise ValueError(
                f"The run in {path} was started with other arguments: {manifest['arguments']}"
            )
        self.attempt = manifest["attempt"] + 1
        self._record(manifest["finished"])

    def finish(self, stage: str) -> None:
        self._record({**self.finished, stage: self.attempt})

    def keep_only(self, stages: list[str]) -> None:
        """Keep `stages` and invalidate the downstream stages, whose input is about to be overwritten."""
        if len(stages) < len(self.finished):
            self._record({stage: self.finished[stage] for stage in stages})

    def _record(self, finished: dict[str, int]) -> None:
        self._folder.commit(
            {
                "arguments": self._arguments,
                "attempt": self.attempt,
                "finished": finished,
            }
        )
        self.finished = finished


def _count_terms(spark: SparkSession, path: str) -> int | None:
    return (
        term_model.load_model(spark, path).count()
        if term_model.has_model(spark, path)
        else None
    )


def _count_rows(spark: SparkSession, table: str) -> int | None:
    catalog_table = catalog.find_table(spark, table)
    return catalog_table and catalog_table.n_rows()
