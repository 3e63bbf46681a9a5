"""Tests for the physical plan properties that performance at scale depends on."""

import itertools
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namelink.operators.features import vectorize_names
from namelink.operators.linking import link, link_nearest
from namelink.operators.parsing import NameParser, tagged_tokens
from namelink.operators.segmentation import Segmenter, with_most_probable_segmentation
from namelink.operators.similarity import nearest_pairs
from namelink.operators.sizing import input_bytes
from namelink.sources.storage import materialize
from namelink.sources.tables import REGISTRY
from namelink.sources.text_files import read_name_list
from namelink.workspace import Workspace
from tests.support import create_df, rows

CROSS_JOIN_PATTERN = "CartesianProduct|NestedLoopJoin"
PYTHON_UDF_PATTERN = "Python|Arrow|Pandas"
SHUFFLE_MARKER = "- Exchange "
SEGMENTATION_MARKER = "sort_array(_found"


@pytest.fixture(scope="module")
def workspace(spark, sample_dir) -> Workspace:
    return Workspace.of(spark, sample_dir)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_type_filter_and_column_pruning_are_pushed_down(workspace, plan_of):
    plan = plan_of(workspace.assignees.names, "formatted")
    assert "PushedFilters: [In(chr_assigneetype" in plan
    assert (
        "ReadSchema: struct<patent_id:bigint,chr_assigneetype:string,chr_assignee:string>"
        in plan
    )


def test_parsing_shuffles_only_input_records_and_is_not_recomputed_by_filter(
    workspace, plan_of
):
    parsed_df = workspace.parser.parse(workspace.table(REGISTRY))
    plan = plan_of(parsed_df.where("core != '' AND city != brand"))
    assert not re.search(PYTHON_UDF_PATTERN, plan) and plan.count(SHUFFLE_MARKER) == 1
    assert "Generate" not in plan.partition(SHUFFLE_MARKER)[2]
    assert (
        plan.count("regexp_extract") == plan_of(parsed_df).count("regexp_extract")
        and plan.count(SEGMENTATION_MARKER) == 1
    )


def test_featurizing_and_linking_run_in_jvm_and_use_equi_joins(workspace, plan_of):
    featurize_plan = plan_of(
        workspace.featurizer.featurize(workspace.table(REGISTRY).select("company_name"))
    )
    assert (
        featurize_plan.count(SEGMENTATION_MARKER) == 2
        and featurize_plan.count(SHUFFLE_MARKER) == 1
    )
    assert not re.search(
        f"{CROSS_JOIN_PATTERN}|{PYTHON_UDF_PATTERN}",
        featurize_plan + plan_of(link(*workspace.features)),
    )


def test_nearest_pairs_applies_group_limit_before_shuffle(workspace, plan_of):
    plan = plan_of(nearest_pairs(*workspace.features))
    assert re.search("WindowGroupLimit.*Partial", plan) and not re.search(
        CROSS_JOIN_PATTERN, plan
    )


def test_link_nearest_searches_by_term_id_and_verifies_without_join(workspace, plan_of):
    plan = plan_of(link_nearest(*workspace.features))
    assert "Join" not in plan and re.search(r"hashpartitioning\(block#\d+L", plan)


@pytest.mark.parametrize("join", [link, nearest_pairs])
def test_joins_shuffle_term_ids_instead_of_strings(workspace, join):
    nodes = [
        join(*workspace.features)._jdf.queryExecution().executedPlan().initialPlan()
    ]
    shuffle_schemas = ""
    for node in nodes:
        shuffle_schemas += (
            node.schema().catalogString() if node.nodeName() == "Exchange" else ""
        )
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    assert re.search("terms?:(array<)?bigint", shuffle_schemas) and not re.search(
        "terms?:(array<)?string", shuffle_schemas
    )


def test_small_batch_prefilters_registry_before_shuffle(spark, workspace, plan_of):
    assignees_df, registry_df = workspace.features
    batch_df = materialize(assignees_df.limit(20), "batch")
    threshold_key = "spark.sql.autoBroadcastJoinThreshold"
    expected = rows(nearest_pairs(batch_df, registry_df))
    original_threshold = spark.conf.get(threshold_key)
    spark.conf.set(threshold_key, input_bytes(batch_df))
    try:
        nearest_df = nearest_pairs(batch_df, registry_df)
        assert re.search(
            "Exchange hashpartitioning.block.*BroadcastHashJoin[^\n]*LeftSemi",
            plan_of(nearest_df),
            re.S,
        )
        assert expected and sorted(rows(nearest_df)) == sorted(expected)
    finally:
        spark.conf.set(threshold_key, original_threshold)


def test_large_lexicon_is_broadcast_and_applied_in_jvm(spark, workspace, plan_of):
    filler_words = map(
        "".join, itertools.product(map(chr, range(0x9000, 0x9000 + 67)), repeat=3)
    )
    tags = dict.fromkeys(filler_words) | {"深圳": "city", "科技": "trade"}
    lexicon_df = create_df(spark, "word string, tag string", tags.items()).withColumn(
        "freq", F.lit(9)
    )
    segmenter = Segmenter(lexicon_df)
    names_df = create_df(
        spark, "id int, company_name string", [(1, "深圳星河科技有限公司")]
    )
    results = [
        tagged_tokens(names_df, segmenter, "id").select("token"),
        NameParser(segmenter, workspace.parser.gazetteer, ["有限公司"])
        .parse(names_df, ["trade"])
        .select("trade"),
        with_most_probable_segmentation(
            names_df, F.col("company_name"), lexicon_df
        ).select(F.explode("words")),
    ]
    expected_tokens = [("深圳",), ("星河",), ("科技",), ("有限公司",)]
    assert len(tags) > 300_000 and list(map(rows, results)) == [
        expected_tokens,
        [("科技",)],
        expected_tokens,
    ]
    for plan in map(plan_of, results):
        assert "BroadcastHashJoin [word" in plan and not re.search(
            f"{PYTHON_UDF_PATTERN}|SortMergeJoin|{chr(0x9000) * 3}", plan
        )


def test_header_detection_scans_only_first_file_blocks(spark, tmp_path, plan_of):
    (tmp_path / "names.csv").write_text("name\n")
    assert re.search(
        r"DataFilters: \[[^\]]*file_block_start",
        plan_of(read_name_list(spark, str(tmp_path))),
    )


def test_large_model_still_broadcasts_frequent_terms(workspace, as_if_large, plan_of):
    plan = plan_of(
        vectorize_names(workspace.registry.names, workspace.segmenter, workspace.model)
    )
    assert plan.count("SortMergeJoin") == 1 and re.search(
        r"SortMergeJoin.*isnull\(idf.*BroadcastHashJoin", plan, re.S
    )
