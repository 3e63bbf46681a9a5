"""Test that each query with a reference SQL definition returns the same result as that definition."""

import shutil

import pytest

from namelink.queries import all_queries, sql
from tests.support import PlainSql, assert_same_rows

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.definitions()]

# Queries that use a different execution plan for large, skewed inputs.
SIZE_SENSITIVE = """
    best_match tiered_match link_misspelled_cores link_abbreviated_names link_branches_to_parents link_names_as_of
    approx_character_links company_patent_portfolios co_assignee_network assignee_transfers registry_name_history
    entity_master_records refresh_match_table vectorize_raw_text build_full_lexicon
""".split()

# Queries sensitive to empty input: they start a stream, iterate, divide or must return a fixed set of rows.
EMPTINESS_SENSITIVE = """
    link_assignees link_name_files nearest_registry_names threshold_sweep evaluate_link_rule legal_suffix_usage
    load_name_dictionaries entity_clusters merger_successors stream_assignee_catalog stream_new_name_filings
    approx_character_links link_feature_tables apply_review_verdicts build_full_lexicon
""".split()


def assert_query_matches_sql(spark, name: str, data_dir: str) -> None:
    result = QUERIES[name](spark, data_dir)
    expected = PlainSql.of(data_dir).relation(name)
    assert result.columns == expected.columns
    assert_same_rows(result, expected.fetchall())


@pytest.fixture(scope="module")
def odd_copy(odd_dir, tmp_path_factory) -> str:
    """Copy the edge-case tables to a new directory to avoid reusing results cached by the small-input code paths."""
    return str(shutil.copytree(odd_dir, tmp_path_factory.mktemp("copy") / "tables"))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases(spark, odd_dir, name):
    assert_query_matches_sql(spark, name, odd_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_sample_data(spark, sample_dir, name):
    assert_query_matches_sql(spark, name, sample_dir)
    assert PlainSql.of(sample_dir).rows(name)
