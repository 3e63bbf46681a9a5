"""Test queries against hand-computed results for a synthetic registry of seven companies."""

from datetime import datetime, timedelta

import pytest
from namelink.queries import patents, upkeep
from namelink.sources import tables
from tests import odd_tables
from tests.support import assert_same_rows, rows

STAR = "深圳星河科技有限公司"
STAR_RESPELLED = "深圳星河科技股份有限公司"
STAR_BRANCH = "深圳星河科技有限公司杭州分公司"
HILL = "广州远山机械有限公司"
HILL_RENAMED = "广州青松机械有限公司"
CLOUD = "杭州云海贸易有限公司"
STONE = "白石电子有限公司"
RIVER = "长江商贸有限公司"

RENAMED = datetime(2022, 6, 1)
CLOSED = datetime(2023, 1, 1)
REOPENED = datetime(2023, 6, 1)
Y2020, Y2021, Y2022 = (datetime(year, 1, 1) for year in (2020, 2021, 2022))
JUST_BEFORE_RENAME = RENAMED - timedelta(microseconds=1)

# Companies 1 and 7 share a name, which resolves to company 1.
COMPANIES = [STAR, HILL, CLOUD, STONE, RIVER, STAR_BRANCH, STAR]

# (company ID, type, name, successor ID, timestamp), with change IDs in list order. Companies 4 and 5 form a merge cycle.
CHANGES = [
    (2, "rename", "无效名称", None, RENAMED),
    (2, "rename", HILL_RENAMED, None, RENAMED),
    (2, "rename", HILL_RENAMED, None, RENAMED + timedelta(days=9)),
    (2, "cancel", None, None, CLOSED),
    (2, "register", HILL, None, REOPENED),
    (3, "merge", None, 1, CLOSED),
    (4, "merge", None, 5, CLOSED),
    (5, "merge", None, 4, CLOSED),
]

# (patent ID, assignee type, assignees, patent class, publication timestamp)
PATENTS = [
    (1, "企业", f"{STAR};{CLOUD};{STAR_RESPELLED}", "B", Y2021),
    (1, "企业", f"{STAR};{CLOUD};{STAR_RESPELLED}", "B", Y2021),
    (1, "个人", "某人", None, Y2020),
    (2, "企业", STAR, "A", None),
    (3, "企业", HILL, "C", JUST_BEFORE_RENAME),
    (3, "企业", f"{HILL_RENAMED};{HILL}", "C", RENAMED),
    (4, "企业", STONE, None, Y2020),
    (4, "企业", RIVER, None, Y2021),
    (5, "企业", STAR_BRANCH, None, Y2021),
    (5, "企业", STAR, None, Y2022),
]

REVIEWS = [
    (STAR_RESPELLED, STAR_BRANCH, True),
    (HILL_RENAMED, HILL, True),
    (STONE, "未注册", True),
    (STONE, RIVER, False),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    # Location, industry and legal form terms are frequent in the corpus, so only a shared brand makes two names similar.
    corpus = [
        *COMPANIES,
        HILL_RENAMED,
        *["深圳广州杭州科技机械贸易电子商贸有限公司股份有限公司"] * 30,
    ]
    rows_by_table = {
        **{
            name: odd_tables.ROWS[name]
            for name in (tables.LEXICON, tables.GAZETTEER, tables.SUFFIXES)
        },
        tables.REGISTRY: [
            (company_id, name, None, None, None)
            for company_id, name in enumerate(COMPANIES, 1)
        ],
        tables.CHANGES: [
            (change_id, *change, Y2022) for change_id, change in enumerate(CHANGES)
        ],
        tables.PATENTS: [(*row[:3], None, *row[3:], Y2022) for row in PATENTS],
        tables.REVIEWS: [
            (review_id, *review, 1, Y2022)
            for review_id, review in enumerate(REVIEWS, 1)
        ],
        tables.CORPUS: list(enumerate(corpus)),
    }
    return odd_tables.write(tmp_path_factory.mktemp("worked"), rows_by_table)


def test_attribution_splits_credit_and_derives_year_from_all_rows(spark, folder):
    expected = [
        (1, 1, 2020, 0.5),
        (1, 3, 2020, 0.5),
        (2, 1, None, 1.0),
        (3, 2, 2022, 1.0),
    ]
    expected += [
        (4, 4, 2020, 0.5),
        (4, 5, 2020, 0.5),
        (5, 1, 2021, 0.5),
        (5, 6, 2021, 0.5),
    ]
    assert_same_rows(patents.attribute_patents(spark, folder).drop("sim"), expected)


def test_portfolios_count_undated_patents_and_break_ties_by_class(spark, folder):
    expected = [
        (1, STAR, 3, 2.0, 2, 2020, 2021, "A"),
        (2, HILL, 1, 1.0, 1, 2022, 2022, "C"),
        (3, CLOUD, 1, 0.5, 1, 2020, 2020, "B"),
        (4, STONE, 1, 0.5, 1, 2020, 2020, None),
        (5, RIVER, 1, 0.5, 1, 2020, 2020, None),
        (6, STAR_BRANCH, 1, 0.5, 1, 2021, 2021, None),
    ]
    assert_same_rows(patents.company_patent_portfolios(spark, folder), expected)


def test_joint_patent_counts_once_per_region(spark, folder):
    rollup = rows(patents.regional_patent_rollup(spark, folder))
    expected = [
        ("city", "广东省", "深圳市", 1, 1, 0.5),
        ("city", "浙江省", "杭州市", 1, 1, 0.5),
        ("city", "", "", 1, 2, 1.0),
        ("province", "广东省", "", 1, 1, 0.5),
        ("province", "浙江省", "", 1, 1, 0.5),
        ("province", "", "", 1, 2, 1.0),
        ("country", "", "", 2, 4, 2.0),
    ]
    assert_same_rows([row[1:] for row in rollup if row[0] == 2020], expected)
    assert {row[0] for row in rollup} == {2020, 2021, 2022}


def test_patents_roll_up_to_successors_except_in_merge_cycles(spark, folder):
    expected = [
        (1, 2, 3, 3, 2.5),
        (2, 1, 1, 1, 1.0),
        (4, 1, 1, 1, 0.5),
        (5, 1, 1, 1, 0.5),
        (6, 1, 1, 1, 0.5),
    ]
    assert_same_rows(patents.patents_by_successor(spark, folder), expected)


def test_patent_shared_by_branch_and_head_office_counts_once(spark, folder):
    expected = [
        (1, 2, 3, 3, 2.5),
        (2, 1, 1, 1, 1.0),
        (3, 1, 1, 1, 0.5),
        (4, 1, 1, 1, 0.5),
        (5, 1, 1, 1, 0.5),
    ]
    assert_same_rows(patents.patents_by_head_office(spark, folder), expected)


def test_distinguishes_renames_transfers_and_spelling_variants(spark, folder):
    expected = [
        (3, RENAMED, HILL, HILL_RENAMED, "renamed"),
        (4, Y2021, STONE, RIVER, "transferred"),
        (5, Y2022, STAR_BRANCH, STAR, "respelled"),
    ]
    assert_same_rows(patents.assignee_transfers(spark, folder), expected)


def test_name_history_handles_tied_timestamps_repeated_names_and_reregistration(
    spark, folder
):
    expected = [
        (2, 1, HILL, None, RENAMED),
        (2, 2, HILL_RENAMED, RENAMED, CLOSED),
        (2, 3, HILL, REOPENED, None),
    ]
    expected += [
        (company_id, 1, COMPANIES[company_id - 1], None, CLOSED)
        for company_id in (3, 4, 5)
    ]
    expected += [
        (company_id, 1, COMPANIES[company_id - 1], None, None)
        for company_id in (1, 6, 7)
    ]
    assert_same_rows(upkeep.registry_name_history(spark, folder), expected)
