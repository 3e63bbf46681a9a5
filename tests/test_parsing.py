"""Test name parsing against hand-labeled examples, using the synthetic dictionaries from the edge-case tables."""

from namelink.operators.parsing import split_legal_form
from namelink.workspace import Workspace
from tests.support import assert_same_rows, create_df

# Columns: name, province, city, district, brand, trade, suffix, core. "-" denotes an empty string.
PARSED = """
    深圳市星河科技有限公司 广东省 深圳市 - 星河 科技 有限公司 星河科技
    星河(北京)科技有限公司 北京 - - 星河( 科技 有限公司 星河科技
    北京北京星河北京公司 北京 北京市 - 星河北京 - 公司 星河
    南昌星河公司 南昌 南昌 - 星河 - 公司 星河
    星河集团有限公司杭州分公司 - - - 星河 - 集团有限公司杭州分公司 星河
    长春经济技术开发区星河机械有限公司 吉林省 长春市 - 星河 机械 有限公司 星河机械
    南山星河电子科技有限公司 广东省 深圳市 南山区 星河 电子科技 有限公司 星河电子科技
    天河区星河贸易有限公司 广东省 广州市 天河区 星河 贸易 有限公司 星河贸易
    西湖区星河贸易有限公司 - - 西湖区 星河 贸易 有限公司 星河贸易
    浙江西湖区星河贸易有限公司 浙江省 杭州市 西湖区 星河 贸易 有限公司 星河贸易
    浙江南山区星河贸易有限公司 浙江省 - 南山区 星河 贸易 有限公司 星河贸易
    广东新城区星河公司 广东省 广州市 新城区 星河 - 公司 星河
    深圳杭州星河科技有限公司 广东省 深圳市 - 杭州星河 科技 有限公司 杭州星河科技
    深圳星河深圳锦公司 广东省 深圳市 - 星河深圳锦 - 公司 星河锦
    星河深圳锦(深圳)公司 广东省 深圳市 - 星河 深圳锦 公司 星河锦
    星河科技远山电子有限公司 - - - 星河 科技 有限公司 星河科技远山电子
    深圳市集团有限公司 广东省 深圳市 - - - 集团有限公司 -
    星河机械厂一分厂 - - - 星河 机械 - 星河机械厂一分厂
    星河科技有限公司(总店) - - - 星河 科技 - 星河科技有限公司总店
    - - - - - - - -
"""

# Columns: name, stem, legal form, branch tail, suffix.
SPLIT = """
    甲控股有限公司 甲控股 有限公司 - 有限公司
    甲股份有限公司 甲 股份有限公司 - 股份有限公司
    甲(有限合伙) 甲 (有限合伙) - 有限合伙
    甲银行北京支行 甲银行北京支行 - - -
    甲公司(东)营业部 甲 公司 (东)营业部 公司东营业部
    西部甲厂一分厂 西部甲厂 - 一分厂 一分厂
    甲分公司 甲分 公司 - 公司
    甲公司公司 甲公司 公司 - 公司
"""


def table(text: str) -> list[tuple]:
    return [
        tuple(value.strip("-") for value in line.split())
        for line in text.strip().splitlines()
    ]


def test_parsed_fields(spark, odd_dir, either_size):
    expected = [*table(PARSED), (None, *[""] * 7)]
    names = create_df(spark, "company_name string", [row[0] for row in expected])
    assert_same_rows(Workspace(spark, odd_dir).parser.parse(names), expected)


def test_split_legal_form_uses_first_matching_suffix(spark):
    suffixes = ["股份有限公司", "有限公司", "控股有限公司", "(有限合伙)", "", "公司"]
    names = create_df(spark, "company_name string", [row[0] for row in table(SPLIT)])
    assert_same_rows(split_legal_form(names, suffixes), table(SPLIT))


def test_other_columns_pass_through_unchanged(spark, odd_dir):
    names = create_df(
        spark,
        "title string, city string, stem int",
        [("深圳星河公司", "as registered", 1)],
    )
    parsed = Workspace.of(spark, odd_dir).parser.parse(names, ["core"], name="title")
    assert_same_rows(parsed, [("深圳星河公司", "as registered", 1, "星河")])
