"""A small, complete set of input tables covering edge cases. All names and records are synthetic."""

import itertools
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from namelink.sources import tables

LEXICON = [
    *(f"{word} province" for word in "广东 广东省 浙江 浙江省 江西 吉林".split()),
    *(f"{word} 40 city" for word in "深圳 深圳市 广州 杭州 南昌 长春".split()),
    *(
        f"{word} district"
        for word in "南山 南山区 天河区 西湖区 朝阳区 孤岛区 新城区".split()
    ),
    *(f"{word} 90 trade" for word in "科技 技术 电子 机械 贸易 深圳锦 C++".split()),
    *(
        f"{word} n"
        for word in "有限公司 股份有限公司 集团有限公司 研究院 分公司 经济技术开发区".split()
    ),
    "\u3000北京 7 provincecity\t",
    "商贸 5 n",
    "商贸 ntrade",
    "电子 99999999999999999999",
    "子科 0",
    "Co Ltd 3 n",
    "3D打印",
    "𠮷野 2 nz",
    "厂",
    "12 34",
    "",
    "  ",
]

GAZETTEER = [
    *(("province", name, f"{name}省", None) for name in "广东 浙江 江西 吉林".split()),
    *(("city", name, f"{name}市", None) for name in "深圳 广州 杭州 北京 长春".split()),
    ("city", "南昌", "", None),
    ("district", "南山", "南山区", None),
    ("district", "天河区", None, None),
    ("city_province_map", "深圳市", "广东省", None),
    ("city_province_map", "广州市", "广东省", None),
    ("city_province_map", "杭州市", "浙江省", None),
    ("city_province_map", "长春市", "吉林省", None),
    ("city_province_map", "南昌", None, None),
    (
        "province_city_district",
        "广东省_深圳市",
        None,
        ["南山区", None, "", "新城区", "南山区"],
    ),
    ("province_city_district", "广东省_广州市", None, ["天河区", "新城区"]),
    ("province_city_district", "浙江省_杭州市", None, ["西湖区"]),
    ("province_city_district", "江西省_南昌市", None, ["西湖区"]),
    ("province_city_district", "北京市_北京市", None, ["朝阳区"]),
    ("province_city_district", "吉林省_长春市", None, ["朝阳区"]),
    ("province_city_district", "吉林省_空市", None, []),
    ("province_city_district", "吉林省_无市", None, None),
    ("province_city_district", "甲_乙_丙", None, ["孤岛区"]),
    ("province_city_district", "_乙", None, ["孤岛区"]),
    ("street", "深圳", "深圳路", None),
]

SUFFIXES = [
    "股份有限公司",
    "集团有限公司",
    "",
    "有限公司",
    "控股有限公司",
    "(有限合伙)",
    "研究院",
    "集团",
    "公司",
    "研究院",
]

NAMES = [
    "深圳市星河科技有限公司",
    "深圳星河科技股份有限公司",
    "杭州星河科技有限公司",
    "星河科技有限公司",
    "广东星河科技研究院",
    "西湖区星河科技公司",
    "星河(北京)科技有限公司",
    "星河科技有限公司杭州分公司",
    "星河科技有限公司杭州分公司第一经营部",
    "星河科技有限公司(总店)",
    "星河 科技 有限公司",
    "星河技术有限公司",
    "星何科技有限公司",
    "星河河科技有限公司",
    "星河科技控股有限公司",
    "星河机械厂一分厂",
    "星河机械厂销售部一分厂",
    "长春经济技术开发区远山机械有限公司",
    "广东新城区远山贸易(有限合伙)",
    "浙江南山区远山贸易有限公司",
    "孤岛区远山商贸有限公司",
    "南昌远山电子科技有限公司",
    "深圳远山深圳锦有限公司",
    "北京北京北京远山集团",
    "深圳杭州远山科技云海电子公司",
    "深圳市有限公司",
    "深圳市集团有限公司",
    "有限公司",
    "tcl-360科技（原云海）",
    "TCL360科技",
    "Straße 3D打印 C++ Co Ltd",
    "𠮷野𠀀贸易有限公司",
    "ｚ野贸易有限公司",
    '"云海",\\电子\t公司\u3000',
    "云海\n电子(甲\n乙)",
    "无人知晓",
    "(甲)",
    "***",
    " ",
    "星河科技远山电子云海机械" * 20,
]

# Falls in the daylight saving time gap of the test time zone.
START = datetime(2022, 3, 13, 2, 30)


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


REGISTRY = [
    (
        i,
        name,
        (None, "S1", "S2")[i % 3],
        None,
        (None, "", "电子、电子机械。", "不详", "科技 " * 900)[i % 5],
    )
    for i, name in enumerate([*NAMES, NAMES[0], NAMES[0], "", None], 1)
]

_ASSIGNEE_LISTS = [
    *NAMES,
    f"{NAMES[0]};{NAMES[17]}；;{NAMES[0]}; {NAMES[2]}",
    f";{NAMES[21]};{NAMES[17]};{NAMES[1]}",
    "星河;星河科;星 河技;星河技科;远山电技;星河科技",
    "深圳市云海科技有限公司",
    "***;(甲)",
    ";；",
    "",
    None,
]

PATENTS = [
    *(
        (i, "企业", names, None, (None, "A", "B")[i % 3], day(9 * i), day(9 * i + 1))
        for i, names in enumerate(_ASSIGNEE_LISTS)
    ),
    *[(100, "科研单位", NAMES[0], None, "A", day(5), day(6))] * 8,
    (100, "科研单位", NAMES[0], None, "B", day(5), day(420)),
    (100, "企业", NAMES[3], None, "B", day(20), day(21)),
    (100, "企业", NAMES[2], None, "B", day(20), day(21)),
    (100, "企业", NAMES[21], None, None, day(400), day(401)),
    (101, "大专院校", NAMES[0], None, "A", day(1), day(2)),
    (101, "大专院校", "深圳市 云海科技有限公司", None, "A", day(10), day(2)),
    (102, "机关团体", "深圳市云海科技有限公司", None, "A", day(100), day(410)),
    (
        103,
        "企业",
        "深圳市云海科技有限公司",
        None,
        "A",
        day(100) + timedelta(microseconds=1),
        day(101),
    ),
    (104, "企业", NAMES[0], None, None, None, day(3)),
    (105, "企业", NAMES[17], None, "A", day(300), day(301)),
    (105, "个人", "某人", None, "C", day(-400), day(2)),
    (106, None, NAMES[0], None, None, day(4), day(5)),
    (107, "企业 ", NAMES[0], None, None, day(4), day(5)),
    *((110 + i, "企业", NAMES[2], None, "A", day(5 * i), day(200)) for i in range(12)),
]

CHANGES = [
    (1, 1, "rename", "深圳市云海 科技有限公司", None, day(10), day(300)),
    (1, 1, "rename", "深圳市云海 科技有限公司", None, day(10), day(300)),
    (2, 1, "rename", NAMES[0], None, day(120), day(121)),
    (3, 3, "cancel", None, None, day(15), day(16)),
    (4, 3, "register", NAMES[2], None, day(25), day(26)),
    (5, 3, "rename", NAMES[2], None, day(30), day(31)),
    (6, 3, "cancel", NAMES[2], None, day(40), day(41)),
    (7, 3, "rename", "杭州迟到科技有限公司", None, day(35), day(310)),
    (9, 5, "rename", "广东云海研究院", None, day(0), day(1)),
    (8, 5, "cancel", None, None, day(0), day(150)),
    (10, 5, "rename", "广东云海技术研究院", None, day(0.03), day(1)),
    (11, 6, "rename", "  ", None, day(1), day(2)),
    (12, 6, "register", None, None, day(1), day(2)),
    (13, 6, None, "某公司", None, day(1), day(2)),
    (14, 6, "address", "某公司", 7, day(1), day(2)),
    (15, 900, "register", "星河机械厂", None, day(2), day(3)),
    (16, 7, "merge", None, None, day(2), day(3)),
    (17, 8, "merge", None, 8, day(2), day(3)),
    (18, 19, "merge", None, 20, day(2), day(3)),
    (19, 20, "merge", None, 21, day(2), day(3)),
    (20, 21, "merge", None, 20, day(2), day(3)),
    (21, 18, "merge", None, 22, day(350), day(351)),
    (22, 26, "rename", NAMES[17], None, day(2), day(3)),
    *(
        (100 + step, 500 + step, "merge", None, 501 + step, day(step), day(step))
        for step in range(30)
    ),
]

_FILES = {
    ("registry", "a.csv"): [
        "\N{BYTE ORDER MARK}名称",
        *NAMES[:20],
        "",
        NAMES[0],
        f" {NAMES[0]}\t",
    ],
    ("registry", "_名单 b.csv"): ["", NAMES[3], NAMES[33]],
    ("registry", "c.csv"): [NAMES[0]],
    ("assignee", "d.csv"): [
        NAMES[0],
        NAMES[0],
        NAMES[0],
        NAMES[10],
        NAMES[25],
        NAMES[33],
        "\u3000",
    ],
    ("other", "e.csv"): ["name", NAMES[0]],
}

_REVIEWS = [
    *(
        (left, right, "星河" in left and "星河" in right)
        for left, right in itertools.product(NAMES[:24:3], NAMES[1:24:5])
    ),
    *((NAMES[3], NAMES[11], verdict) for verdict in (True, None, False)),
    (NAMES[11], NAMES[3], False),
    (NAMES[4], NAMES[4], True),
    (NAMES[4], NAMES[4], False),
    ("无人知晓", "无人知晓", True),
    ("", NAMES[0], False),
    (None, NAMES[0], True),
    (None, None, None),
]

_ANNOTATIONS = [
    (
        "深圳星河科技公司",
        [("深圳", "city"), ("星河", "brand"), ("科技", "trade"), ("公司", "suffix")],
    ),
    (
        "𠮷野 贸易",
        [("𠮷野", "brand"), ("", "other"), (" ", "other"), ("贸易", "trade")],
    ),
    ("远山公司", [("远山", "brand")]),
    ("远山", [("远山", "brand"), (None, "other")]),
    ("深圳远山公司", [("深圳", "city"), ("远山", "brand"), ("公司", "suffix")]),
    ("远山", [("远山", "name")]),
    ("远山", [("远山", None)]),
    ("远山", [("远山", "brand"), None]),
    ("远山", None),
    ("", []),
    (None, [("远山", "brand")]),
]

_FILE_LINES = [
    (*file, line_number, line)
    for file, lines in _FILES.items()
    for line_number, line in enumerate(lines, 1)
]
_CORPUS = [
    *NAMES[:34],
    NAMES[0],
    "",
    "\u3000",
    " TCL三六零科技 ",
    "STRASSE a_b x",
    "深圳市云海科技有限公司",
]

ROWS = {
    tables.REGISTRY: REGISTRY,
    tables.PATENTS: PATENTS,
    tables.CHANGES: CHANGES,
    tables.CORPUS: list(enumerate(_CORPUS)),
    tables.NAME_FILES: [(i, *line) for i, line in enumerate(reversed(_FILE_LINES))],
    tables.REVIEWS: [(i, *review, 1, START) for i, review in enumerate(_REVIEWS, 1)],
    tables.TAGGED_NAMES: [
        (i, *annotation) for i, annotation in enumerate(_ANNOTATIONS, 1)
    ],
    tables.LEXICON: list(enumerate(LEXICON, 1))[::-1],
    tables.GAZETTEER: GAZETTEER,
    tables.SUFFIXES: [(10 * i, suffix) for i, suffix in enumerate(SUFFIXES)][::-1],
}


def write(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write all input tables to `data_dir` as Parquet. Tables missing from `rows_by_table` are written empty."""
    for table, ddl in tables.SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True))
            for row in rows_by_table.get(table, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            tables.table_path(str(data_dir), table),
        )
    return str(data_dir)
