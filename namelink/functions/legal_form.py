"""Extract the legal form and branch suffix from an organisation name."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from namelink.functions.lookup import longest_word_pattern

# Development zone types. They follow a city name and do not help identify the organisation.
DEVELOPMENT_ZONES = "经济技术开发区 高新技术产业开发区".split()

# Words that mark a branch or outlet.
BRANCH_WORDS = "分公司 支行 网点 办事处 代表处 分理处 服务厅 部 药房 经销点 停车区 储蓄所 农场 营业所 洗煤厂 饭庄".split()

# "Branch factory" can end a branch suffix, but only if the name also contains one of BRANCH_WORDS.
WEAK_BRANCH_WORDS = ["分厂"]

# Words that end a head office name.
HEAD_OFFICE_ENDINGS = "集团 公司 站 矿 厂".split()


def drop_development_zones(name: Column | str) -> Column:
    """Remove all development zone phrases from the name."""
    return F.regexp_replace(name, "|".join(DEVELOPMENT_ZONES), "")


def branch_tail(name: Column | str) -> Column:
    """Return the text after the shortest head office prefix if it ends with a branch word, otherwise ''."""
    branch_lookahead = f"(?=.*{longest_word_pattern(BRANCH_WORDS)})"
    head_office_pattern = f"(?>.*?{longest_word_pattern(HEAD_OFFICE_ENDINGS)})"
    suffix_pattern = f".*{longest_word_pattern(BRANCH_WORDS + WEAK_BRANCH_WORDS)}"
    return F.regexp_extract(
        name, rf"(?s)\A{branch_lookahead}{head_office_pattern}({suffix_pattern})\z", 1
    )


def legal_form(name: Column | str, suffixes: Sequence[str]) -> Column:
    """Return the first entry in `suffixes` that the name ends with, or ''."""
    # After dropping suffixes shadowed by an earlier entry, the first match is also the longest.
    reachable_suffixes = []
    for suffix in filter(None, suffixes):
        if not suffix.endswith(tuple(reachable_suffixes)):
            reachable_suffixes.append(suffix)
    return F.regexp_extract(name, rf"{longest_word_pattern(reachable_suffixes)}\z", 0)
