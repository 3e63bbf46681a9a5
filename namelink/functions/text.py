"""Name normalisation and term extraction for similarity scoring."""

import re
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

HAN = r"[\u4e00-\u9fff]"

# Characters that carry no meaning in a name: ASCII punctuation except the backslash, and common full-width symbols.
IGNORED_CHARACTERS = (
    string.punctuation.replace("\\", "") + "，。、【】“”：；（）《》‘’？！⑦℃￥＄º"
)

# The Chinese numerals for the digits 0 to 9.
NUMERALS = "零一二三四五六七八九"


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, such as tabs and U+3000."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def drop_spaces(text: Column | str) -> Column:
    """Remove all ASCII spaces (U+0020), preserving other whitespace."""
    return F.replace(text, F.lit(" "))


def drop_brackets(text: Column | str) -> Column:
    """Remove ASCII and full-width parentheses, keeping their contents."""
    return F.regexp_replace(text, "[()（）]", "")


def drop_suffix(text: Column | str, suffix: Column | str) -> Column:
    """Remove `suffix`, assuming that the text ends with it."""
    return F.left(text, F.length(text) - F.length(suffix))


def drop_trailing_parenthetical(text: Column | str) -> Column:
    """Remove a trailing ASCII parenthetical, then a trailing full-width one."""
    return F.regexp_replace(
        F.regexp_replace(text, r"\([^(]*\)\z", ""), r"（[^（]*）\z", ""
    )


def drop_punctuation(text: Column | str) -> Column:
    """Remove the punctuation and symbols listed in `IGNORED_CHARACTERS`."""
    return F.regexp_replace(text, f"[{re.escape(IGNORED_CHARACTERS)}]", "")


def upper_case(text: Column | str) -> Column:
    """Convert to upper case using locale-independent Unicode rules. Plain `upper` depends on the JVM locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def lower_case(text: Column | str) -> Column:
    """Convert to lower case using locale-independent Unicode rules."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def digits_to_chinese_numerals(text: Column | str) -> Column:
    """Replace each ASCII digit with its Chinese numeral."""
    return F.translate(text, string.digits, NUMERALS)


def normalize_name(name: Column | str) -> Column:
    """Remove spaces, trailing parentheticals and punctuation, then convert to upper case and Chinese numerals.

    Returns '' for a null name.
    """
    name = F.coalesce(name, F.lit(""))
    cleaned = digits_to_chinese_numerals(
        upper_case(drop_punctuation(drop_trailing_parenthetical(drop_spaces(name))))
    )
    # Fast path: most names contain only Han characters and are already normalised.
    return F.when(name.rlike(rf"\A{HAN}*+\z"), name).otherwise(cleaned)


def extract_index_terms(words: Column | str) -> Column:
    """Extract lower-case terms (runs of two or more letters, numbers or underscores) from an array of words."""
    return F.regexp_extract_all(
        lower_case(F.array_join(words, " ")), F.lit(r"[\p{L}\p{N}_]{2,}+"), 0
    )


def split_characters(text: Column | str) -> Column:
    """Split text into an array of code points."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def character_ngrams(text: Column | str, length: int) -> Column:
    """Return all n-grams of `length` code points, in order and including duplicates."""
    return F.regexp_extract_all(text, F.lit(rf"(?s)\G(?=(.{{{length}}}))."), 1)
