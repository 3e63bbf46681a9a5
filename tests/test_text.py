"""Tests for text normalization and segmentation. All names are synthetic."""

import math
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from namelink.functions.lookup import longest_word_pattern, build_lookup
from namelink.functions.text import character_ngrams, normalize_name, strip_white_space
from namelink.operators.dictionaries import parse_lexicon
from namelink.operators.segmentation import Segmenter, with_most_probable_segmentation
from namelink.queries import names
from tests.support import PlainSql, assert_same_rows, create_df, rows, make_segmenter

TAGS = {
    "深圳": "city",
    "深圳市": "city",
    "科技": "trade",
    "技术": "trade",
    "厂": None,
    "3D打印": "n",
    "A.B": "n",
}


def apply(spark, column_fn, texts) -> dict:
    return dict(
        rows(
            create_df(spark, "text string", texts).select(
                "text", column_fn(F.col("text"))
            )
        )
    )


def cut(spark, segment_fn, texts) -> dict:
    return dict(
        rows(segment_fn(create_df(spark, "text string", texts), F.col("text"), "cut"))
    )


def get_most_probable_segmentations(spark, counts: dict[str, int], texts) -> dict:
    lexicon_df = create_df(spark, "word string, freq bigint", counts.items())
    segmented_df = with_most_probable_segmentation(
        create_df(spark, "text string", texts), F.col("text"), lexicon_df
    )
    return {text: (words, log_prob) for text, words, log_prob in rows(segmented_df)}


def best_log_prob(text: str, counts: dict[str, int]) -> float:
    best_scores, total = [0.0], sum(counts.values())
    for end in range(1, len(text) + 1):
        candidates = [
            token for token in (text[end - 1], *counts) if text.endswith(token, 0, end)
        ]
        best_scores.append(
            max(
                best_scores[-len(token)] + math.log(counts.get(token, 1) / total)
                for token in candidates
            )
        )
    return best_scores[-1]


@pytest.fixture
def segmenter(spark, either_size) -> Segmenter:
    return make_segmenter(spark, TAGS)


def test_normalize_name(spark):
    expected = {
        "星河 科技\t\u3000": "星河科技\t\u3000",
        "星河科技(有限合伙)": "星河科技",
        "星河(北京)科技": "星河北京科技",
        "甲(乙)(丙)": "甲乙",
        "甲(乙(丙))": "甲乙",
        "甲（乙）(丙)": "甲",
        "甲(乙)（丙）": "甲乙",
        "甲(乙）": "甲乙",
        "甲(乙\n丙)": "甲",
        "甲(乙)\n": "甲乙\n",
        "(甲)": "",
        "tcl-360科技": "TCL三六零科技",
        "a\\b·c": "A\\B·C",
        "３ｍß": "３ＭSS",
        None: "",
    }
    assert apply(spark, normalize_name, expected) == expected


def test_case_conversion_is_locale_independent(spark, segmenter):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class("tr", "TR"))
    try:
        assert apply(spark, normalize_name, ["intel", "intel中国ß"]) == {
            "intel": "INTEL",
            "intel中国ß": "INTEL中国SS",
        }
        assert cut(spark, segmenter.with_terms, ["IBM中国"]) == {
            "IBM中国": ["ibm", "中国"]
        }
    finally:
        locale_class.setDefault(original_locale)


def test_strips_unicode_white_space(spark):
    expected = {"\t\u00a0甲 乙\u3000 ": "甲 乙", " ": "", "\u200b甲": "\u200b甲"}
    assert apply(spark, strip_white_space, expected) == expected


def test_character_ngrams_count_code_points(spark):
    expected = {"甲𠮷\n𠮷": ["甲𠮷", "𠮷\n", "\n𠮷"], "𠮷": [], "": []}
    assert apply(spark, lambda text: character_ngrams(text, 2), expected) == expected


def test_parse_lexicon(spark):
    lines = [
        "甲 5 city",
        " 甲 7\t",
        "乙 丙 n",
        "丁 0",
        "戊 3",
        f"戊 {2**63} x",
        "己  4",
        "12",
        "",
        "庚 N",
    ]
    parsed_df = parse_lexicon(
        create_df(spark, "line_no bigint, line_text string", enumerate(lines))
    )
    expected = [
        ("甲", 7, "city"),
        ("乙 丙", None, "n"),
        ("丁", 0, None),
        ("戊", 3, "x"),
        ("己 ", 4, None),
    ]
    assert_same_rows(parsed_df, [*expected, ("12", None, None), ("庚 N", None, None)])


def test_longest_match_groups_consecutive_unknown_characters(spark, segmenter):
    expected = {
        "深圳市星河科技术厂": ["深圳市", "星河", "科技", "术", "厂"],
        "x3D打印 3D打印": ["x3D", "打印", " ", "3D打印"],
        "A.BAxB𠮷野\n": ["A.B", "AxB", "𠮷", "野", "\n"],
        "星" * 20_000: ["星" * 20_000],
        "": [],
        None: None,
    }
    assert cut(spark, segmenter.with_words, expected) == expected


def test_longest_match_agrees_with_brute_force(spark, either_size):
    rng = random.Random(2)
    alphabet = "星河科技𠮷éa1, ，"
    words = {
        "".join(rng.choices(alphabet[:-1], k=rng.randint(1, 4))) for _ in range(60)
    } - set("星河a")
    lengths = [*(rng.randint(1, 30) for _ in range(500)), *range(31, 200), 5000]
    texts = ["".join(rng.choices(alphabet, k=length)) for length in lengths]
    word_pattern = "|".join(map(re.escape, sorted(words, key=len, reverse=True)))
    token_regex = re.compile(
        f"{word_pattern}|[a1]+|(?:(?!{word_pattern})[星河科技])+|."
    )
    actual = cut(spark, make_segmenter(spark, dict.fromkeys(words)).with_words, texts)
    assert actual == {text: token_regex.findall(text) for text in texts}


def test_segmentation_preserves_duplicate_rows_columns_and_metadata(spark, segmenter):
    input_rows = [("深圳星河", {"a": 1}, None)] * 3 + [(None, None, 2), ("", {}, 3)]
    input_df = create_df(
        spark, "word string, `row.start` map<string, int>, value int", input_rows
    )
    segmented_df = segmenter.with_words(
        input_df.withMetadata("value", {"unit": "kg"}), F.col("word"), "text"
    )
    assert_same_rows(
        segmented_df,
        [
            (*row, words)
            for row, words in zip(input_rows, [["深圳", "星河"]] * 3 + [None, []])
        ],
    )
    assert segmented_df.schema["value"].metadata == {"unit": "kg"}


def test_segmentation_scales_linearly_when_words_overlap_at_every_position(spark):
    segmenter = make_segmenter(spark, dict.fromkeys(["星星", "星星星"]))
    counts = {"星星": 1, "星星星": 3}

    def time_segmentation(n_words: int) -> float:
        start_time = time.perf_counter()
        text = "星星星" * n_words
        assert cut(spark, segmenter.with_words, [text])[text] == ["星星星"] * n_words
        assert (
            get_most_probable_segmentations(spark, counts, [text])[text][0]
            == ["星星星"] * n_words
        )
        return time.perf_counter() - start_time

    # A quadratic algorithm would take 256 times as long on 16 times the input.
    assert 16 * 2 * time_segmentation(1500) > time_segmentation(16 * 1500)


def test_tags_and_terms(spark, segmenter):
    tagged_df = segmenter.with_tag(
        create_df(spark, "term string", ["深圳", "厂", "星河"]), "term", "tag"
    )
    assert dict(rows(tagged_df)) == {"深圳": "city", "厂": "", "星河": ""}
    assert cut(spark, segmenter.with_tokens, ["深圳星河厂"]) == {
        "深圳星河厂": [("深圳", "city"), ("星河", None), ("厂", "")]
    }
    assert cut(spark, segmenter.with_terms, ["TCL星河厂A.B科技"]) == {
        "TCL星河厂A.B科技": ["tcl", "星河", "科技"]
    }


def test_longest_word_pattern_agrees_with_brute_force(spark):
    rng = random.Random(1)
    alphabet = "ab-^]\\[&.? 𠮷𠀀" + "".join(map(chr, range(0x4E00, 0x4E50)))
    words = {
        "".join(rng.choices(alphabet, k=rng.randint(1, 3))) for _ in range(2500)
    } - set(alphabet[::2])
    texts = [word[: rng.randint(1, 3)] + rng.choice(alphabet) for word in sorted(words)]
    actual = apply(
        spark,
        lambda text: F.regexp_extract(text, rf"\A(?:{longest_word_pattern(words)})", 0),
        texts,
    )
    assert actual == {
        text: max(words & {text[:1], text[:2], text[:3]}, default="") for text in texts
    }


def test_very_long_lexicon_words(spark, either_size):
    words = ["星" * 3000, "星" * 3000 + "河"]
    segmenter = make_segmenter(spark, dict.fromkeys(words))
    assert cut(spark, segmenter.with_words, ["".join(words)]) == {"".join(words): words}


def test_lookup_resolves_all_keys_and_returns_null_for_missing_keys(spark):
    entries = {f'键"{i}\\': i for i in range(500)}
    assert apply(spark, build_lookup(entries, "int"), [*entries, "", None]) == {
        **entries,
        "": None,
        None: None,
    }


def test_segment_names_accepts_custom_tokenizer(spark, odd_dir):
    tokens_df = names.segment_names(
        spark, odd_dir, tokenizer=lambda text: F.array(F.substring(text, 1, 2))
    )
    assert rows(tokens_df.filter("company_id = 1")) == [(1, 1, "深圳", "city")]


def test_most_probable_segmentation_resolves_overlaps_by_frequency(spark):
    segmentations = get_most_probable_segmentations(
        spark, {"河科": 2, "科技": 98}, ["星河科技A", ""]
    )
    assert segmentations == {
        "星河科技A": (["星河", "科技", "A"], pytest.approx(math.log(0.98 * 0.01**3))),
        "": ([], 0.0),
    }


def test_most_probable_segmentation_agrees_with_reference_implementation(spark):
    rng = random.Random(3)
    alphabet = "星河科技𠮷a"
    counts = {
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))): rng.randint(1, 9)
        for _ in range(80)
    }
    counts |= {"星": 1, "a": 30}
    texts = [
        "".join(rng.choices(alphabet, k=length)) for length in [*range(1, 200), 3000]
    ]
    for text, (words, log_prob) in get_most_probable_segmentations(
        spark, counts, texts
    ).items():
        tokens = [
            token for word in words for token in ([word] if word in counts else word)
        ]
        recomputed_log_prob = sum(
            math.log(counts.get(token, 1) / sum(counts.values())) for token in tokens
        )
        assert "".join(words) == text and all(
            word in counts or "星" not in word for word in words
        )
        assert (log_prob, recomputed_log_prob) == pytest.approx(
            (best_log_prob(text, counts),) * 2
        )


def test_segment_by_frequency_maximizes_log_probability(spark, odd_dir):
    reference_sql = PlainSql.of(odd_dir)
    counts = {
        word: freq or 1
        for word, freq, _ in reference_sql.rows("load_lexicon")
        if freq != 0
    }
    normalized_names = dict(reference_sql.rows("normalize_names"))
    result = rows(names.segment_by_frequency(spark, odd_dir))
    assert len(result) == len(normalized_names)
    for company_id, tokens, log_prob in result:
        name = normalized_names[company_id]
        assert (tokens.replace(" ", ""), log_prob) == (
            name,
            pytest.approx(best_log_prob(name, counts)),
        )
