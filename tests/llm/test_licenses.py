"""Test license scanning against a brute-force phrase search."""

import random
import re

import pytest

from namelink.llm.license_templates import (
    BASE_TEMPLATES,
    DEFAULT_TEMPLATES,
    LicenseTemplate,
)
from namelink.llm.licenses import scan_licenses
from tests.llm.corpora import documents, make_edge_case_rows, get_physical_plan

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction'
)


def reference_phrase_matches(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    """Return the word count and the (start, label) of each base phrase match."""
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    return len(words), [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start : start + len(phrase.split())] == phrase.split()
    ]


def labels(spark, texts: list[str], **options) -> list[dict[str, float]]:
    results = scan_licenses(documents(spark, enumerate(texts)), **options).collect()
    return [{match.label: match.score for match in row.licenses} for row in results]


def test_finds_all_base_phrase_occurrences(spark):
    rng = random.Random(0)
    words = (
        "MIT mit mİt Apache general PUBLIC license License licenses licensé 2".split()
    )
    texts = [
        "".join(
            rng.choice(words) + rng.choice([" ", " ", "_", "\n# ", "\xa0", ""])
            for _ in range(30)
        )
        for _ in range(200)
    ]
    corpus = [
        *enumerate(texts),
        *make_edge_case_rows("public license: General Public License"),
    ]
    results = scan_licenses(documents(spark, corpus, "n_words licenses")).collect()
    assert len(results) == len(corpus)
    for row in results:
        base_matches = [
            (match.start, match.label)
            for match in row.licenses
            if match.template < len(BASE_TEMPLATES)
        ]
        assert (row.n_words, base_matches) == reference_phrase_matches(row.text)


def test_each_template_matches_its_own_wording_in_a_comment(spark):
    texts = [
        "/* " + template.wording.upper().replace(" ", "\n * ")
        for template in DEFAULT_TEMPLATES
    ]
    assert all(
        scores[template.label] == 1
        for scores, template in zip(labels(spark, texts), DEFAULT_TEMPLATES)
    )


def test_fuzzy_matching_allows_rewording_but_requires_mandatory_phrases(spark):
    # Synthetic license notices, deliberately altered for this test.
    reworded, missing_mandatory, mandatory_only = labels(
        spark,
        [
            GRANT.replace("any person obtaining", "each and every person getting"),
            GRANT.replace("without restriction", "with restriction"),
            f"Permission is hereby granted, free of charge {'la ' * 20} without restriction",
        ],
    )
    assert 0.7 < reworded["mit"] < 1 and missing_mandatory == mandatory_only == {}


def test_custom_templates(spark):
    assert labels(
        spark, ["WTFPL", "x"], templates=[LicenseTemplate("own", "[wtfpl]")]
    ) == [{"own": 1.0}, {}]
    with pytest.raises(ValueError, match="no mandatory phrase"):
        labels(spark, [], templates=[LicenseTemplate("vague", "anything goes")])


def test_handles_empty_input_and_tokenizes_once_without_udf_or_shuffle(spark):
    assert labels(spark, []) == []
    plan = get_physical_plan(
        scan_licenses(documents(spark, [(1, "text")])).filter("n_words > 0")
    )
    assert (
        not re.search("Python|Arrow|Exchange", plan)
        and plan.count("regexp_extract_all") == 1
    )
