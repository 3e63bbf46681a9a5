"""Detect licence notices with a positional index of rare words, using built-in Spark functions and no shuffle.

Each template is indexed by its highest-IDF words (anchors) and their positions. Each anchor found in a document votes
for the template start position it implies. When two postings agree on a position, the required phrases are verified
and the full template is scored.
"""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.lookup import let, build_lookup
from namelink.llm.documents import text_or_empty, with_struct_fields
from namelink.llm.expressions import nested_literal, lower_ascii, total
from namelink.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# Matches a run of ASCII digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_ANCHORS_PER_TEMPLATE = 2
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_INDEX_ENTRY_TYPE = (
    "struct<label: string, words: array<string>, weights: array<double>, "
    "phrases: array<struct<offset: int, slack: int, n_words: int, text: string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_score: float = 0.7,
    slack: int = 4,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of (start, template, label, score) matches ordered by position.

    `start` is a zero-based word offset, and `template` is an index into `templates`. The score is the IDF-weighted
    fraction of template words found within `slack` words of their expected positions; it must be at least `min_score`.
    Matching ignores ASCII case, punctuation and line breaks. Null or empty texts have no words and no matches.
    """
    index = LicenseIndex(templates, slack)

    def scan(words: Column) -> Column:
        verified = F.filter(
            index.candidates(words),
            lambda candidate: index.has_phrases(words, candidate),
        )
        scored = F.transform(
            verified, lambda candidate: index.describe(words, candidate)
        )
        matches = F.filter(scored, lambda match: match["score"] >= min_score)
        return F.struct(
            F.size(words).cast("long").alias("n_words"), matches.alias("licenses")
        )

    words = F.regexp_extract_all(lower_ascii(text_or_empty()), F.lit(WORD_PATTERN), 0)
    return with_struct_fields(docs, let(words, scan), ["n_words", "licenses"])


class LicenseIndex:
    """Inverted index of templates, embedded in the query plan as literals. IDF is computed over the templates.

    Each template is indexed by the rarest words of its rarest required phrase, so the lookup has no false negatives.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], slack: int):
        parsed = [_parse_template(template) for template in templates]
        doc_freq = Counter(word for words, _ in parsed for word in set(words))
        entries, postings = [], defaultdict(list)
        for template_id, (words, phrases) in enumerate(parsed):
            weights = [math.log(1 + len(parsed) / doc_freq[word]) for word in words]
            anchors = _rarest_positions(phrases, weights)
            for position in anchors:
                postings[words[position]].append(
                    {
                        "template": template_id,
                        "position": position,
                        "needed": len(anchors),
                    }
                )
            required_phrases = [
                {
                    "offset": phrase.start,
                    "slack": 0 if anchors[0] in phrase else slack,
                    "n_words": len(phrase),
                    "text": f" {' '.join(words[position] for position in phrase)} ",
                }
                for phrase in phrases
            ]
            entries.append(
                {
                    "label": templates[template_id].label,
                    "words": words,
                    "weights": weights,
                    "phrases": required_phrases,
                }
            )
        self._slack = slack
        self._indexed_words = sorted(postings)
        self._postings = build_lookup(
            postings, "array<struct<template: int, position: int, needed: int>>"
        )
        self._entries = nested_literal(entries, f"array<{_INDEX_ENTRY_TYPE}>")

    def candidates(self, words: Column) -> Column:
        """Return the sorted (start, template) candidates for which all of the template's anchors align."""

        def get_votes(position: Column) -> Column:
            return F.transform(
                self._postings(F.get(words, position)),
                lambda posting: F.struct(
                    (position - posting["position"]).alias("start"),
                    posting["template"].alias("template"),
                    posting["needed"].alias("needed"),
                ),
            )

        def filter_by_vote_count(votes: Column) -> Column:
            return F.filter(
                votes, lambda vote, i: F.get(votes, i + vote["needed"] - 1) == vote
            )

        hit_positions = F.array_compact(
            F.transform(
                words, lambda word, i: F.when(word.isin(self._indexed_words), i)
            )
        )
        return let(
            F.sort_array(F.flatten(F.transform(hit_positions, get_votes))),
            filter_by_vote_count,
        )

    def has_phrases(self, words: Column, candidate: Column) -> Column:
        """Check that every required phrase of a candidate appears verbatim near its expected position."""

        def contains_phrase(phrase: Column) -> Column:
            window = _slice_with_slack(
                words,
                candidate["start"] + phrase["offset"],
                phrase["n_words"],
                phrase["slack"],
            )
            return F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" ")).contains(
                phrase["text"]
            )

        return F.forall(
            F.get(self._entries, candidate["template"])["phrases"], contains_phrase
        )

    def describe(self, words: Column, candidate: Column) -> Column:
        """Return a candidate with its label and score. A negative start (missing opening words) is clamped to 0."""
        entry = F.get(self._entries, candidate["template"])

        def score_word(word: Column, position: Column) -> Column:
            window = _slice_with_slack(
                words, candidate["start"] + position, F.lit(1), F.lit(self._slack)
            )
            return F.when(
                F.array_contains(window, word), F.get(entry["weights"], position)
            ).otherwise(0.0)

        score = total(F.transform(entry["words"], score_word), "double") / total(
            entry["weights"], "double"
        )
        return F.struct(
            F.greatest(candidate["start"], F.lit(0)).cast("long").alias("start"),
            candidate["template"].alias("template"),
            entry["label"].alias("label"),
            score.alias("score"),
        )


def _parse_template(template: LicenseTemplate) -> tuple[list[str], list[range]]:
    """Return a template's words and the position range of each required phrase."""
    words, phrases = [], []
    for i, part in enumerate(
        re.split(r"[\[\]]", template.wording.translate(_LOWER_ASCII))
    ):
        start = len(words)
        words += re.findall(WORD_PATTERN, part)
        if i % 2 and len(words) > start:
            phrases.append(range(start, len(words)))
    if not phrases:
        raise ValueError(
            f"The template for {template.label} has no mandatory phrase in brackets"
        )
    return words, phrases


def _rarest_positions(phrases: list[range], weights: list[float]) -> list[int]:
    candidates = [
        sorted(phrase, key=lambda position: -weights[position])[:_ANCHORS_PER_TEMPLATE]
        for phrase in phrases
    ]
    return max(
        candidates,
        key=lambda positions: sum(weights[position] for position in positions),
    )


def _slice_with_slack(
    words: Column, start: Column, count: Column, slack: Column
) -> Column:
    """Slice `count` words from `start`, extended by `slack` words on each side and clipped to the array bounds."""
    slice_start = F.greatest(start - slack, F.lit(0))
    return F.slice(
        words,
        slice_start + 1,
        F.greatest(start + count + slack - slice_start, F.lit(0)),
    )
