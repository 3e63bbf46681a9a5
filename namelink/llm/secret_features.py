"""Candidate credential detection and feature extraction for the secret classifier."""

import json
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

from namelink.llm.token_counts import tokenizer_path

DICTIONARY_FILE = "byte_bpe_50k.json"

# Every candidate or its preceding context matches this pattern, so texts without a match can be skipped cheaply.
PREFILTER_PATTERN = r"[0-9=:]|[a-z][A-Z]|PRIVATE KEY"

_CANDIDATE_PATTERN = re.compile(
    r"""
      -----BEGIN[A-Z ]{1,20}PRIVATE\ KEY-----\s*(?P<key_block>[A-Za-z0-9+/=\s]{31,}[A-Za-z0-9+/=])
    | ://[^\s:/@]{0,64}:(?P<in_url>[^\s/@]{4,})@
    | (?:=>|:=|[=:])[ \t]{0,8}["']?(?!//|[\w.-]+["']?\ ?[=:][^=\s"',;])(?P<assigned>(?:(?!&\w+=)[^\s"',;]){8,})
    | (?<![\w+/-])(?P<bare>[\w+/-]{16,}+(?:\.[\w-]{10,}+){0,2}(?:={1,2}(?![\w"']))?)
    """,
    re.VERBOSE | re.ASCII,
)
_RANDOM_TOKEN_PATTERN = re.compile(r"[A-Za-z][0-9]|[0-9][A-Za-z]|[a-z][A-Z]")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_CODE_PUNCTUATION_PATTERN = re.compile(r"[][(){}<>.\\_]")
_CONSONANT_RUN_PATTERN = re.compile("(?=[b-df-hj-np-tv-xz]{3})", re.IGNORECASE)
_ASSIGNMENT_PATTERN = re.compile(r"""[=:>][ \t]*["']?\Z""")

CONTEXT_CHARS = 48
_MIN_CUE_COUNT = 6
_MAX_WORD_LENGTH = 16


class Candidate(NamedTuple):
    """A potential secret with its surrounding context and file path."""

    value: str
    before: str
    after: str
    path: str


def load_common_words(path: str | None = None) -> list[str]:
    """Load the words of at least three letters that are single tokens in a byte-level tokenizer's vocabulary.

    These are the frequent words in the tokenizer's training corpus, about 20,000 for the default file.
    """
    vocab = json.loads(
        Path(path or tokenizer_path(DICTIONARY_FILE)).read_text("utf-8")
    )["model"]["vocab"]
    return sorted(
        {token[1:].lower() for token in vocab if re.fullmatch("Ġ[A-Za-z]{3,}", token)}
    )


def find_candidates(text: str, path: str) -> Iterator[tuple[int, Candidate]]:
    """Yield (start offset, candidate) for each private key, URL password, assigned value and long non-word token."""
    for match in _CANDIDATE_PATTERN.finditer(text):
        start, stop = match.span(match.lastgroup)
        if match.lastgroup != "bare" or _RANDOM_TOKEN_PATTERN.search(text, start, stop):
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[stop : stop + CONTEXT_CHARS]
            yield start, Candidate(text[start:stop], before, after, path)


class Featurizer:
    """Builds feature vectors. Log-odds for context words, path words and prefixes are learned from labeled findings."""

    def __init__(
        self,
        findings: Sequence[Candidate],
        labels: Sequence[bool],
        dictionary: Iterable[str],
    ):
        self._dictionary = frozenset(
            word.lower() for word in dictionary if len(word) > 2
        )
        cue_counts = (Counter(), Counter())
        class_counts = Counter(labels)
        for finding, label in zip(findings, labels):
            cue_counts[label].update(
                {
                    (cue_type, word)
                    for cue_type, words in _extract_cue_words(finding).items()
                    for word in words
                }
            )
        self._log_odds = {
            cue: math.log(
                (cue_counts[True][cue] * len(labels) / class_counts[True] + 4)
            )
            - math.log((cue_counts[False][cue] * len(labels) / class_counts[False] + 4))
            for cue, count in (cue_counts[False] + cue_counts[True]).items()
            if count >= _MIN_CUE_COUNT
        }

    def __call__(self, candidate: Candidate) -> list[float]:
        """Return features for length, composition, character transitions, dictionary coverage, context and path."""
        value = candidate.value
        parts = [part.lower() for part in _WORD_PATTERN.findall(value)]
        n_known_letters = sum(map(self._known_letters, parts))
        n_letters = max(sum(map(len, parts)), 1)
        features = [
            len(value),
            *_composition_features(value),
            *_transition_features(value),
            n_known_letters / len(value),
            n_known_letters / n_letters,
        ]
        features += [
            n_letters / max(len(parts), 1),
            bool(_ASSIGNMENT_PATTERN.search(candidate.before)),
        ]
        for cue_type, words in _extract_cue_words(candidate).items():
            log_odds = [
                self._log_odds.get((cue_type, word), 0.0) for word in words
            ] or [0.0]
            features += [min(log_odds), max(log_odds)]
        return features

    def _known_letters(self, part: str) -> int:
        """Count letters covered by an exact dictionary match, or else by the longest prefix and suffix (4+ letters)."""
        if part in self._dictionary:
            return len(part)
        lengths = range(4, min(len(part), _MAX_WORD_LENGTH))
        prefix_length = max(
            (length for length in lengths if part[:length] in self._dictionary),
            default=0,
        )
        suffix_length = max(
            (length for length in lengths if part[-length:] in self._dictionary),
            default=0,
        )
        return min(prefix_length + suffix_length, len(part))


def _extract_cue_words(candidate: Candidate) -> dict[str, list[str]]:
    before, after, path = (
        [word.lower() for word in _WORD_PATTERN.findall(text)] for text in candidate[1:]
    )
    prefix = [candidate.value[:3]]
    return {
        "nearest": before[-1:],
        "before": before[-3:],
        "after": after[:2],
        "path": path,
        "prefix": prefix,
    }


def _char_class(character: str) -> str:
    return (
        "9"
        if character.isdigit()
        else "a" if character.islower() else "A" if character.isupper() else "-"
    )


def _composition_features(value: str) -> list[float]:
    char_probs = [count / len(value) for count in Counter(value).values()]
    char_class_counts = Counter(map(_char_class, value))
    counts = (
        char_class_counts["9"],
        char_class_counts["-"],
        len(_CODE_PUNCTUATION_PATTERN.findall(value)),
    )
    return [
        -sum(prob * math.log2(prob) for prob in char_probs),
        *(count / len(value) for count in counts),
    ]


def _transition_features(value: str) -> list[float]:
    """Return the rates of case changes, letter-digit changes, repeated or sequential characters and consonant runs."""
    transition_counts = Counter(
        map(frozenset, zip(map(_char_class, value), map(_char_class, value[1:])))
    )
    n_repeated_or_sequential = sum(
        0 <= ord(second) - ord(first) <= 1 for first, second in zip(value, value[1:])
    )
    counts = (
        transition_counts[frozenset("aA")],
        transition_counts[frozenset("a9")] + transition_counts[frozenset("A9")],
        n_repeated_or_sequential,
    )
    return [
        count / max(1, len(value) - 1)
        for count in (*counts, len(_CONSONANT_RUN_PATTERN.findall(value)))
    ]
