"""Dictionary lookups and let bindings as column expressions, for use in array functions where joins are unavailable."""

import itertools
import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

_ENTRIES_PER_BUCKET = 8
_MAX_ALTERNATIVES = 6
_MAX_CLASS_SIZE = 48
_RANGE_FANOUT = 4


def build_lookup(
    entries: Mapping[str, object], value_type: str = "string"
) -> Callable[[Column], Column]:
    """Return a function that maps a key column to its value in `entries`, or to null if the key is missing.

    Spark map lookups are linear scans, so the entries are hash-bucketed by key into many small maps.
    """
    buckets = [{} for _ in range(len(entries) // _ENTRIES_PER_BUCKET + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    buckets_json = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
    buckets_col = F.from_json(F.lit(buckets_json), f"array<map<string, {value_type}>>")
    return lambda key: F.try_element_at(
        F.get(buckets_col, (F.crc32(key) % len(buckets)).cast("int")), key
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if it is referenced repeatedly or inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def longest_word_pattern(words: Iterable[str]) -> str:
    """Build a Java regex that matches the longest of `words` starting at the current position.

    The pattern is structured as a trie, so matching time is logarithmic rather than linear in the number of words.
    """
    return _build_trie_pattern(sorted(set(words) - {""})) or "(?!)"


def _build_trie_pattern(words: list[str]) -> str:
    """Build a longest-match pattern for the sorted `words`, the first of which may be empty."""
    if prefix := commonprefix(words):
        return "".join(map(_escape, prefix)) + _build_trie_pattern(
            [word[len(prefix) :] for word in words]
        )
    branches = [
        (_escape(char), _build_trie_pattern([word[1:] for word in group]))
        for char, group in itertools.groupby(
            filter(None, words), key=lambda word: word[0]
        )
    ]
    if not branches:
        return ""
    pattern = _build_alternation(branches)
    if len(branches) > _MAX_CLASS_SIZE or any(suffix for _, suffix in branches):
        pattern = f"(?:{pattern})"
    return pattern if words[0] else f"{pattern}?"


def _build_alternation(branches: list[tuple[str, str]]) -> str:
    """Build an alternation of sorted (character, suffix pattern) branches, splitting long lists by character range."""
    chars_by_suffix = defaultdict(str)
    for char, suffix in branches:
        chars_by_suffix[suffix] += char
    if len(chars_by_suffix) <= _MAX_ALTERNATIVES and len(branches) <= _MAX_CLASS_SIZE:
        return "|".join(
            (chars if len(chars) == 1 else f"[{chars}]") + suffix
            for suffix, chars in chars_by_suffix.items()
        )
    chunk_size = -(-len(branches) // _RANGE_FANOUT)
    chunks = [
        branches[start : start + chunk_size]
        for start in range(0, len(branches), chunk_size)
    ]
    return "|".join(
        f"(?=[{chunk[0][0]}-{chunk[-1][0]}])(?:{_build_alternation(chunk)})"
        for chunk in chunks
    )


def _escape(character: str) -> str:
    return character if character.isalnum() else f"\\x{{{ord(character):x}}}"
