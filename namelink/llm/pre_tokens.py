"""Vectorized pre-tokenization: splits batches of text the way a byte-level BPE tokenizer does before merging."""

import codecs
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from namelink.llm.batches import (
    CHUNK_BYTES,
    byte_lengths,
    chunk_by_size,
    flatten_to_bytes,
)

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE, _BORDER = range(6)

# A sample character for each class, and the contraction suffixes that are split off after an apostrophe.
_CHAR_CLASS_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# A pre-token boundary depends on at most the next two characters, and on any special token that starts within them.
_LOOKAHEAD_BYTES = 2 * 4


class PreTokenizer:
    """Splits texts exactly like the tokenizer with the given JSON `definition`, and counts the tokens per pre-token.

    A pre-token is a run of letters, numbers or other symbols with an optional leading space; an English contraction;
    a run of whitespace; or a special token. Each character is classified on first use by probing the tokenizer
    itself, so the two agree regardless of the Unicode version it was built with.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        is_standard = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        has_boundary_options = any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        if (
            config.get("normalizer")
            or not is_standard
            or pre_tokenizer["add_prefix_space"]
            or has_boundary_options
        ):
            raise ValueError(
                "Only byte-level tokenizers with the standard cuts and no normalizer are supported"
            )
        special_tokens = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special = re.compile(
            f"({'|'.join(map(re.escape, special_tokens)) or '(?!)'})"
        )
        self._reach = _LOOKAHEAD_BYTES + max(
            (len(token.encode()) for token in special_tokens), default=0
        )
        self._definition = definition
        self._tokenizer = self._classes = None

    def count_pieces(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the number of tokens that each pre-token encodes to."""
        if self._tokenizer is None:
            from tokenizers import Tokenizer

            # Spark already runs one task per core.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        encodings = self._tokenizer.encode_batch_fast(
            pre_tokens.to_pylist(), add_special_tokens=False
        )
        return pa.array(map(len, encodings), pa.int64())

    def cut_in_pieces(
        self, texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Yield the output of `cut` in chunks of about `chunk_bytes` of text. Pre-tokens never span chunks."""
        sizes = byte_lengths(texts)
        for chunk in chunk_by_size(sizes, chunk_bytes):
            is_oversized = sizes[chunk.start] > chunk_bytes
            for pre_tokens, rows in (
                self._windows(texts[chunk], chunk_bytes)
                if is_oversized
                else [self.cut(texts[chunk])]
            ):
                yield pre_tokens, rows + chunk.start

    def _windows(
        self, text: pa.Array, chunk_bytes: int
    ) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """Split one text window by window, deferring pre-tokens that truncation could affect to the next window."""
        data = flatten_to_bytes(text)[0]
        window_size = chunk_bytes
        while len(data):
            window_text = codecs.getincrementaldecoder("utf-8")().decode(
                data[:window_size].tobytes(), window_size >= len(data)
            )
            pre_tokens, rows = self.cut(pa.array([window_text]))
            ends = np.cumsum(byte_lengths(pre_tokens))
            n_complete = (
                len(ends)
                if window_size >= len(data)
                else np.searchsorted(ends, ends.max(initial=0) - self._reach)
            )
            if n_complete:
                yield pre_tokens[:n_complete], rows[:n_complete]
                data = data[ends[n_complete - 1] :]
                window_size = chunk_bytes
            else:
                window_size *= 2

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the input row index of each pre-token."""
        split_texts = [self._special.split(text or "") for text in texts.to_pylist()]
        segments = [segment for row_segments in split_texts for segment in row_segments]
        rows = np.repeat(
            np.arange(len(split_texts)),
            [len(row_segments) for row_segments in split_texts],
        )
        is_special = np.array(
            [
                i % 2 == 1
                for row_segments in split_texts
                for i in range(len(row_segments))
            ]
        )

        # Append a sentinel character to each segment so that no rule matches across segments.
        lengths = np.array([len(segment) + 1 for segment in segments])
        sentinel_positions = np.cumsum(lengths) - 1
        code_points = np.frombuffer(
            ("\0".join(segments) + "\0").encode("utf-32-le"), np.uint32
        )
        classes = self._classify(code_points)
        classes[np.repeat(is_special, lengths)] = _LETTER
        classes[sentinel_positions] = _BORDER
        starts = np.flatnonzero(_token_starts(code_points, classes))

        segment_ids = np.repeat(
            np.arange(len(segments)),
            np.diff(np.searchsorted(starts, sentinel_positions), prepend=0),
        )
        data = "".join(segments).encode()
        char_byte_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        offsets = np.append(char_byte_offsets[starts - segment_ids], len(data))
        return (
            pa.LargeStringArray.from_buffers(
                len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
            ),
            rows[segment_ids],
        )

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        from tokenizers.pre_tokenizers import ByteLevel

        if self._classes is None:
            self._classes = np.full(0x110000, _UNKNOWN, np.uint8)
        classes = self._classes.take(code_points)
        unknown_positions = np.flatnonzero(classes == _UNKNOWN)
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[unknown_positions]):
            matches = (
                char_class
                for char_class, example in _CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(example + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, _SPACE)
        classes[unknown_positions] = self._classes[code_points[unknown_positions]]
        return classes


def _token_starts(code_points: np.ndarray, classes: np.ndarray) -> np.ndarray:
    is_start = np.append(True, classes[1:] != classes[:-1])

    # Split the last whitespace character before a word from its run, and attach it to the word if it is a plain space.
    last_spaces = np.flatnonzero((classes[:-1] == _SPACE) & (classes[1:] < _SPACE))
    is_start[last_spaces] = True
    is_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(
        (code_points == ord("'")) & is_start & (classes == _OTHER)
    )
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start & (classes != _BORDER)
