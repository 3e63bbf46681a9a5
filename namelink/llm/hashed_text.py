"""Feature hashing for text: sparse vectors of token, stem, token shape and repetition features."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from namelink.llm.batches import (
    CHUNK_BYTES,
    SpanHasher,
    flatten_to_bytes,
    long_span_hashes,
)

_SPACE, _SYMBOL, _SMALL, _CAPITAL, _DIGIT = range(5)

# A token's shape combines its type (symbol, lowercase, capitalised, uppercase or number) with one of three length bins.
_N_SHAPES = 5 * 3
_N_REPEAT_CLASSES = 12

# Longer tokens also emit prefixes of these lengths as stems, so inflections and compounds share features.
_STEM_BYTES = (4, 5, 6, 7)

# Lags, in tokens, at which a token is checked for repeating an earlier one.
_TOKEN_REPEAT_LAGS = (1, 2)

# Feature layout: form features (shape bigrams, lagged repeats, term frequency bins), then hashed tokens and stems.
_TOKEN_REPEAT_OFFSET = _N_SHAPES * _N_SHAPES
_REPEAT_CLASS_OFFSET = _TOKEN_REPEAT_OFFSET + len(_TOKEN_REPEAT_LAGS)
N_FORM_FEATURES = _REPEAT_CLASS_OFFSET + _N_REPEAT_CLASSES


class TextFeatureHasher:
    """Hashes texts into `n_features` features. A token is a run of alphanumeric characters or of ASCII symbols.

    Tokens and stems are ASCII-lowercased before hashing. Each value is sqrt(feature count / token count), so it does
    not grow with text length. Texts are processed in chunks of `chunk_bytes`, so memory usage for a very long text
    depends on the number of features and its longest token.
    """

    def __init__(self, n_features: int, chunk_bytes: int = CHUNK_BYTES):
        if not N_FORM_FEATURES < n_features < 1 << 31:
            raise ValueError(
                f"The number of features must lie between {N_FORM_FEATURES} and 2^31"
            )
        self.n_features = n_features
        self._piece_bytes = chunk_bytes
        self._hasher = SpanHasher()
        self._classes = np.full(256, _SYMBOL, np.uint8)
        self._classes[128:] = _SMALL
        charsets = (
            string.whitespace,
            string.ascii_lowercase,
            string.ascii_uppercase,
            string.digits,
        )
        for char_class, characters in zip((_SPACE, _SMALL, _CAPITAL, _DIGIT), charsets):
            self._classes[list(characters.encode())] = char_class

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return non-zero entries in COO format (rows, features, values), sorted by row. Null or blank texts have none."""
        data, offsets = flatten_to_bytes(texts)
        token_counter = _SparseCounter()
        stem_counter = _SparseCounter()
        form_counts = np.zeros(len(texts) * N_FORM_FEATURES)
        token_window = (
            np.zeros(0, np.int64),
            np.zeros(0, np.uint64),
            np.zeros(0, np.int64),
        )
        for start, stop in self._pieces(data):
            tokens, keys = self._hash_piece(
                data[start:stop], np.clip(offsets, start, stop) - start
            )
            token_counter.add(keys[: len(tokens[0])])
            stem_counter.add(keys[len(tokens[0]) :])
            n_overlap = min(len(token_window[0]), max(_TOKEN_REPEAT_LAGS))
            token_window = [
                np.append(old[len(old) - n_overlap :], new)
                for old, new in zip(token_window, tokens)
            ]
            form_counts += np.bincount(
                _neighbour_form_features(*token_window, n_overlap),
                minlength=len(form_counts),
            )

        keys, counts = token_counter.totals()
        n_tokens = np.bincount(keys >> 31, counts, len(texts))
        repeat_classes = _REPEAT_CLASS_OFFSET + np.minimum(
            np.log2(counts).astype(int), _N_REPEAT_CLASSES - 1
        )
        form_counts += np.bincount(
            (keys >> 31) * N_FORM_FEATURES + repeat_classes, counts, len(form_counts)
        )
        form_rows, form_features = np.divmod(
            np.flatnonzero(form_counts), N_FORM_FEATURES
        )
        keys, counts = _merge_counts(
            [
                (form_rows << 31 | form_features, form_counts[form_counts > 0]),
                (keys, counts),
                stem_counter.totals(),
            ]
        )
        values = np.sqrt(counts / n_tokens[keys >> 31], dtype=np.float32)
        return keys >> 31, (keys & 0x7FFFFFFF).astype(np.int32), values

    def _pieces(self, data: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield consecutive chunk spans split at token boundaries. An oversized chunk is one token or whitespace run."""
        start = scan_pos = 0
        while len(data) - start > self._piece_bytes and scan_pos < len(data):
            coarse_classes = np.minimum(
                self._classes.take(data[scan_pos : scan_pos + self._piece_bytes + 1]),
                _SMALL,
            )
            boundaries = (
                np.flatnonzero(coarse_classes[1:] != coarse_classes[:-1]) + scan_pos + 1
            )
            if len(boundaries):
                stop = int(boundaries[-1] if scan_pos == start else boundaries[0])
                yield start, stop
                start = scan_pos = stop
            else:
                scan_pos += self._piece_bytes
        yield start, len(data)

    def _hash_piece(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
        """Return a chunk's tokens as (rows, hashes, shapes), and packed (row, feature) keys for its tokens, then stems."""
        classes = np.frombuffer(
            data.tobytes().translate(self._classes.tobytes()), np.uint8
        )
        rows, starts, stops, shapes = _tokens(classes, offsets)
        stem_length_idx, token_idx = np.nonzero(
            stops - starts > np.array(_STEM_BYTES)[:, None]
        )
        hashes = (self._hasher if len(data) <= self._piece_bytes else long_span_hashes)(
            np.frombuffer(data.tobytes().lower(), np.uint8),
            np.append(starts, starts[token_idx]),
            np.append(stops, starts[token_idx] + np.take(_STEM_BYTES, stem_length_idx)),
        )
        buckets = (hashes % np.uint64(self.n_features - N_FORM_FEATURES)).astype(
            np.int64
        ) + N_FORM_FEATURES
        # Trailing zero bytes do not change the hash, so add the length to distinguish such tokens.
        token_hashes = hashes[: len(rows)] + (stops - starts).astype(np.uint64)
        return (rows, token_hashes, shapes), np.append(
            rows, rows[token_idx]
        ) << 31 | buckets


class _SparseCounter:
    """Counts keys chunk by chunk. Pending partial counts are merged once they outgrow the previously merged result."""

    def __init__(self):
        self._parts = []

    def add(self, keys: np.ndarray) -> None:
        self._parts.append(np.unique(keys, return_counts=True))
        if sum(len(unique_keys) for unique_keys, _ in self._parts[1:]) > len(
            self._parts[0][0]
        ):
            self._parts = [self.totals()]

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        return _merge_counts(self._parts) if len(self._parts) > 1 else self._parts[0]


def _merge_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (keys, counts) arrays sorted by key, summing the counts for each key."""
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    return keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)


def _tokens(
    classes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's row, start, stop and shape, given the character class of each byte."""
    coarse_classes = np.minimum(classes, _SMALL)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = coarse_classes[1:] != coarse_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_idx = np.flatnonzero(coarse_classes[boundaries[:-1]])
    starts = boundaries[token_idx]
    stops = boundaries[token_idx + 1]

    first_class = classes[starts].astype(np.int64)
    last_class = classes[stops - 1]
    token_types = np.where(
        (first_class == _CAPITAL) & (last_class == _CAPITAL), 0, first_class
    )
    shapes = token_types * 3 + (stops - starts > 1) + (stops - starts > 4)
    return (
        np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        ),
        starts,
        stops,
        shapes,
    )


def _neighbour_form_features(
    rows: np.ndarray, hashes: np.ndarray, shapes: np.ndarray, n_overlap: int
) -> np.ndarray:
    """Return row-major feature indices of shape bigrams and lagged repeats ending after the first `n_overlap` tokens."""
    row_offsets = rows * N_FORM_FEATURES
    is_new = np.arange(len(rows)) >= n_overlap
    feature_indices = [
        (row_offsets[1:] + shapes[1:] * _N_SHAPES + shapes[:-1])[
            (rows[1:] == rows[:-1]) & is_new[1:]
        ]
    ]
    for lag in _TOKEN_REPEAT_LAGS:
        is_repeat = (
            (hashes[lag:] == hashes[:-lag]) & (rows[lag:] == rows[:-lag]) & is_new[lag:]
        )
        feature_indices.append(
            row_offsets[lag:][is_repeat] + _TOKEN_REPEAT_OFFSET + lag - 1
        )
    return np.concatenate(feature_indices)
