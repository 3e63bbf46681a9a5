"""Polynomial prefix hashes: after one pass over a text, any two spans are compared in constant time."""

import numpy as np
import pyarrow as pa

from namelink.llm.batches import CHUNK_BYTES, flatten_to_bytes

# Two (prime, base) pairs with primes below 2^31. Distinct spans collide on both with a probability of about 2^-62.
HASH_PARAMS = ((2_147_483_647, 950_706_376), (2_147_483_629, 1_187_214_497))

# A prefix sum is stored every _STRIDE bytes. Bytes after the last stored sum are added at query time.
_STRIDE = 8
_LOW_BITS = 18


class _ModularPowers:
    """Computes powers of a base modulo a prime, for exponents up to 2^36, as products from two small lookup tables."""

    def __init__(self, base: int, prime: int):
        self._prime = prime
        self.low, self._high = (
            _power_table(factor, prime)
            for factor in (base, pow(base, 1 << _LOW_BITS, prime))
        )

    def __getitem__(self, exponents: np.ndarray) -> np.ndarray:
        return (
            self.low[exponents & (1 << _LOW_BITS) - 1]
            * self._high[exponents >> _LOW_BITS]
            % self._prime
        )


class PrefixHasher:
    """Builds `PrefixArrays`, caching the power tables across chunks of texts."""

    def __init__(self):
        self._fields = []

    def index(self, texts: pa.Array) -> "PrefixArrays":
        """Index the UTF-8 bytes of the texts, treating nulls as empty. The index is twice the size of the input."""
        self._fields = self._fields or [
            (
                prime,
                _ModularPowers(base, prime),
                _ModularPowers(pow(base, -1, prime), prime),
            )
            for prime, base in HASH_PARAMS
        ]
        return PrefixArrays(*flatten_to_bytes(texts), self._fields)


class PrefixArrays:
    """Prefix sums of byte * base^position for a batch of texts. Methods are vectorized over arrays of queries."""

    def __init__(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        fields: list[tuple[int, _ModularPowers, _ModularPowers]],
    ):
        self.lengths = np.diff(offsets)
        self._offsets, self._fields = offsets, fields
        self._strides = np.pad(data, (0, _STRIDE - len(data) % _STRIDE)).reshape(
            -1, _STRIDE
        )
        self._sums = np.zeros((len(fields), len(self._strides) + 1), np.int32)
        for start in range(0, len(self._strides), CHUNK_BYTES // _STRIDE):
            symbols = self._symbols(slice(start, start + CHUNK_BYTES // _STRIDE))
            positions = np.arange(start, start + len(symbols)) * _STRIDE
            for (prime, powers, _), sums in zip(fields, self._sums):
                terms = (
                    symbols @ powers.low[:_STRIDE] % prime * powers[positions] % prime
                )
                sums[start + 1 : start + 1 + len(terms)] = (
                    np.cumsum(terms) + sums[start]
                ) % prime

    def hash(
        self, rows: np.ndarray, starts: np.ndarray | int, lengths: np.ndarray
    ) -> np.ndarray:
        """Return a position-independent 62-bit hash of each span. Spans must lie within their text."""
        start_offsets = self._offsets[rows] + starts
        hashes = 0
        strides, remainders = np.divmod(
            np.broadcast_arrays(start_offsets, start_offsets + lengths), _STRIDE
        )
        symbols = self._symbols(strides) * (np.arange(_STRIDE) < remainders[..., None])
        for (prime, powers, inverse_powers), sums in zip(self._fields, self._sums):
            start_sums, end_sums = (
                sums[strides]
                + symbols @ powers.low[:_STRIDE] % prime * powers[strides * _STRIDE]
            )
            hashes = (
                hashes << 31
                | (end_sums - start_sums)
                % prime
                * inverse_powers[start_offsets]
                % prime
            )
        return hashes

    def common_extension(
        self,
        other: "PrefixArrays",
        positions: np.ndarray,
        other_positions: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return each row's longest common extension with the same row of `other`, in bytes from the given positions."""
        rows = np.arange(len(self.lengths))
        max_lengths = (
            (positions, other_positions)
            if backward
            else (self.lengths - positions, other.lengths - other_positions)
        )
        low = np.zeros_like(rows)
        high = np.minimum(*max_lengths)
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid * backward
            is_match = self.hash(rows, positions - shift, mid) == other.hash(
                rows, other_positions - shift, mid
            )
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def _symbols(self, strides: np.ndarray | slice) -> np.ndarray:
        # Add 1 to each byte so that trailing zero bytes affect the hash.
        return self._strides[strides].astype(np.int64) + 1


def _power_table(base: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    for _ in range(_LOW_BITS):
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers
