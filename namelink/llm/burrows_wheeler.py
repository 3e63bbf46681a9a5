"""Find all repeated substrings of a minimum length in a block of strings using the Burrows-Wheeler transform (BWT)."""

import numpy as np

from namelink.llm.batches import expand_ranges

# Two ranks and a position are packed into a single 64-bit sort key.
_BITS = 21
MAX_SYMBOLS = 1 << _BITS


def find_repeat_starts(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the sorted start positions of all `min_length`-byte substrings that occur more than once in `data`.

    `offsets` delimits the strings in `data`. Repeats never cross a string boundary.
    """
    symbols = np.insert(data.astype(np.uint16) + 1, offsets[1:], 0)
    suffix_array = build_suffix_array(symbols)
    meets_min_length = (
        build_lcp_array(symbols[suffix_array - 1], min_length) >= min_length
    )
    is_repeated = np.zeros(len(symbols), bool)
    is_repeated[suffix_array[meets_min_length[:-1] | meets_min_length[1:]]] = True
    return np.flatnonzero(is_repeated[symbols > 0])


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of 0-terminated strings by prefix doubling. Terminators are ordered by position."""
    size = len(symbols)
    if size > MAX_SYMBOLS:
        raise ValueError(f"A block holds at most {MAX_SYMBOLS} symbols")
    suffix_array = np.empty(size, np.int32)
    ranks = np.empty(size, np.int32)
    slots, prefix_len = np.arange(size), 4
    keys = np.sort(_pack_leading_symbols(symbols, prefix_len) << _BITS | slots)
    # A suffix that terminates within the packed prefix is already in its final position.
    is_group_start = np.append(True, np.diff(keys >> _BITS) != 0) | (
        keys >> _BITS & 0x1FF == 0
    )
    while True:
        positions = keys & (MAX_SYMBOLS - 1)
        groups = np.maximum.accumulate(slots * is_group_start)
        suffix_array[slots], ranks[positions] = positions, groups
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        if not len(tied):
            return suffix_array
        slots, positions = slots[tied], positions[tied]
        keys = (
            groups[tied] << _BITS | ranks[positions + prefix_len]
        ) << _BITS | positions
        # After the first rounds the keys are nearly sorted, which the stable sort exploits.
        keys.sort(kind="stable" if prefix_len > 4 else "quicksort")
        is_group_start = np.append(True, np.diff(keys >> _BITS) != 0)
        prefix_len *= 2


def _pack_leading_symbols(symbols: np.ndarray, count: int) -> np.ndarray:
    """Pack the first `count` symbols of each suffix at 9 bits per symbol, zero-padding past the end of its string."""
    padded = np.append(symbols, np.zeros(count, symbols.dtype))
    packed = symbols.astype(np.int64)
    current = symbols
    for offset in range(1, count):
        current = padded[offset : offset + len(symbols)] * (current > 0)
        packed = packed << 9 | current
    return packed


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length at each boundary between sorted suffixes, capped at `max_lcp`.

    Suffixes that share a prefix of n + 1 symbols form an interval. A boundary gets the value n when it is first reached
    as the end of such an interval. Intervals are extended by breadth-first backward search, so values are assigned in
    increasing order (Beller et al., 2013) and the search can stop at `max_lcp`. Both outer boundaries are 0.
    """
    index = _RunLengthIndex(bwt)
    lcp = np.full(len(bwt) + 1, max_lcp, np.int32)
    counts = np.bincount(bwt)
    boundaries = np.union1d(np.arange(counts[0] + 1), np.cumsum(counts))
    lcp[boundaries] = 0
    starts, stops = boundaries[:-1], boundaries[1:]
    for length in range(1, max_lcp):
        starts, stops = index.extend(starts, stops)
        unvisited = np.flatnonzero(lcp[stops] == max_lcp)
        if not len(unvisited):
            break
        starts = starts[unvisited]
        stops = stops[unvisited]
        lcp[stops] = length
    return lcp


class _RunLengthIndex:
    """Run-length encoded BWT. Repetitive text has few runs, so extending an interval takes few steps."""

    def __init__(self, bwt: np.ndarray):
        is_run_start = np.append(True, bwt[1:] != bwt[:-1])
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        starts = np.flatnonzero(is_run_start)
        stops = np.append(starts[1:], len(bwt))
        symbols = bwt[starts]

        order = np.argsort(symbols, kind="stable")
        same_symbol = symbols[order[1:]] == symbols[order[:-1]]
        shifts, prev_runs, next_runs = np.empty((3, len(starts)), np.int32)
        shifts[order] = np.cumsum((stops - starts)[order]) - stops[order]
        prev_runs[order] = np.append(-1, np.where(same_symbol, order[:-1], -1))
        next_runs[order] = np.append(
            np.where(same_symbol, order[1:], len(starts)), len(starts)
        )
        # Terminator runs never count as the first or last run of their symbol, so no interval is extended across them.
        prev_runs[symbols == 0], next_runs[symbols == 0] = len(starts), -1
        self._runs = np.stack(
            [starts, stops, shifts, prev_runs, next_runs], axis=1, dtype=np.int32
        )

    def extend(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted intervals of all one-symbol left extensions of the given disjoint intervals."""
        first_runs = self._run_at[starts]
        last_runs = self._run_at[stops - 1]
        runs, interval_ids = expand_ranges(first_runs, last_runs - first_runs + 1)
        run_starts, run_stops, shifts, prev_runs, next_runs = self._runs.take(
            runs, axis=0
        ).T
        new_starts = (np.maximum(run_starts, starts[interval_ids]) + shifts)[
            prev_runs < first_runs[interval_ids]
        ]
        new_stops = (np.minimum(run_stops, stops[interval_ids]) + shifts)[
            next_runs > last_runs[interval_ids]
        ]
        return np.sort(new_starts), np.sort(new_stops)
