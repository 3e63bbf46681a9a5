"""Similarity search over co-partitioned postings, block by block.

Only about 1% of the pairs in a block are similar, but a join would have to evaluate all of them because Spark has no
range join. Instead, each task sorts its postings by their maximum score contribution, finds each posting's candidates
by binary search, and computes dot products only for those. A top-n search scores the most promising candidates first
and raises each name's threshold to its n-th best score so far, which prunes most of the remaining candidates.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame

from namelink.functions.compare import SIM_DECIMALS, THRESHOLD_DECIMALS
from namelink.operators.postings import MIN_COSINE_COLUMN, SCORE_TOLERANCE
from namelink.operators.sizing import estimate_partitions_by_size, repartition_fully
from namelink.operators.skew import assign_tiles, find_large_blocks

# Approximate number of postings per side that a task holds for one block. Tiling replicates each posting once per tile
# in a row of the block's grid, so a block is split only when it exceeds the capacity of a whole task.
TILE_ROWS = 100_000

# Approximate bytes of vector files whose postings and pairs one task can sort without spilling.
TASK_BYTES = 4 << 20

# Approximate number of left-vector terms and candidate-vector terms processed in one scoring step.
_LEFT_TERMS_PER_STEP = 1500
_STEP_RIGHT_TERMS = 200_000

# The number of candidates scored per name grows by this factor each round. Thresholds are raised between rounds.
_ROUND_GROWTH_FACTOR = 3


def find_oversized_blocks(left: DataFrame, right: DataFrame) -> DataFrame | None:
    """Return the blocks that a search must split into tiles, or None if there are none. See `find_large_blocks`."""
    return find_large_blocks(left, right, TILE_ROWS)


def search_postings(
    left: DataFrame,
    right: DataFrame,
    sizes: DataFrame | None,
    threshold: float,
    limit: int | None = None,
    carried: Sequence[str] = (),
    n_scored: Accumulator | None = None,
) -> DataFrame:
    """Return (patent_company, industry_company, cosine) above the threshold, with `carried` as left_* and right_*.

    `sizes` is the result of `find_oversized_blocks`. If `limit` is set, pairs that cannot rank in their left name's top
    `limit` may be pruned, as may pairs below its `MIN_COSINE_COLUMN`. `n_scored` counts the dot products computed.
    """
    left, right = assign_tiles(left, right, sizes)
    columns = [
        "block",
        "tile",
        "company_name",
        "n_keys",
        "head",
        "cut",
        *carried,
        *{MIN_COSINE_COLUMN}.intersection(left.columns),
    ]
    columns += ["vector.term AS terms", "vector.weight AS weights"]
    postings = left.selectExpr("true AS is_left", *columns).union(
        right.selectExpr("false", *columns)
    )
    schema = postings.selectExpr(
        "company_name AS patent_company",
        "company_name AS industry_company",
        *(
            f"{column} AS {side}_{column}"
            for column in carried
            for side in ("left", "right")
        ),
        "head AS cosine",
    ).schema

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            searcher = _TileSearch(batch)
            for *rows_by_side, scores in (
                [searcher.nearest(threshold, limit)]
                if limit
                else searcher.pairs(threshold)
            ):
                output_arrays = [
                    batch[column].take(rows)
                    for column in ("company_name", *carried)
                    for rows in rows_by_side
                ]
                yield pa.record_batch([*output_arrays, scores], schema.names)
            if n_scored is not None:
                n_scored.add(searcher.n_scored)

    n_tasks = estimate_partitions_by_size(TASK_BYTES, postings)
    if sizes is None and n_tasks == 1:
        repartitioned = postings.repartition("block", "tile")
    else:
        repartitioned = repartition_fully(postings, "block", "tile", min_tasks=n_tasks)
    return repartitioned.sortWithinPartitions("block", "tile").mapInArrow(
        search_partition, schema
    )


_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]
"""Parallel arrays of left row indices, right row indices and cosine similarities."""


class _Probes(NamedTuple):
    """Query postings, each with a suffix offset (`cuts`) and a range of candidates (`partners`) to score against.

    Candidates are ordered by the sort keys in `line`: the group's offset (as in `origins`) plus the candidate's norm
    bound (as in `reaches`).
    """

    rows: np.ndarray
    cuts: np.ndarray
    origins: np.ndarray
    reaches: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    partners: np.ndarray
    line: np.ndarray

    def select(self, indexer: np.ndarray | slice) -> "_Probes":
        return _Probes(
            *(field[indexer] for field in self[:-2]), self.partners, self.line
        )

    def above(self, thresholds: np.ndarray | float) -> "_Probes":
        """Prune the candidates whose score upper bound is below the posting's threshold."""
        end = self.first + self.counts
        first = np.searchsorted(
            self.line, self.origins + thresholds / self.reaches - SCORE_TOLERANCE
        )
        return self._replace(first=first, counts=end - first).select(end > first)

    def divided(self, n: int) -> tuple["_Probes", "_Probes"]:
        """Split each posting's candidates into the `n` with the highest norm bounds and the rest."""
        n_remaining = np.maximum(self.counts - n, 0)
        return self._replace(
            first=self.first + n_remaining, counts=self.counts - n_remaining
        ), self._replace(counts=n_remaining)


class _TileSearch:
    """Searches a batch of complete tiles, with the postings' vectors stored in flat arrays."""

    def __init__(self, batch: pa.RecordBatch):
        self.names = batch["company_name"]
        self.tiles = _tile_numbers(batch)
        self.is_left = batch["is_left"].to_numpy(zero_copy_only=False)
        self.n_keys, self.heads, self.cuts = (
            batch[column].to_numpy() for column in ("n_keys", "head", "cut")
        )
        self.sizes = pc.list_value_length(batch["terms"]).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.terms = batch["terms"].flatten().dictionary_encode().indices.to_numpy()
        self.weights = batch["weights"].flatten().to_numpy()
        self.floors = (
            batch[MIN_COSINE_COLUMN].to_numpy()
            if MIN_COSINE_COLUMN in batch.schema.names
            else np.zeros(len(batch))
        ) - SCORE_TOLERANCE
        self.n_scored = 0

    def pairs(self, threshold: float) -> Iterator[_Pairs]:
        """Yield all pairs above the threshold in chunks of bounded size."""
        for probes in self._cheapest_probes(threshold):
            yield from (self._score(step, threshold) for step in self._steps(probes))

    def nearest(self, threshold: float, limit: int) -> _Pairs:
        """Return the top `limit` pairs for each left name, raising the name's threshold after each search round."""
        name_ranks = pc.rank(self.names, tiebreaker="dense").to_numpy().astype(np.int64)

        def merge_top_k(*chunks: _Pairs) -> _Pairs:
            left_rows, right_rows, scores = map(np.concatenate, zip(*chunks))
            top_indices = _top_k_indices_per_row(
                name_ranks[left_rows], scores, name_ranks[right_rows], limit
            )
            return left_rows[top_indices], right_rows[top_indices], scores[top_indices]

        top_pairs = (name_ranks[:0], name_ranks[:0], self.weights[:0])
        thresholds = np.full(len(name_ranks) + 1, float(threshold))
        thresholds[name_ranks[self.is_left]] = np.maximum(
            self.floors[self.is_left], threshold
        )
        for probes in self._cheapest_probes(threshold):
            n_candidates = limit
            while len(
                (probes := probes.above(thresholds[name_ranks[probes.rows]])).rows
            ):
                round_probes, probes = probes.divided(
                    n_candidates := n_candidates * _ROUND_GROWTH_FACTOR
                )
                top_pairs = merge_top_k(
                    top_pairs,
                    *(
                        merge_top_k(self._score(step, threshold))
                        for step in self._steps(round_probes)
                    ),
                )
                left_ranks, starts, counts = np.unique(
                    name_ranks[top_pairs[0]], return_index=True, return_counts=True
                )
                at_limit = counts == limit
                # Subtract the tolerance because a pair with the same rounded score can still win the tie-break on name.
                np.maximum.at(
                    thresholds,
                    left_ranks[at_limit],
                    top_pairs[2][starts[at_limit] + limit - 1] - SCORE_TOLERANCE,
                )
        return top_pairs

    def _cheapest_probes(self, threshold: float) -> list[_Probes]:
        """Build probes for each tile, either whole or split by the next shared term (if any), whichever has fewer pairs."""
        tile_probes = self._probe(
            np.arange(len(self.tiles)), self.cuts, self.tiles, threshold
        )
        rows, suffix_offsets = _expand_ranges(self.cuts, self.sizes - self.cuts + 1)
        next_terms = np.where(
            suffix_offsets < self.sizes[rows],
            self.terms.take(self.starts[rows] + suffix_offsets, mode="clip") + 1,
            0,
        )
        split_probes = self._probe(
            rows,
            suffix_offsets,
            np.unique_inverse(self.tiles[rows] << 32 | next_terms)[1],
            threshold,
        )
        costs = [
            np.bincount(self.tiles[probes.rows], probes.counts, self.tiles[-1] + 1)
            for probes in (tile_probes, split_probes)
        ]
        should_split = costs[1] < costs[0]
        return [
            tile_probes.select(~should_split[self.tiles[tile_probes.rows]]),
            split_probes.select(should_split[self.tiles[split_probes.rows]]),
        ]

    def _probe(
        self,
        rows: np.ndarray,
        suffix_offsets: np.ndarray,
        groups: np.ndarray,
        threshold: float,
    ) -> _Probes:
        """For each left entry, find the right entries in its group whose score upper bound exceeds the threshold."""
        cumulative_squares = np.append(0, np.cumsum(self.weights**2))
        starts = self.starts[rows]
        norm_bounds = np.sqrt(
            self.heads[rows] ** 2
            + cumulative_squares[starts + self.sizes[rows]]
            - cumulative_squares[starts + suffix_offsets]
            + SCORE_TOLERANCE
        )
        is_left = self.is_left[rows]
        # Norm bounds are at most about 1, so spacing groups 2 apart gives each a disjoint range in one sorted array.
        sort_keys = 2 * groups[~is_left] + norm_bounds[~is_left]
        order = np.argsort(sort_keys)
        sort_keys = sort_keys[order]
        group_offsets = 2 * groups[is_left]
        ends = np.searchsorted(sort_keys, group_offsets + 1.5)
        probes = _Probes(
            rows[is_left],
            suffix_offsets[is_left],
            group_offsets,
            norm_bounds[is_left],
            0 * ends,
            ends,
            rows[~is_left][order],
            sort_keys,
        )
        return probes.above(threshold)

    def _steps(self, probes: _Probes) -> Iterator[_Probes]:
        cumulative_terms = np.append(0, np.cumsum(self.sizes[probes.partners]))
        n_right_terms = (
            cumulative_terms[probes.first + probes.counts]
            - cumulative_terms[probes.first]
        )
        cumulative_cost = np.cumsum(
            self.sizes[probes.rows] / _LEFT_TERMS_PER_STEP
            + n_right_terms / _STEP_RIGHT_TERMS
        )
        starts = np.flatnonzero(np.diff(cumulative_cost // 1, prepend=-1))
        return (
            probes.select(slice(start, end))
            for start, end in zip(starts, [*starts[1:], None])
        )

    def _score(self, probes: _Probes, threshold: float) -> _Pairs:
        """Score pairs by scattering the left vectors into a dense matrix and looking up the candidates' terms in it.

        Prefix weights are negated so that the same lookup counts shared prefix terms, which must be exactly the block keys.
        """
        matrix_rows, term_indices = _expand_ranges(
            self.starts[probes.rows], self.sizes[probes.rows]
        )
        term_to_column = np.zeros(self.terms.max() + 1, np.int64)
        term_to_column[self.terms[term_indices]] = np.arange(1, len(term_indices) + 1)
        signs = np.where(
            term_indices < (self.starts[probes.rows] + probes.cuts)[matrix_rows], -1, 1
        )
        dense = np.zeros((len(probes.rows), len(term_indices) + 1))
        dense[matrix_rows, term_to_column[self.terms[term_indices]]] = (
            signs * self.weights[term_indices]
        )

        probe_indices, candidate_indices = _expand_ranges(probes.first, probes.counts)
        left_rows = probes.rows[probe_indices]
        right_rows = probes.partners[candidate_indices]
        self.n_scored += len(left_rows)
        pair_indices, term_indices = _expand_ranges(
            self.starts[right_rows], self.sizes[right_rows]
        )
        products = (
            dense[probe_indices[pair_indices], term_to_column[self.terms[term_indices]]]
            * self.weights[term_indices]
        )
        scores = np.bincount(pair_indices, np.abs(products))
        is_canonical_block = (
            np.bincount(pair_indices[products < 0], minlength=len(left_rows))
            == self.n_keys[left_rows]
        )
        is_match = is_canonical_block & (
            _to_fixed_point(scores, THRESHOLD_DECIMALS) / 10**THRESHOLD_DECIMALS
            > threshold
        )
        is_match &= scores > self.floors[left_rows]
        return left_rows[is_match], right_rows[is_match], scores[is_match]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign sorted batches to tile boundaries so that no tile spans two batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        n_complete = int(np.argmax(_tile_numbers(combined)))
        if n_complete:
            yield combined.slice(0, n_complete)
        pending = [combined.slice(n_complete)]
    yield from pending


def _tile_numbers(batch: pa.RecordBatch) -> np.ndarray:
    is_boundary = pc.or_(
        *(pc.not_equal(batch[key][1:], batch[key][:-1]) for key in ("block", "tile"))
    )
    return np.append(0, np.cumsum(is_boundary.to_numpy(zero_copy_only=False)))


def _top_k_indices_per_row(
    rows: np.ndarray, scores: np.ndarray, name_ranks: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of each row's top `limit` pairs, ranked by rounded score with ties broken by name."""
    order = np.argsort(
        (rows << 42) - (_to_fixed_point(scores, SIM_DECIMALS) << 21) + name_ranks
    )
    return np.append(
        order[:limit], order[limit:][rows[order[limit:]] != rows[order[:-limit]]]
    )


def _to_fixed_point(scores: np.ndarray, decimals: int) -> np.ndarray:
    return (scores * 10**decimals + 0.5).astype(np.int64)


def _expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the ranges [start, start + count) and return parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - np.cumsum(counts) + counts)[range_indices],
    )
