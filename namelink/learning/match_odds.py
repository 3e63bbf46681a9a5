"""Unsupervised match probabilities using the Fellegi-Sunter model, fitted by expectation maximisation (EM)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPARED_FIELDS = ("province", "brand", "trade", "suffix", "core")
OUTCOMES = ("equal", "different", "missing")

# Initial EM parameters: the match prior, and the probability of each outcome for matches (m) and non-matches (u).
INITIAL_MATCH_PRIOR = 0.1
INITIAL_M_PROBABILITIES = (0.8, 0.1, 0.1)
INITIAL_U_PROBABILITIES = (0.1, 0.8, 0.1)


@dataclass(frozen=True)
class FellegiSunterModel:
    """Model parameters: the match prior, and the m (match) and u (non-match) probabilities by field and outcome."""

    share: float
    match_chances: np.ndarray
    other_chances: np.ndarray

    def probability(self, pattern_col: str | None = None) -> Column:
        """Return a pair's match probability from its `patent` and `industry` structs, or from `pattern_col`."""

        def joint_prob_sql(prior: float, probs: np.ndarray) -> str:
            factors = (
                f"array({', '.join(f'{prob}D' for prob in field_probs)})[{_outcome_index_sql(field, pattern_col)}]"
                for field, field_probs in zip(COMPARED_FIELDS, probs)
            )
            return " * ".join([f"{prior}D", *factors])

        match = joint_prob_sql(self.share, self.match_chances)
        non_match = joint_prob_sql(1 - self.share, self.other_chances)
        return F.expr(f"{match} / ({match} + {non_match})")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the parameters as a DataFrame with one row per field and outcome."""
        columns = {
            "field": np.repeat(COMPARED_FIELDS, len(OUTCOMES)),
            "outcome": np.tile(OUTCOMES, len(COMPARED_FIELDS)),
            "match_chance": self.match_chances.ravel(),
            "other_chance": self.other_chances.ravel(),
        }
        return (
            spark.createDataFrame(pa.table(columns))
            .withColumn("match_share", F.lit(self.share))
            .coalesce(1)
        )


def encode_comparison_pattern() -> Column:
    """Encode the comparison of the `patent` and `industry` structs as one base-3 digit per field outcome."""
    digits = (
        f"{_outcome_index_sql(field)} * {len(OUTCOMES) ** index}"
        for index, field in enumerate(COMPARED_FIELDS)
    )
    return F.expr(" + ".join(digits))


def fit_fellegi_sunter(
    pairs: DataFrame, iterations: int = 20, pattern_col: str | None = None
) -> FellegiSunterModel:
    """Fit on pairs with `patent` and `industry` structs, or with `encode_comparison_pattern` output in `pattern_col`.

    Pairs with the same outcomes are interchangeable, so a single pass counts the comparison patterns (at most 3^5)
    and the EM iterations run on those counts.
    """
    outcomes = [
        F.expr(f"{_outcome_index_sql(field, pattern_col)} AS {field}")
        for field in COMPARED_FIELDS
    ]
    patterns = sorted(pairs.groupBy(*outcomes).count().collect())
    pattern_counts = np.array(patterns, dtype=np.int64).reshape(-1, len(outcomes) + 1)
    one_hot = np.eye(len(OUTCOMES))[pattern_counts[:, :-1]]
    counts = pattern_counts[:, -1]

    def likelihoods(probs: np.ndarray) -> np.ndarray:
        return (one_hot * probs).sum(axis=2).prod(axis=1)

    def estimate_probs(weights: np.ndarray) -> np.ndarray:
        return (1 + np.tensordot(weights, one_hot, axes=1)) / (
            len(OUTCOMES) + weights.sum()
        )

    initial_probs = (
        np.tile(probs, (len(outcomes), 1))
        for probs in (INITIAL_M_PROBABILITIES, INITIAL_U_PROBABILITIES)
    )
    model = FellegiSunterModel(INITIAL_MATCH_PRIOR, *initial_probs)
    for _ in range(iterations if counts.size else 0):
        match = model.share * likelihoods(model.match_chances)
        non_match = (1 - model.share) * likelihoods(model.other_chances)
        match_counts = counts * match / (match + non_match)
        non_match_counts = counts * non_match / (match + non_match)
        model = FellegiSunterModel(
            float(match_counts.sum() / counts.sum()),
            estimate_probs(match_counts),
            estimate_probs(non_match_counts),
        )
    return model


def _outcome_index_sql(field: str, pattern_col: str | None = None) -> str:
    """Build the SQL for the index of a field's comparison outcome in OUTCOMES."""
    if pattern_col:
        return f"int({pattern_col} DIV {len(OUTCOMES) ** COMPARED_FIELDS.index(field)} % {len(OUTCOMES)})"
    left = f"patent.{field}"
    right = f"industry.{field}"
    return f"CASE WHEN {left} = '' OR {right} = '' THEN 2 WHEN {left} = {right} THEN 0 ELSE 1 END"
