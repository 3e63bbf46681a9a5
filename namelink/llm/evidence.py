"""Feature selection before training. Hashed features far outnumber the examples, and most do not predict the grade."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The z-score a feature must exceed to be selected, and the additional margin at which it gets full weight.
_NOISE_LEVEL, _FULL_EVIDENCE = 2.0, 4.0

# Values are summed in fixed point with this step size, so the sums do not depend on row order.
_STEP = 2.0**-12


def compute_feature_scales(
    feature_values: DataFrame, level_counts: Sequence[int]
) -> DataFrame:
    """Return (feature, scale) for the discriminative features in `feature_values` (level, feature, value).

    `level_counts` holds the number of examples per level, for at least two levels. The scale standardizes a feature
    and shrinks it toward zero as its score approaches the noise threshold. The score is the highest z-score for
    separating any one level from the levels above it; correlation with the level would miss features that indicate an
    intermediate grade. Features that occur in only one example are always dropped.
    """
    quantized = F.round(F.col("value") / _STEP).cast("long")
    level = F.col("level")

    def sum_powers(power: int, condition: Column) -> Column:
        return (
            F.sum(
                F.when(
                    condition, quantized * quantized if power == 2 else quantized
                ).otherwise(0)
            )
            * _STEP**power
        )

    def compute_z_score(target: int) -> Column:
        n_rows = sum(level_counts[target:])
        prior = level_counts[target] / n_rows
        sums = sum_powers(1, level >= target)
        sum_sq_dev = F.greatest(
            sum_powers(2, level >= target) - sums * sums / n_rows, F.lit(1e-6)
        )
        return F.abs(sum_powers(1, level == target) - prior * sums) / F.sqrt(
            sum_sq_dev * prior * (1 - prior)
        )

    margin = (
        F.array_max(F.array(*map(compute_z_score, range(len(level_counts) - 1))))
        - _NOISE_LEVEL
    )
    inverse_rms = F.sqrt(
        F.count("*") / F.greatest(sum_powers(2, F.lit(True)), F.lit(1e-6))
    )
    scale = F.when(
        F.count("*") > 1, F.least(margin, F.lit(_FULL_EVIDENCE)) * inverse_rms
    )
    return (
        feature_values.groupBy("feature").agg(scale.alias("scale")).filter("scale > 0")
    )
