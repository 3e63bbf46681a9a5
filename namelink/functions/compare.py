"""Column expressions for comparing two names by their vectors and compositions.

`left` and `right` are struct column names or join aliases that hold a name's features. A vector is an array of
(term, weight) that is either L2-normalised or empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCATION_FIELDS = ("province", "city", "district")
COMPOSITION_FIELDS = (*LOCATION_FIELDS, "core")
NAME_FIELDS = (*LOCATION_FIELDS, "brand", "trade", "suffix", "core")

DEFAULT_THRESHOLD = 0.3
SIM_DECIMALS = 6

# Round similarities to this precision before thresholding, so floating-point error cannot change the result.
THRESHOLD_DECIMALS = 9


def l2_norm(vector: str) -> Column:
    """Return the L2 norm of `vector`, a SQL expression for an array of structs with a `weight` field."""
    return F.expr(
        f"sqrt(aggregate({vector}, 0D, (total, entry) -> total + entry.weight * entry.weight))"
    )


def cosine(left: str, right: str) -> Column:
    """Return the cosine similarity, computed as the dot product of the two normalised `vector` fields."""
    right_weight = f"get({right}.vector, int(array_position({right}.vector.term, entry.term)) - 1).weight"
    return F.expr(
        f"aggregate({left}.vector, 0D, (total, entry) -> total + entry.weight * nvl({right_weight}, 0D))"
    )


def exceeds_threshold(score: str, threshold: Column | float) -> Column:
    """Check whether a cosine similarity is strictly above the threshold."""
    return round_to_decimals(score, THRESHOLD_DECIMALS) > threshold


def round_similarity(score: str) -> Column:
    """Round a cosine similarity to the precision used for reporting and ranking."""
    return round_to_decimals(score, SIM_DECIMALS)


def round_to_decimals(score: str, decimals: int) -> Column:
    """Round to `decimals` places arithmetically, avoiding the string conversion in the built-in `round`."""
    return F.expr(f"floor({score} * 1e{decimals} + 0.5D) / 1e{decimals}")


def compatible(
    left: str, right: str, fields: Sequence[str] = COMPOSITION_FIELDS
) -> Column:
    """Check that no field has different non-empty values on the two sides. An empty field matches any value."""
    return F.expr(
        " AND ".join(_fields_compatible_sql(left, right, field) for field in fields)
    )


def first_conflict(left: str, right: str) -> Column:
    """Return struct(field, left_value, right_value) for the first conflicting composition field, or null."""
    cases = " ".join(
        f"WHEN NOT {_fields_compatible_sql(left, right, field)} "
        f"THEN named_struct('field', '{field}', 'left_value', {left}.{field}, 'right_value', {right}.{field})"
        for field in COMPOSITION_FIELDS
    )
    return F.expr(f"CASE {cases} END")


def composition_to_json() -> Column:
    """Serialise the composition columns to a JSON object, leaving Han characters unescaped."""
    return F.to_json(F.struct(*COMPOSITION_FIELDS))


def composition_from_json(text: Column | str) -> Column:
    """Parse the output of `composition_to_json` back into a struct. Fails on malformed JSON."""
    return F.from_json(
        text,
        ", ".join(f"{field} string" for field in COMPOSITION_FIELDS),
        {"mode": "FAILFAST"},
    )


def _fields_compatible_sql(left: str, right: str, field: str) -> str:
    return f"({left}.{field} = '' OR {right}.{field} = '' OR {left}.{field} = {right}.{field})"
