"""Column expression helpers shared across operators."""

import json
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from namelink.functions.lookup import let


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal column from nested lists and dicts, passed to Spark as a single JSON string."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(numbers: Column, data_type: str = "long") -> Column:
    """Sum the elements of an array column."""
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def search_sorted(bounds: Column, n_bounds: int, value: Column) -> Column:
    """Count the elements <= `value` by binary search in `bounds`, an ascending array of length `n_bounds`."""
    steps = nested_literal(
        [1 << power for power in reversed(range(n_bounds.bit_length()))], "array<int>"
    )

    def search(target: Column) -> Column:
        def advance(count: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, count + step - 1) <= target, count + step
            ).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return let(value, search)
