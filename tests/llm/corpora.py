"""Small test corpora. All texts, names, numbers and credentials are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

_SYLLABLES = "ka lo mi ne su ra té po di fü".split()


def prose(n_words: int, seed: int) -> str:
    """Generate deterministic synthetic text in which short words recur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_rows(text: str) -> list[tuple[int | None, str | None]]:
    """Build edge cases around `text`: null, empty, blank and long texts; null, extreme and shared ids; a duplicate row."""
    return [
        (-(2**63), None),
        (2**63 - 1, ""),
        (9001, " \t\n"),
        (9002, f"{prose(30_000, 9002)} {text}"),
        (9003, text),
        (9003, text),
        (9003, prose(90, 9003)),
        (None, prose(90, 9004)),
        (None, text),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], conflicting_columns: str = ""
) -> DataFrame:
    """Create a (doc_id, text) DataFrame, adding columns with edge-case names and any `conflicting_columns`."""
    docs = create_df(spark, "doc_id long, text string", rows)
    extra_columns = [
        "key",
        "_work",
        "content",
        "dotted.`name",
        *conflicting_columns.split(),
    ]
    return docs.withColumns(
        dict.fromkeys(extra_columns, F.create_map(F.lit("extra"), F.lit(1)))
    )


def count_text_shuffles(df: DataFrame) -> int:
    """Count the shuffles in the plan that include the `text` column, at the top level or nested in a struct."""
    count = 0
    nodes = [df._jdf.queryExecution().executedPlan().initialPlan()]
    for node in nodes:
        count += (
            node.nodeName() == "Exchange"
            and "text:string" in node.schema().catalogString()
        )
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return count


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
