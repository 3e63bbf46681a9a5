"""Tag each character of a name as location, brand, trade or suffix, without a lexicon."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.text import split_characters
from namelink.learning import clue_classifier
from namelink.learning.judgements import is_held_out
from namelink.operators.sizing import repartition_if_small

ROLES = ("province", "city", "district", "brand", "trade", "suffix", "other")

# Context windows used as features, as (offset from the character, length).
CONTEXT_WINDOWS = ((-1, 1), (0, 1), (1, 1), (2, 1), (-1, 2), (0, 2))

# The position feature is capped at this value.
MAX_POSITION_FEATURE = 9


def is_valid_annotation() -> Column:
    """Check that the annotated `spans` concatenate to `company_name`, and that each has a word and a known role."""
    return F.expr(
        f"""array_join(spans.word, '') = company_name
                      AND forall(spans, span -> span.word IS NOT NULL AND span.word_role IN {ROLES})"""
    )


def build_character_examples(tagged_names: DataFrame) -> DataFrame:
    """Return one row per character of each name, with `held_out` and, if the annotation is valid, `given_role`."""
    roles = F.expr(
        "flatten(transform(spans, span -> array_repeat(span.word_role, length(span.word))))"
    )
    names = repartition_if_small(tagged_names, "name_id", effort=6).select(
        "name_id",
        "company_name",
        is_held_out(F.col("name_id")),
        F.when(is_valid_annotation(), roles).alias("roles"),
    )
    return (
        explode_name_characters(names)
        .withColumn("given_role", F.expr("get(roles, char_no - 1)"))
        .drop("roles")
    )


def explode_name_characters(names: DataFrame) -> DataFrame:
    """Explode `company_name` into one row per character, with a 1-based `char_no`, `name_char` and `clues`."""
    features = [
        f"'{offset},{length}:' || substr('^' || company_name, place + {offset + 2}, {length})"
        for offset, length in CONTEXT_WINDOWS
    ]
    features.append(f"'at:' || least(place + 1, {MAX_POSITION_FEATURE})")
    return names.select(
        "*", F.posexplode(split_characters("company_name")).alias("place", "name_char")
    ).selectExpr(
        *names.drop("company_name").columns,
        "place + 1 AS char_no",
        "name_char",
        f"array({', '.join(features)}) AS clues",
    )


def train_tagger(examples: DataFrame, path: str) -> None:
    """Train on the labelled characters that are not held out, and overwrite the tagger saved at `path`."""
    clue_classifier.train_classifier(
        examples.filter("NOT held_out AND given_role IS NOT NULL"), "given_role", path
    )


def tag_characters(df: DataFrame, path: str) -> DataFrame:
    """Add a `predicted_role` column to the output of `explode_name_characters` using the saved tagger."""
    return clue_classifier.classify(df, path, "predicted_role", default="other")
