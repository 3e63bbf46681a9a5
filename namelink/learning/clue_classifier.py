"""A naive Bayes classifier that predicts a string label from an array of string features (`clues`).

Training only aggregates counts. The model is a table with one row per feature, which is joined for scoring.
"""

import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namelink.functions.lookup import build_lookup
from namelink.operators.sizing import collect_bounded
from namelink.operators.skew import lookup_join
from namelink.sources.state import StateFolder
from namelink.sources.storage import materialize

log = logging.getLogger(__name__)

# Training fails if the number of distinct labels exceeds this limit.
MAX_LABELS = 10_000

SMOOTHING = 0.1

_WEIGHTS_SCHEMA = "clue string, weights array<struct<label: string, weight: double>>"


def train_classifier(examples: DataFrame, label_col: str, path: str) -> None:
    """Train on rows with non-empty `clues` and a non-null `label_col`, and overwrite the model saved at `path`.

    Duplicate examples are weighted by the square root of their count, so a very frequent name is learned well without
    dominating the model. A feature's weight for a label is its log-likelihood ratio against a feature never seen with
    that label.
    """
    folder = StateFolder(examples.sparkSession, path)
    grouped = examples.groupBy(
        F.array_distinct("clues").alias("clues"), F.col(label_col).alias("label")
    )
    examples = materialize(grouped.agg(F.sqrt(F.count("*")).alias("mass")), "examples")
    weights = folder.write(
        examples.selectExpr("explode(clues) AS clue", "label", "mass")
        .groupBy("clue", "label")
        .agg(F.log1p(F.sum("mass") / SMOOTHING).alias("weight"))
        .groupBy("clue")
        .agg(F.collect_list(F.struct("label", "weight")).alias("weights"))
    )
    n_features = folder.read(_WEIGHTS_SCHEMA, weights).count()
    totals = examples.groupBy("label").agg(
        F.sum("mass"), F.expr("sum(mass * size(clues))")
    )
    label_params = {
        label: {
            "prior": math.log(label_total),
            "unseen": -math.log(feature_total / SMOOTHING + n_features),
        }
        for label, label_total, feature_total in zip(
            *collect_bounded(totals, MAX_LABELS, "set of labels").to_pydict().values()
        )
    }
    folder.commit({"labels": label_params, "weights": weights})


def classify(
    df: DataFrame, path: str, output_col: str, default: str | None = None
) -> DataFrame:
    """Replace `clues` with the saved model's prediction, considering only labels seen with any of those features.

    Rows with no known feature get the most frequent label, or `default` if the training set was empty.
    """
    folder = StateFolder(df.sparkSession, path)
    manifest = folder.require_manifest("classifier")
    get_label_params = build_lookup(
        manifest["labels"], "struct<prior: double, unseen: double>"
    )
    fallback_label = max(
        sorted(manifest["labels"]),
        key=lambda label: manifest["labels"][label]["prior"],
        default=default,
    )

    def build_sort_key(entry: Column) -> Column:
        params = get_label_params(entry["key"])
        score = params["prior"] + F.size("found") * params["unseen"] + entry["value"]
        # Round the score so that floating-point summation order cannot affect tie-breaking.
        return F.struct(
            F.floor(score * -1e6).alias("rank"), entry["key"].alias("label")
        )

    weight_sums = """aggregate(found, CAST(map() AS map<string, double>), (total, weights) ->
                    map_zip_with(total, map_from_entries(weights), (label, a, b) -> nvl(a, 0D) + nvl(b, 0D)))"""
    features = (
        df.select("clues")
        .distinct()
        .selectExpr("clues", "explode(array_distinct(clues)) AS clue")
    )
    predictions = (
        lookup_join(features, folder.read(_WEIGHTS_SCHEMA, manifest["weights"]), "clue")
        .groupBy("clues")
        .agg(F.collect_list("weights").alias("found"))
        .select(
            "clues",
            F.array_min(
                F.transform(F.map_entries(F.expr(weight_sums)), build_sort_key)
            )["label"].alias(output_col),
        )
    )
    joined_df = lookup_join(df, materialize(predictions, "choices"), "clues", "left")
    return joined_df.select(
        *df.drop("clues").columns,
        F.coalesce(output_col, F.lit(fallback_label)).alias(output_col),
    )


def report_accuracy(df: DataFrame, label_col: str, prediction_col: str) -> float | None:
    """Log and return the accuracy on labelled held-out rows."""
    accuracy = (
        df.filter("held_out")
        .selectExpr(f"avg(int({label_col} = {prediction_col}))")
        .first()[0]
    )
    log.info("Held-out accuracy of %s: %s", prediction_col, accuracy)
    return accuracy
