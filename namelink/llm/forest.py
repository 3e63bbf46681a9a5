"""Random forest trained with Spark ML and exported to NumPy arrays, so tasks can score values nested within a row."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession

from namelink.sources.storage import scratch_path

# Bootstrap sampling depends on partitioning, so a fixed partition count makes training reproducible across clusters.
_NUM_PARTITIONS = 4


@dataclass(frozen=True)
class RandomForest:
    """The nodes of all trees, stored as flat arrays.

    Both child indices of a leaf point to the leaf itself, and `shares` holds its fraction of positive examples.
    """

    roots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    shares: np.ndarray

    def probability(self, vectors: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of `vectors`, averaged over all trees."""
        rows = np.arange(len(vectors))[:, None]
        nodes = np.tile(self.roots, (len(vectors), 1))
        while (self.lefts[nodes] != nodes).any():
            goes_left = vectors[rows, self.features[nodes]] <= self.thresholds[nodes]
            nodes = np.where(goes_left, self.lefts[nodes], self.rights[nodes])
        return self.shares[nodes].mean(axis=1)


def train_forest(
    spark: SparkSession,
    vectors: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    max_depth: int,
) -> RandomForest:
    """Train a random forest on a bounded sample of feature `vectors`. Boolean `labels` must include both classes."""
    train_df = spark.createDataFrame(
        pa.table({"vector": vectors.tolist(), "label": labels.astype(float)})
    )
    train_df = (
        train_df.coalesce(1)
        .repartition(_NUM_PARTITIONS)
        .select(array_to_vector("vector").alias("features"), "label")
    )
    model_path = scratch_path(spark, "forest")
    RandomForestClassifier(numTrees=n_trees, maxDepth=max_depth, seed=0).fit(
        train_df
    ).save(model_path)

    model_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes = model_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0) AS feature",
        "nvl(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        "if(leftChild < 0, 0, leftChild - id) AS to_left",
        "if(rightChild < 0, 0, rightChild - id) AS to_right",
        "nvl(try_divide(impurityStats[1], impurityStats[0] + impurityStats[1]), 0.5D) AS share",
    ).toArrow()
    sorted_columns = nodes.sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    ).columns
    _, node_ids, features, thresholds, left_offsets, right_offsets, probs = (
        column.to_numpy() for column in sorted_columns
    )
    indices = np.arange(len(node_ids))
    return RandomForest(
        indices[node_ids == 0],
        features,
        thresholds,
        indices + left_offsets,
        indices + right_offsets,
        probs,
    )
