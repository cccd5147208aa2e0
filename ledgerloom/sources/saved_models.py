"""Save, load and convert MLlib models using the shared directory."""

import json
from collections import defaultdict
from collections.abc import Iterator, Sequence
from math import nan

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerloom.operators.attribution import Tree
from ledgerloom.operators.trees import GrownTree
from ledgerloom.operators.voting import Forest
from ledgerloom.sources.workspace import new_scratch_path

NODES_SCHEMA = """
    treeID int, nodeData struct<
        id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"""


def _saved(spark: SparkSession, model: Model) -> str:
    model_dir = new_scratch_path(spark, "model")
    model.save(model_dir)
    return model_dir


def strip_training_summary(spark: SparkSession, model: Model) -> Model:
    """Save and reload a fitted model to drop its training summary.

    The summary references the SparkSession, which would be serialised with the model for every scoring task. A
    session that has used an ``Observation`` cannot be serialised, so scoring would fail.
    """
    return type(model).load(_saved(spark, model))


def _iter_node_rows(
    tree: GrownTree, bin_edges: Sequence[np.ndarray], votes: bool
) -> Iterator[tuple]:
    """Yield a row per reachable node, breadth-first. Impurity is NaN, as predictions and importances do not use it."""
    queue, means = [0], tree.means.tolist()
    for node_id, node in enumerate(queue):
        n_rows, weight, total = tree.sums[node].tolist()
        prediction = float(means[node] > 0.5) if votes else means[node]
        fields = (
            node_id,
            prediction,
            nan,
            [max(weight - total, 0), total] if votes else [weight, total, nan],
            int(n_rows),
        )
        if tree.left[node] == node:
            yield *fields, -1.0, -1, -1, (-1, [], -1)
        else:
            split = (
                tree.feature[node],
                [bin_edges[tree.feature[node]][tree.bin[node]]],
                -1,
            )
            # The Gini impurity of a 0/1 label is twice its variance.
            yield *fields, tree.gain[node] * (2 if votes else 1), len(queue), len(
                queue
            ) + 1, split
            queue += [tree.left[node], tree.left[node] + 1]


def _write_mllib_trees(
    spark: SparkSession,
    trees: Sequence[GrownTree],
    bin_edges: Sequence[np.ndarray],
    weights: Sequence[float],
    votes: bool,
) -> str:
    """Write the trees in MLlib format, as a random forest if ``votes`` or else a GBT model, and return the directory."""

    def build_metadata(class_name: str, **params) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": "trees",
        }
        sizes = {"numFeatures": len(bin_edges), "numClasses": 2, "numTrees": len(trees)}
        params |= {
            "maxDepth": max(tree.depth for tree in trees),
            "impurity": "gini" if votes else "variance",
        }
        return json.dumps(
            {**header, **sizes, "paramMap": params, "defaultParamMap": {}}
        )

    if votes:
        model_metadata = build_metadata(
            "classification.RandomForestClassificationModel", numTrees=len(trees)
        )
        tree_metadata = build_metadata("classification.DecisionTreeClassificationModel")
    else:
        model_metadata = build_metadata(
            "classification.GBTClassificationModel", maxIter=len(trees)
        )
        tree_metadata = build_metadata("regression.DecisionTreeRegressionModel")
    node_rows = [
        (tree_id, node)
        for tree_id, tree in enumerate(trees)
        for node in _iter_node_rows(tree, bin_edges, votes)
    ]
    tree_rows = [
        (tree_id, tree_metadata, weight) for tree_id, weight in enumerate(weights)
    ]
    tables = {
        "data": (NODES_SCHEMA, node_rows),
        "treesMetadata": ("_1 int, _2 string, _3 double", tree_rows),
    }

    model_dir = new_scratch_path(spark, "model")
    spark.range(1, numPartitions=1).select(lit(model_metadata)).write.text(
        f"{model_dir}/metadata"
    )
    for name, (schema, rows) in tables.items():
        table = pa.table(
            list(zip(*rows)), schema=to_arrow_schema(StructType.fromDDL(schema))
        )
        spark.createDataFrame(table).write.parquet(f"{model_dir}/{name}")
    return model_dir


def build_forest_model(
    spark: SparkSession, trees: Sequence[GrownTree], bin_edges: Sequence[np.ndarray]
) -> RandomForestClassificationModel:
    """Build an MLlib random forest model from the trees returned by ``grow_forest``."""
    return RandomForestClassificationModel.load(
        _write_mllib_trees(spark, trees, bin_edges, [1.0] * len(trees), votes=True)
    )


def build_gbt_model(
    spark: SparkSession,
    trees: Sequence[GrownTree],
    bin_edges: Sequence[np.ndarray],
    weights: Sequence[float],
) -> GBTClassificationModel:
    """Build an MLlib GBT model from the trees returned by ``boost``."""
    return GBTClassificationModel.load(
        _write_mllib_trees(spark, trees, bin_edges, weights, votes=False)
    )


def _nodes_by_tree(model_df: DataFrame, value_sql: str) -> dict[int, dict[int, dict]]:
    nodes = model_df.selectExpr(
        "treeID AS tree",
        "nodeData.id",
        f"{value_sql} AS value",
        "nodeData.leftChild AS left",
        "nodeData.rightChild AS right",
        "nodeData.split.featureIndex AS feature",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    trees = defaultdict(dict)
    for node in nodes.toArrow().to_pylist():
        trees[node["tree"]][node["id"]] = node
    return trees


def forest_trees(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[Tree]:
    """Extract a random forest's trees, scaled so that their predictions sum to the probability of label 1."""
    negative = "nodeData.impurityStats[0]"
    positive = "get(nodeData.impurityStats, 1)"
    probability_sql = f"coalesce(try_divide({positive}, {negative} + {positive}), 0)"
    trees = _nodes_by_tree(
        spark.read.parquet(f"{_saved(spark, model)}/data"), probability_sql
    )
    return [
        Tree.from_nodes(trees[tree_id], 1 / len(trees)) for tree_id in sorted(trees)
    ]


def to_vectorized_forest(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Forest:
    """Convert an MLlib random forest to a ``Forest`` for vectorized batch scoring."""
    trees = _nodes_by_tree(
        spark.read.parquet(f"{_saved(spark, model)}/data"), "nodeData.impurityStats"
    )
    return Forest.from_nodes([trees[tree_id] for tree_id in sorted(trees)])


class SavedBooster:
    """An MLlib GBT model saved in ``folder``. Its size depends on tree count and depth, not on data volume."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> "SavedBooster":
        return cls(spark, _saved(spark, model))

    def _table(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{name}")

    def trees(self) -> list[Tree]:
        """Return the trees in boosting order, with values in log-odds."""
        trees = _nodes_by_tree(self._table("data"), "nodeData.prediction")
        weights = (
            self._table("treesMetadata")
            .toDF("tree", "metadata", "weight")
            .drop("metadata")
        )
        # MLlib's weighted tree predictions sum to half the log-odds.
        return [
            Tree.from_nodes(trees[tree_id], 2 * weight)
            for tree_id, weight in sorted(weights.collect())
        ]

    def first_rounds(self, n_rounds: int) -> GBTClassificationModel:
        """Return the model truncated to ``n_rounds``. Boosting never changes earlier trees, so no refit is needed."""
        metadata = json.loads(
            self._spark.read.text(f"{self._folder}/metadata").first()[0]
        )
        if not 1 <= n_rounds <= metadata["numTrees"]:
            raise ValueError(
                f"the model has {metadata['numTrees']} rounds, not {n_rounds}"
            )
        metadata["numTrees"] = metadata["paramMap"]["maxIter"] = n_rounds
        model_dir = new_scratch_path(self._spark, "model")
        self._spark.range(1, numPartitions=1).select(
            lit(json.dumps(metadata))
        ).write.text(f"{model_dir}/metadata")
        for name in ("data", "treesMetadata"):
            df = self._table(name)
            df.where(df[0] < n_rounds).write.parquet(f"{model_dir}/{name}")
        return GBTClassificationModel.load(model_dir)
