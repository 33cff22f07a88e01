"""Model explainability: node listings, decision rules and feature importances of stored models."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.models.registry import ModelRegistry
from panelcast.models.trees import Ensemble, Tree


def feature_name(features: Sequence[str], index_col: str = "feature_no") -> Column:
    """Return the feature name at a zero-based index, or null if the index is out of range."""
    return F.get(F.lit(list(features)), index_col)


def majority_class(counts_col: str = "class_counts") -> Column:
    """Return the index of the largest class count, breaking ties by lowest index."""
    return F.expr(f"double(array_position({counts_col}, array_max({counts_col})) - 1)")


def list_nodes(registry: ModelRegistry) -> DataFrame:
    """Return all nodes with feature names, nulling columns that do not apply to the node type."""
    is_split = F.col("left_no") >= 0
    split_cols = ("left_no", "right_no", "threshold", "gain")
    return registry.nodes.withColumns(
        {
            **{name: F.when(is_split, F.col(name)) for name in split_cols},
            "feature": feature_name(registry.features),
            "leaf_value": F.when(
                ~is_split & (F.col("kind") == "boosted"), F.col("leaf_value")
            ),
            "prediction": majority_class(),
        }
    )


def feature_importance(registry: ModelRegistry) -> DataFrame:
    """Compute the impurity-based importance and rank of each feature in each model.

    Impurity decreases are normalized per tree, summed per feature, then normalized to sum to 1 per
    model. All importances are 0 for a model with no splits.
    """
    by_tree = Window.partitionBy("model_id", "tree_no")
    by_model = Window.partitionBy("model_id")
    zero_fill_df = registry.model_ids().select(
        "model_id",
        F.lit(0).alias("tree_no"),
        F.explode(F.lit(list(range(len(registry.features))))).alias("feature_no"),
        F.lit(0.0).alias("removed"),
    )
    return (
        registry.nodes.where("left_no >= 0")
        .selectExpr("model_id", "tree_no", "feature_no", "gain * n_rows AS removed")
        .unionByName(zero_fill_df)
        .groupBy("model_id", "tree_no", "feature_no")
        .agg(F.sum("removed").alias("removed"))
        .withColumn("score", F.try_divide("removed", F.sum("removed").over(by_tree)))
        .groupBy("model_id", feature_name(registry.features).alias("feature"))
        # Sum as decimals so that features with equal scores tie regardless of row order.
        .agg(F.expr("double(sum(cast(score AS decimal(28, 24)))) AS score"))
        .withColumn(
            "importance",
            F.zeroifnull(F.try_divide("score", F.sum("score").over(by_model))),
        )
        .withColumn(
            "rank",
            F.row_number().over(by_model.orderBy(F.desc("importance"), "feature")),
        )
        .drop("score")
    )


def leaf_rules(registry: ModelRegistry) -> DataFrame:
    """Return one row per leaf of every tree and forest, with its depth, rule and predicted class.

    `leaf_no` numbers leaves left to right. `class_counts` holds the training row count per class.
    """
    features = registry.features
    schema = pa.schema(
        {
            "model_id": pa.int64(),
            "tree_no": pa.int32(),
            "node_no": pa.int32(),
            "leaf_no": pa.int32(),
            "depth": pa.int32(),
            "rule": pa.string(),
            "prediction": pa.float64(),
            "class_counts": pa.list_(pa.int64()),
        }
    )

    def extract_tree_rules(table: pa.Table) -> pa.Table:
        nodes = table.to_pylist()
        rules = Tree.from_nodes(nodes).leaf_rules(features)
        return pa.Table.from_pylist([nodes[0] | rule for rule in rules], schema)

    return (
        registry.of_kind("tree", "forest")
        .nodes.groupBy("model_id", "tree_no")
        .applyInArrow(extract_tree_rules, from_arrow_schema(schema))
    )


def rule_coverage(registry: ModelRegistry, table: DataFrame) -> DataFrame:
    """Return `leaf_rules` plus `reached_rows`, the number of rows in `table` matching each rule."""

    def count_rows_per_leaf(
        model: Ensemble, batch: pa.RecordBatch, matrix: np.ndarray
    ) -> dict:
        trees = model.trees
        counts = [
            np.bincount(tree.route(matrix), minlength=len(tree.right)) for tree in trees
        ]
        columns = {
            "tree_no": np.repeat(
                np.arange(len(trees), dtype=np.int32), list(map(len, counts))
            ),
            "node_no": np.concatenate([tree.node_no for tree in trees]).astype(
                np.int32
            ),
            "reached_rows": np.concatenate(counts),
        }
        return {
            name: values[columns["reached_rows"] > 0]
            for name, values in columns.items()
        }

    leaf_keys = ["model_id", "tree_no", "node_no"]
    leaf_counts_df = (
        registry.of_kind("tree", "forest")
        .apply(
            table,
            [],
            count_rows_per_leaf,
            "tree_no int, node_no int, reached_rows bigint",
        )
        .groupBy(*leaf_keys)
        .agg(F.sum("reached_rows").alias("reached_rows"))
    )
    return (
        leaf_rules(registry)
        .join(leaf_counts_df, leaf_keys, "left")
        .fillna({"reached_rows": 0})
    )
