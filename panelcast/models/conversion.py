"""Convert fitted trees to a standard MLlib model that supports prediction, saving and loading.

MLlib has no public API for building a model from nodes, other than loading it from a directory.
"""

import json
from collections.abc import Iterator
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import SparkSession

from panelcast.files import Files
from panelcast.models.preparation import Preparation
from panelcast.models.shared_growth import impurity
from panelcast.models.trees import Ensemble, Tree
from panelcast.runtime import scratch_path, create_small_dataframe

_NODE_SCHEMA = (
    "id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint, "
    "gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>"
)
_TREE_SCHEMA = "treeID int, metadata string, weights double"


def as_classifier(
    spark: SparkSession,
    ensemble: Ensemble,
    estimator: Estimator,
    preparation: Preparation,
) -> Model:
    """Build the model a tree or forest `estimator` would return if it had fitted these trees."""
    is_forest = estimator.hasParam("numTrees")
    model_class = (
        RandomForestClassificationModel
        if is_forest
        else DecisionTreeClassificationModel
    )
    estimator_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }

    def build_metadata(cls: type, uid: str) -> str:
        params = {
            name: value
            for name, value in estimator_params.items()
            if hasattr(cls, name)
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.classification.{cls.__name__}",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": uid,
                "paramMap": {
                    name: value
                    for name, value in params.items()
                    if estimator.isSet(name)
                },
                "defaultParamMap": {},
                "numFeatures": len(preparation.features),
                "numClasses": preparation.n_labels,
                "numTrees": len(ensemble.trees),
            }
        )

    if is_forest:
        nodes, trees = [], []
        for tree_id, tree in enumerate(ensemble.trees):
            nodes += [
                {"treeID": tree_id, "nodeData": node}
                for node in _iter_pruned_nodes(tree, estimator)
            ]
            metadata = build_metadata(
                DecisionTreeClassificationModel, f"{estimator.uid}_{tree_id}"
            )
            trees.append(
                {"treeID": tree_id, "metadata": metadata, "weights": tree.weight}
            )
        tables = {
            "data": create_small_dataframe(
                spark, nodes, f"treeID int, nodeData struct<{_NODE_SCHEMA}>"
            ),
            "treesMetadata": create_small_dataframe(spark, trees, _TREE_SCHEMA),
        }
    else:
        tables = {
            "data": create_small_dataframe(
                spark, _iter_pruned_nodes(ensemble.trees[0], estimator), _NODE_SCHEMA
            )
        }
    with scratch_path(spark) as path:
        for name, df in tables.items():
            df.coalesce(1).write.parquet(f"{path}/{name}")
        Files(spark).publish_text(
            f"{path}/metadata/part-00000", build_metadata(model_class, estimator.uid)
        )
        return model_class.load(path)


def _iter_pruned_nodes(tree: Tree, estimator: Estimator) -> Iterator[dict[str, Any]]:
    """Yield node records in preorder, after merging sibling leaves that predict the same class."""
    node_map = tree.cut_back(estimator.getMaxDepth(), estimator.getMinInfoGain())
    retained = np.flatnonzero(node_map == np.arange(len(node_map)))
    leaves = set(node_map[tree.leaves])
    node_ids = {node: i for i, node in enumerate(retained)}
    for node in retained:
        counts = tree.class_counts[node]
        is_leaf = node in leaves
        yield {
            "id": node_ids[node],
            "prediction": float(counts.argmax()),
            "impurity": float(impurity(counts, estimator.getImpurity())),
            "impurityStats": counts.astype(float).tolist(),
            "rawCount": int(counts.sum()),
            "gain": -1.0 if is_leaf else float(tree.gain[node]),
            "leftChild": -1 if is_leaf else node_ids[node + 1],
            "rightChild": -1 if is_leaf else node_ids[tree.right[node]],
            "split": {
                "featureIndex": -1 if is_leaf else int(tree.feature_no[node]),
                "leftCategoriesOrThreshold": (
                    [] if is_leaf else [float(tree.threshold[node])]
                ),
                "numCategories": -1,
            },
        }
