"""Train, apply and save an MLlib tree model together with its preprocessing configuration."""

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.files import Files
from panelcast.models.conversion import as_classifier
from panelcast.models.evaluation import Confusion
from panelcast.models.fitting import (
    max_cached_rows,
    count_rows_per_partition,
    training_rows,
)
from panelcast.models.preparation import Preparation
from panelcast.models.registry import ModelRegistry
from panelcast.models.settings import TERCILES, TREE, Classes, ModelSettings
from panelcast.models.shared_growth import grow_ensembles
from panelcast.models.trees import Ensemble
from panelcast.operators.splitting import DEFAULT_SEED, TEST, TRAIN
from panelcast.runtime import scratch_path, create_small_dataframe, new_temp_path
from panelcast.schema import TARGET

_MODEL_CLASSES = {
    "tree": DecisionTreeClassificationModel,
    "forest": RandomForestClassificationModel,
    "boosted": GBTClassificationModel,
}

# Schema of MLlib's saved nodes. MLlib has no other public way to list nodes from Python.
_SAVED_NODE_SCHEMA = (
    "id int, prediction double, impurityStats array<double>, rawCount bigint, gain double, "
    "leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>>"
)


def estimator(settings: ModelSettings, seed: int) -> Estimator:
    """Build the MLlib estimator for `settings`. Ensembles consider all features at each split."""
    params = {
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInfoGain": settings.min_info_gain,
        "minInstancesPerNode": settings.min_child_rows,
        "seed": seed,
    }
    if settings.kind == "tree":
        return DecisionTreeClassifier(impurity=settings.impurity, **params)
    params |= {"subsamplingRate": settings.sample_rate, "featureSubsetStrategy": "all"}
    if settings.kind == "forest":
        return RandomForestClassifier(
            impurity=settings.impurity, numTrees=settings.num_trees, **params
        )
    return GBTClassifier(
        maxIter=settings.num_trees, stepSize=settings.step_size, **params
    )


def _to_snake_case(param: str) -> str:
    if param == "minInstancesPerNode":
        return "min_child_rows"
    return re.sub("(?<=[a-z])(?=[A-Z])", "_", param).lower()


@dataclass(frozen=True)
class Forecaster:
    """A fitted classifier with the cut points and feature order used to train it."""

    spark: SparkSession
    preparation: Preparation
    settings: ModelSettings
    classifier: Model

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        settings: ModelSettings = TREE,
        classes: Classes = TERCILES,
        features: Sequence[str] | None = None,
        target: str = TARGET,
        seed: int = DEFAULT_SEED,
    ) -> "Forecaster":
        """Fit the cut points and the model on a forecast table, which should be cheap to rescan."""
        settings.check_class_count(classes.num_classes)
        preparation = Preparation.fit(train_df, classes, features, target)
        return cls.fit_with(train_df, settings, preparation, seed)

    @classmethod
    def fit_with(
        cls,
        train_df: DataFrame,
        settings: ModelSettings,
        preparation: Preparation,
        seed: int = DEFAULT_SEED,
    ) -> "Forecaster":
        """Fit the model using an existing `preparation`, which several models can share.

        A tree or forest whose input is too large to cache is trained from aggregated counts, using
        the same split criteria.
        """
        settings.check_class_count(preparation.n_labels)
        spark = train_df.sparkSession
        learner = estimator(settings, seed)
        sizes = count_rows_per_partition(train_df)
        if settings.kind != "boosted" and sum(sizes) > max_cached_rows(spark):
            (ensemble,) = grow_ensembles(train_df, [settings], preparation, seed)
            classifier = as_classifier(spark, ensemble, learner, preparation)
        else:
            with training_rows(
                train_df, [*preparation.features, preparation.target], sizes
            ) as df:
                classifier = learner.fit(preparation.transform(df, bounded=True))
        return cls(spark, preparation, settings, classifier)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add per-class `probability`, `prediction` and, if the target is present, `label`.

        A single tree also adds `leaf_no`, numbered left to right. A boosted model adds `margin`.
        """
        kind = self.settings.kind
        scored_df = self.classifier.transform(
            self.preparation.transform(df, bounded=True),
            {self.classifier.leafCol: "leaf_no"} if kind == "tree" else None,
        )
        columns = {"probability": vector_to_array(F.col("probability"))}
        if kind == "tree":
            columns["leaf_no"] = F.col("leaf_no").cast("int")
        elif kind == "boosted":
            columns["margin"] = vector_to_array(F.col("rawPrediction"))[1]
        return scored_df.withColumns(columns).drop("features", "rawPrediction")

    def classify(self, df: DataFrame) -> DataFrame:
        """Add only `prediction` and `label`, as a faster alternative to `predict`."""
        overrides = {
            self.classifier.rawPredictionCol: "",
            self.classifier.probabilityCol: "",
        }
        prepared_df = self.preparation.transform(df, bounded=True)
        return self.classifier.transform(prepared_df, overrides).drop("features")

    def evaluate(self, df: DataFrame) -> Confusion:
        return Confusion.of(self.classify(df), self.preparation.n_labels)

    def evaluate_splits(self, df: DataFrame) -> dict[str, Confusion]:
        """Compute the train and test confusion matrices in one pass, using the `split` column."""
        return Confusion.per_split(
            self.classify(df), (TRAIN, TEST), self.preparation.n_labels
        )

    @property
    def importances(self) -> list[float]:
        """Impurity-based importances in feature order. They sum to 1, or to 0 without a split."""
        return self.classifier.featureImportances.toArray().tolist()

    def importance_table(self) -> DataFrame:
        """Rank the features by descending importance, breaking ties by name."""
        importance = dict(zip(self.preparation.features, self.importances))
        ranked = sorted(importance, key=lambda feature: (-importance[feature], feature))
        return create_small_dataframe(
            self.spark,
            (
                {"feature": feature, "importance": importance[feature], "rank": rank}
                for rank, feature in enumerate(ranked, start=1)
            ),
            "feature string, importance double, rank int",
        )

    def parameter_table(self) -> DataFrame:
        """Return the model's MLlib parameters, including defaults, with snake_case names."""
        param_map = self.classifier.extractParamMap()
        values = {
            _to_snake_case(param.name): value for param, value in param_map.items()
        }
        rows = ({"param": name, "value": str(values[name])} for name in sorted(values))
        return create_small_dataframe(self.spark, rows, "param string, value string")

    def rule_table(self) -> DataFrame:
        """Return the rule, predicted class and training row count of each tree or forest leaf."""
        if self.settings.kind == "boosted":
            raise ValueError("the leaves of boosted trees hold margins, not classes")
        return create_small_dataframe(
            self.spark,
            (
                {"tree_no": tree_no, **rule}
                for tree_no, tree in enumerate(self.ensemble().trees)
                for rule in tree.leaf_rules(self.preparation.features)
            ),
            "tree_no int, leaf_no int, rule string, prediction double, n_rows bigint",
        )

    def ensemble(self) -> Ensemble:
        """Convert the classifier to an array-backed `Ensemble`."""
        with scratch_path(self.spark) as path:
            self.classifier.save(path)
            nodes = self._registry(path, model_id=0).nodes.toArrow()
        return Ensemble.all_from(nodes)[0]

    def registry(self, model_id: int = 0) -> ModelRegistry:
        """Return the model as a registry to explain or publish, valid until application exit."""
        return self.save(new_temp_path(self.spark), model_id)

    def save(self, path: str, model_id: int = 0) -> ModelRegistry:
        """Save the model to a new directory and return it as a `ModelRegistry`.

        The metadata file is written last, so its presence marks a complete save.
        """
        self.classifier.save(f"{path}/classifier")
        metadata = {
            "preparation": asdict(self.preparation),
            "settings": asdict(self.settings),
        }
        Files(self.spark).publish_text(
            f"{path}/forecaster.json", json.dumps(metadata, indent=2)
        )
        return self._registry(f"{path}/classifier", model_id)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        metadata = json.loads(Files(spark).read_text(f"{path}/forecaster.json"))
        config = metadata["preparation"]
        preparation = Preparation(
            tuple(config["features"]), tuple(config["cuts"]), config["target"]
        )
        settings = ModelSettings(**metadata["settings"])
        classifier = _MODEL_CLASSES[settings.kind].load(f"{path}/classifier")
        return cls(spark, preparation, settings, classifier)

    def _registry(self, model_path: str, model_id: int) -> ModelRegistry:
        kind = self.settings.kind
        reader = self.spark.read
        if kind == "tree":
            saved_df = reader.schema(_SAVED_NODE_SCHEMA).parquet(f"{model_path}/data")
            saved_df = saved_df.selectExpr("0 AS treeID", "*")
        else:
            reader = reader.schema(f"treeID int, nodeData struct<{_SAVED_NODE_SCHEMA}>")
            saved_df = reader.parquet(f"{model_path}/data").select(
                "treeID", "nodeData.*"
            )
        is_boosted = kind == "boosted"
        nodes = saved_df.selectExpr(
            f"bigint({model_id:d}) AS model_id",
            "treeID AS tree_no",
            "id AS node_no",
            "leftChild AS left_no",
            "rightChild AS right_no",
            "split.featureIndex AS feature_no",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
            "if(leftChild < 0, 0D, gain) AS gain",
            "rawCount AS n_rows",
            f"cast(if({is_boosted}, array(), impurityStats) AS array<bigint>) AS class_counts",
            f"if({is_boosted} AND leftChild < 0, prediction, 0D) AS leaf_value",
        )
        weights = [1.0] if kind == "tree" else self.classifier.treeWeights
        metadata_cols = {
            "kind": F.lit(kind),
            "cuts": F.lit([float(cut) for cut in self.preparation.cuts]),
            "weight": F.get(F.lit(weights), "tree_no"),
        }
        return ModelRegistry(
            nodes.withColumns(metadata_cols), self.preparation.features
        )
