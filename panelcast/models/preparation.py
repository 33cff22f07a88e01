"""Preprocess a forecast table into model input: a feature vector and a class label per row."""

import logging
import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.settings import TERCILES, Classes, FixedClasses
from panelcast.operators.quantiles import quantile_probabilities, sketched_quantiles
from panelcast.schema import LAG_PREFIX, TARGET

log = logging.getLogger(__name__)

# MLlib estimators reject infinite features and compute midpoints of values, so features are clipped
# to this magnitude. All learned thresholds lie within it, so clipping never alters a split outcome.
FEATURE_BOUND = 1e300


def feature_columns(df: DataFrame) -> tuple[str, ...]:
    """Return the lagged measure columns (non-date `lag_` columns) in schema order."""
    return tuple(
        name
        for name, dtype in df.dtypes
        if name.startswith(LAG_PREFIX)
        and "date" not in name
        and not dtype.startswith(("date", "timestamp"))
    )


def assemble_features(
    df: DataFrame, features: Sequence[str] | None = None
) -> DataFrame:
    """Add a `features` array of the given columns, defaulting to the lagged measures."""
    return df.withColumn("features", F.array(*_resolve_features(df, features)))


@dataclass(frozen=True)
class Preparation:
    """Feature order and class cut points, fitted once and applied unchanged to any DataFrame."""

    features: tuple[str, ...]
    cuts: tuple[float, ...]
    target: str = TARGET

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        classes: Classes = TERCILES,
        features: Sequence[str] | None = None,
        target: str = TARGET,
    ) -> "Preparation":
        features = _resolve_features(train_df, features)
        if isinstance(classes, FixedClasses):
            return cls(features, classes.cuts, target)
        return cls(
            features, _quantile_cuts(train_df, classes.num_classes, target), target
        )

    @property
    def n_labels(self) -> int:
        """The number of classes after deduplicating cut points, including empty classes."""
        return len(self.cuts) + 1

    @cached_property
    def _labeller(self) -> Bucketizer:
        return Bucketizer(
            splits=[-inf, *self.cuts, inf], inputCol=self.target, outputCol="label"
        )

    def with_label(self, df: DataFrame) -> DataFrame:
        """Set `label`. Its metadata holds the class count, which saves estimators a scan."""
        return self._labeller.transform(df.drop("label"))

    def with_vector(self, df: DataFrame, bounded: bool = False) -> DataFrame:
        """Set `features` as an ML vector, clipping magnitudes to `FEATURE_BOUND` if `bounded`."""
        exprs = [f"`{name}`" for name in self.features]
        if bounded:
            bound = FEATURE_BOUND
            exprs = [
                f"if(abs({col}) > {bound}, sign({col}) * {bound}, {col})"
                for col in exprs
            ]
        vector = array_to_vector(F.expr(f"array({', '.join(exprs)})"))
        metadata = {"ml_attr": {"num_attrs": len(self.features)}}
        return df.drop("features").select(
            "*", vector.alias("features", metadata=metadata)
        )

    def transform(self, df: DataFrame, bounded: bool = False) -> DataFrame:
        """Set `features` and, if the target column is present, `label`."""
        labelled_df = self.with_label(df) if self.target in df.columns else df
        return self.with_vector(labelled_df, bounded)


def _resolve_features(df: DataFrame, features: Sequence[str] | None) -> tuple[str, ...]:
    feature_cols = feature_columns(df) if features is None else tuple(features)
    if not feature_cols:
        raise ValueError(f"there are no feature columns among {df.columns}")
    return feature_cols


def _quantile_cuts(
    train_df: DataFrame, num_classes: int, target: str
) -> tuple[float, ...]:
    estimates = sketched_quantiles(
        train_df, target, [0.0, *quantile_probabilities(num_classes)]
    )
    if not estimates:
        raise ValueError("there are no training rows")
    min_value, *quantiles = estimates
    cuts = tuple(sorted({min(cut, sys.float_info.max) + 0.0 for cut in quantiles}))
    n_nonempty = len(cuts) + (cuts[0] > min_value)
    if n_nonempty < num_classes:
        log.warning(
            "cuts %s of %s fill only %d of %d classes",
            cuts,
            target,
            n_nonempty,
            num_classes,
        )
    return cuts
