"""Predictions and evaluation curves for stored models. Each job makes one pass over the data."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.missing import all_not_null
from panelcast.models.registry import ModelRegistry
from panelcast.models.trees import Ensemble
from panelcast.operators.cleaning import clean_observations
from panelcast.operators.lagging import as_next_day_features
from panelcast.operators.metrics import weighted_metrics
from panelcast.operators.skew import join_lookup
from panelcast.operators.versions import newest_per_key
from panelcast.runtime import materialize
from panelcast.schema import KEYS, MEASURES, TARGET


def score_table(
    registry: ModelRegistry, table: DataFrame, keep: Sequence[str] = ("obs_id",)
) -> DataFrame:
    """Return one row per model and input row, with the `keep` columns and the model's prediction.

    `probability` has one entry per class and `confidence` is the predicted class's probability.
    `margin` is null unless the model is boosted, and `label` is null if the table has no target.
    Features must have no missing values, as in a forecast table.
    """
    target_cols = [TARGET] if TARGET in table.columns else []
    keep_ddl = [f"`{name}` {dtype}" for name, dtype in table.select(*keep).dtypes]
    score_ddl = (
        "label double, margin double, probability array<double>, prediction double"
    )

    def score_batch(model: Ensemble, batch: pa.RecordBatch, matrix: np.ndarray) -> dict:
        score = model.score(matrix)
        probabilities = model.probabilities(score)
        offsets = np.arange(len(batch) + 1, dtype=np.int32) * len(probabilities)
        nulls = pa.nulls(len(batch), pa.float64())
        return {
            **{name: batch.column(name) for name in keep},
            "label": (
                model.labels(batch.column(TARGET)).astype(float)
                if target_cols
                else nulls
            ),
            "margin": score if model.boosted else nulls,
            "probability": pa.ListArray.from_arrays(offsets, probabilities.T.ravel()),
            "prediction": model.predictions(score).astype(float),
        }

    scored_df = registry.apply(
        table, [*keep, *target_cols], score_batch, ", ".join([*keep_ddl, score_ddl])
    )
    return scored_df.withColumn("confidence", F.expr("probability[int(prediction)]"))


def forecast_observations(
    registry: ModelRegistry, observations: DataFrame
) -> DataFrame:
    """Return each model's next-day forecast for every complete observation."""
    complete_df = clean_observations(observations).filter(all_not_null(MEASURES))
    keep = ["obs_id", "stn", "forecast_date"]
    scored_df = score_table(registry, as_next_day_features(complete_df), keep)
    return scored_df.select("model_id", *keep, "prediction", "confidence")


def forecast_next_day(registry: ModelRegistry, observations: DataFrame) -> DataFrame:
    """Return each model's next-day forecast from the latest observation per station.

    If that observation is incomplete, the forecast is null, with no fallback to an older one.
    """
    cleaned_df = clean_observations(observations).select("obs_id", *KEYS, *MEASURES)
    latest_df = newest_per_key(cleaned_df, ["stn"], ["obs_date", "obs_id"])
    keep = ["stn", "obs_id", "forecast_date"]
    features_df = as_next_day_features(
        latest_df.withColumn("complete", all_not_null(MEASURES))
    )
    return score_table(registry, features_df, [*keep, "complete"]).selectExpr(
        "model_id",
        *keep,
        "if(complete, prediction, NULL) AS prediction",
        "if(complete, confidence, NULL) AS confidence",
    )


def verify_forecasts(registry: ModelRegistry, observations: DataFrame) -> DataFrame:
    """Compare the forecasts from `forecast_observations` against the ground truth.

    Ground truth is the station's latest report for the exact forecast date, by `received_at` then
    `obs_id`. `outcome` is `unobserved` if there is no report, `missing_rh` if it has no usable
    precipitation, and otherwise `right` or `wrong`. Ground truth is joined before scoring fans out
    to one row per model.
    """
    cleaned_df = clean_observations(observations)
    reports_df = cleaned_df.select(*KEYS, "received_at", "obs_id", TARGET)
    actuals_df = newest_per_key(reports_df, KEYS, ["received_at", "obs_id"]).selectExpr(
        "stn", "obs_date AS forecast_date", "obs_id AS truth_obs_id", TARGET
    )
    features_df = as_next_day_features(cleaned_df.filter(all_not_null(MEASURES)))
    joined_df = join_lookup(
        features_df, materialize(actuals_df), ["stn", "forecast_date"], "left"
    )
    outcome = (
        F.when(F.isnull("truth_obs_id"), "unobserved")
        .when(F.isnull(TARGET), f"missing_{TARGET}")
        .when(F.col("prediction") == F.col("label"), "right")
        .otherwise("wrong")
    )
    forecast_cols = ["obs_id", "stn", "forecast_date"]
    return score_table(
        registry, joined_df, [*forecast_cols, "truth_obs_id", TARGET]
    ).select(
        "model_id",
        *forecast_cols,
        "prediction",
        "truth_obs_id",
        F.when(F.isnotnull(TARGET), F.col("label")).alias("label"),
        outcome.alias("outcome"),
    )


def yearly_metrics(registry: ModelRegistry, table: DataFrame) -> DataFrame:
    """Compute metrics per model and year of a forecast table, using each model's cut points."""

    def count_outcomes(
        model: Ensemble, batch: pa.RecordBatch, matrix: np.ndarray
    ) -> dict:
        years, year_idx = np.unique(
            np.asarray(batch.column("obs_year")), return_inverse=True
        )
        shape = (len(years), len(model.cuts) + 1, len(model.cuts) + 1)
        predictions = model.predictions(model.score(matrix))
        confusion_idx = (year_idx, model.labels(batch.column(TARGET)), predictions)
        counts = np.bincount(np.ravel_multi_index(confusion_idx, shape))
        year_idx, label, prediction = np.unravel_index(np.flatnonzero(counts), shape)
        return {
            "obs_year": years[year_idx],
            "label": label,
            "prediction": prediction,
            "n_rows": counts[counts > 0],
        }

    partial_counts_df = registry.apply(
        table.withColumn("obs_year", F.year("obs_date")),
        ["obs_year", TARGET],
        count_outcomes,
        "obs_year int, label bigint, prediction bigint, n_rows bigint",
    )
    return weighted_metrics(partial_counts_df, ["model_id", "obs_year"])


def boosting_curve(registry: ModelRegistry, table: DataFrame) -> DataFrame:
    """Compute each boosted model's log loss and accuracy per round, flagging the lowest loss."""

    def aggregate_batch(
        model: Ensemble, batch: pa.RecordBatch, matrix: np.ndarray
    ) -> dict:
        is_positive = model.labels(batch.column(TARGET)) > 0
        margin_scale = np.where(is_positive, -2.0, 2.0)
        loss, correct = [], []
        for margin in model.growing_scores(matrix):
            loss.append(np.logaddexp(0.0, margin_scale * margin).sum())
            correct.append(np.count_nonzero((margin > 0) == is_positive))
        return {
            **_ensemble_size_columns(model, batch),
            "loss": loss,
            "correct": correct,
        }

    partial_sums_df = registry.of_kind("boosted").apply(
        table,
        [TARGET],
        aggregate_batch,
        "n_trees int, n_rows bigint, loss double, correct bigint",
    )
    by_loss = Window.partitionBy("model_id").orderBy("log_loss", "n_rounds")
    return (
        partial_sums_df.groupBy("model_id", F.col("n_trees").alias("n_rounds"))
        .agg(
            F.expr("sum(loss) / sum(n_rows) AS log_loss"),
            F.expr("sum(correct) / sum(n_rows) AS accuracy"),
        )
        .withColumn("is_best", F.row_number().over(by_loss) == 1)
    )


def forest_curve(registry: ModelRegistry, table: DataFrame) -> DataFrame:
    """Compute accuracy and agreement with the full forest for each forest's first n trees."""

    def aggregate_batch(
        model: Ensemble, batch: pa.RecordBatch, matrix: np.ndarray
    ) -> dict:
        predictions = np.stack(
            [model.predictions(score) for score in model.growing_scores(matrix)]
        )
        return {
            **_ensemble_size_columns(model, batch),
            "correct": np.count_nonzero(
                predictions == model.labels(batch.column(TARGET)), axis=1
            ),
            "agreeing": np.count_nonzero(predictions == predictions[-1], axis=1),
        }

    partial_sums_df = registry.of_kind("forest").apply(
        table,
        [TARGET],
        aggregate_batch,
        "n_trees int, n_rows bigint, correct bigint, agreeing bigint",
    )
    return partial_sums_df.groupBy("model_id", "n_trees").agg(
        F.expr("sum(correct) / sum(n_rows) AS accuracy"),
        F.expr("sum(agreeing) / sum(n_rows) AS agreement"),
    )


def _ensemble_size_columns(model: Ensemble, batch: pa.RecordBatch) -> dict:
    """Return `n_trees` and `n_rows` for a batch's partial sums, with one row per ensemble size."""
    n_trees = np.arange(1, len(model.trees) + 1, dtype=np.int32)
    return {"n_trees": n_trees, "n_rows": np.full(len(n_trees), len(batch))}
