"""Jobs that apply and explain the models stored in `tree_models` and `tree_nodes`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models import explain, scoring
from panelcast.models.forecaster import Forecaster
from panelcast.models.publishing import publish
from panelcast.models.registry import ModelRegistry
from panelcast.models.settings import DEFAULT_CLASSES, DEFAULT_SETTINGS, KINDS
from panelcast.queries.inputs import (
    build_feed_table,
    read_observations,
    materialize_feed_table,
)
from panelcast.runtime import run_in_parallel, new_output_path, write_and_read
from panelcast.sources.tables import read_table, table_path


def score_stored_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast table with every stored tree and forest, and write the predictions."""
    models = ModelRegistry.read(spark, data_dir).of_kind("tree", "forest")
    predictions_df = scoring.score_table(
        models, build_feed_table(spark, data_dir)
    ).select("model_id", "obs_id", "label", "probability", "prediction")
    return write_and_read(predictions_df, new_output_path(spark, "forest-predictions"))


def score_stored_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the forecast table with every stored boosted model, and write the predictions."""
    models = ModelRegistry.read(spark, data_dir).of_kind("boosted")
    predictions_df = scoring.score_table(
        models, build_feed_table(spark, data_dir)
    ).selectExpr(
        "model_id",
        "obs_id",
        "label",
        "margin",
        "probability[1] AS probability",
        "prediction",
    )
    return write_and_read(predictions_df, new_output_path(spark, "boosted-predictions"))


def next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each station's next-day class from its latest observation with every stored model."""
    models = ModelRegistry.read(spark, data_dir)
    return scoring.forecast_next_day(models, read_observations(spark, data_dir))


def verify_issued_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a log comparing each issued forecast with its day's final observation."""
    models = ModelRegistry.read(spark, data_dir)
    verified_df = scoring.verify_forecasts(models, read_observations(spark, data_dir))
    return write_and_read(verified_df, new_output_path(spark, "verified-forecasts"))


def publish_trained_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three models, publish them to a copy of the registry, and score the forecast table."""
    table = materialize_feed_table(spark, data_dir)
    registry_path = new_output_path(spark, "models")
    for name in ("tree_models", "tree_nodes"):
        read_table(spark, data_dir, name).write.parquet(table_path(registry_path, name))

    def fit(kind: str) -> Forecaster:
        return Forecaster.fit(table, DEFAULT_SETTINGS[kind], DEFAULT_CLASSES[kind])

    fitted_models = dict(zip(KINDS, run_in_parallel(spark, fit, KINDS)))
    for _ in range(2):
        published_df = publish(fitted_models, registry_path)
    model_count = F.lit(read_table(spark, registry_path, "tree_models").count()).cast(
        "bigint"
    )
    prediction_cols = ("cuts", "label", "probability", "prediction")
    models = ModelRegistry.read(spark, registry_path).only(published_df)
    return (
        scoring.score_table(models, table, ["obs_id", "rh"])
        .join(F.broadcast(published_df), "model_id")
        .select(
            "kind",
            "obs_id",
            "model_id",
            "rh",
            *prediction_cols,
            model_count.alias("stored_models")
        )
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 12 features by impurity-based importance for each stored model."""
    return explain.feature_importance(ModelRegistry.read(spark, data_dir))


def tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decision rule and row coverage of each leaf in the stored trees and forests."""
    rules_df = explain.rule_coverage(
        ModelRegistry.read(spark, data_dir), build_feed_table(spark, data_dir)
    )
    return rules_df.drop("leaf_no", "class_counts")


def stored_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute evaluation metrics for each stored model by observation year."""
    return scoring.yearly_metrics(
        ModelRegistry.read(spark, data_dir), build_feed_table(spark, data_dir)
    )


def boosting_round_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored boosted model's loss and accuracy by round, and its stopping point."""
    return scoring.boosting_curve(
        ModelRegistry.read(spark, data_dir), build_feed_table(spark, data_dir)
    )


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored forest's accuracy by number of trees."""
    return scoring.forest_curve(
        ModelRegistry.read(spark, data_dir), build_feed_table(spark, data_dir)
    )
