"""Jobs that split, label and summarise the forecast table before training."""

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.labels import wet_label
from panelcast.models import preparation
from panelcast.models.preparation import Preparation
from panelcast.models.settings import TERCILES, WET_DRY
from panelcast.operators import metrics, quantiles, splitting
from panelcast.operators.cleaning import mask_missing
from panelcast.queries.inputs import (
    build_feed_table,
    read_observations,
    materialize_feed_table,
)
from panelcast.runtime import materialize


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the forecast table into 70% train and 30% test."""
    df = build_feed_table(spark, data_dir).select("obs_id", "stn", "obs_date", "rh")
    return splitting.with_random_split(df)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a 70/30 split by station and date, reproducible in any tool and stable as data grows."""
    split_df = splitting.with_keyed_split(build_feed_table(spark, data_dir))
    return split_df.select("obs_id", "stn", "obs_date", "bucket", "split")


def label_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each observation dry (0) or wet (1), or null if its precipitation is missing."""
    df = mask_missing(read_observations(spark, data_dir))
    return df.select("obs_id", "stn", "obs_date", "rh", wet_label().alias("label"))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dry and wet rows in the forecast table."""
    return metrics.class_counts(
        build_feed_table(spark, data_dir).withColumn("label", wet_label())
    )


def label_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each forecast table row with a severity class based on precipitation terciles."""
    df = materialize(build_feed_table(spark, data_dir).select("obs_id", "rh"))
    fitted_prep = _fit_terciles(df, features=["rh"])
    return fitted_prep.with_label(df).select(
        "obs_id", "rh", _cuts_column(fitted_prep), "label"
    )


def select_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the forecast table's feature columns by name."""
    table = build_feed_table(spark, data_dir)
    return table.select("obs_id", *preparation.feature_columns(table))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each row's lagged measures into a feature array, in column order."""
    assembled_df = preparation.assemble_features(build_feed_table(spark, data_dir))
    return assembled_df.select("obs_id", "features", "rh")


def prepare_features_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features and labels for both splits, fitting class thresholds on training data only."""
    split_df = splitting.with_random_split(materialize_feed_table(spark, data_dir))
    fitted_prep = _fit_terciles(splitting.get_train_test_sets(split_df)[0])
    features = vector_to_array(F.col("features")).alias("features")
    return fitted_prep.transform(split_df).select(
        "obs_id", "split", "rh", features, _cuts_column(fitted_prep), "label"
    )


def label_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact thresholds and class sizes for two to five classes."""
    return quantiles.class_balance(build_feed_table(spark, data_dir))


def station_quantile_cuts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate precipitation terciles per station."""
    return quantiles.approx_terciles_by_group(
        build_feed_table(spark, data_dir), ["stn"]
    )


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the edges of 32 equal-frequency bins per feature, the resolution used by trees."""
    table = materialize_feed_table(spark, data_dir)
    return quantiles.approx_bin_edges(table, preparation.feature_columns(table))


def _fit_terciles(df: DataFrame, features: list[str] | None = None) -> Preparation:
    """Fit terciles, or use wet/dry for empty input, which has no quantiles and no rows to label."""
    return Preparation.fit(df, WET_DRY if df.isEmpty() else TERCILES, features)


def _cuts_column(fitted_prep: Preparation) -> Column:
    return F.lit(list(fitted_prep.cuts)).alias("cuts")
