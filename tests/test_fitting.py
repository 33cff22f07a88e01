"""Tests for memory limits during model fitting. All test data is synthetic."""

import time

import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F

from panelcast.models.fitting import TASK_ROWS_SETTING
from panelcast.models.forecaster import Forecaster
from panelcast.models.settings import KINDS, WET_DRY, ModelSettings
from panelcast.queries import stored_models, training


@pytest.fixture
def task_rows(spark):
    spark.conf.set(TASK_ROWS_SETTING, "100")
    yield 100
    spark.conf.unset(TASK_ROWS_SETTING)


def make_training_df(spark, n_rows):
    return spark.range(0, n_rows, numPartitions=1).selectExpr(
        "id AS stn",
        "DATE'2020-01-01' AS obs_date",
        "double(id) AS lag_rh",
        "double(id % 2) AS rh",
    )


@pytest.mark.parametrize("kind", KINDS)
def test_estimator_gets_each_row_once_in_bounded_partitions(
    spark, task_rows, monkeypatch, kind
):
    partitions, original_fit = [], JavaEstimator._fit

    def spy_fit(estimator, df):
        grouped = df.withColumn("task", F.spark_partition_id()).groupBy("task")
        partitions.extend(
            values for _, values in grouped.agg(F.collect_list("lag_rh")).collect()
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    train_df = make_training_df(spark, 350)
    original_conf = dict(spark.conf.getAll)
    model = Forecaster.fit(
        train_df, ModelSettings(kind, max_depth=1, num_trees=2), WET_DRY
    )
    assert max(map(len, partitions)) <= task_rows and sorted(
        sum(partitions, [])
    ) == list(range(350))
    assert model.evaluate(train_df).n_rows == 350 and spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "job",
    [
        stored_models.publish_trained_model,
        training.predict_boosted_trees,
        training.fit_random_forest,
        training.train_save_and_score,
        training.predict_random_forest,
    ],
)
def test_job_limits_training_partition_size(
    spark, awkward_dir, task_rows, monkeypatch, job
):
    partition_sizes = []

    def record_sizes_and_abort(_, df):
        counts_df = (
            df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in counts_df.collect())
        raise InterruptedError

    monkeypatch.setattr(JavaEstimator, "_fit", record_sizes_and_abort)
    with pytest.raises(InterruptedError):
        job(spark, awkward_dir)
    assert max(partition_sizes) <= task_rows < sum(partition_sizes)
