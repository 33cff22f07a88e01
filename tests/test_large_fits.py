"""Tests for fitting trees and forests on data too large to cache. All test data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.wrapper import JavaEstimator
from pyspark.sql import functions as F

from panelcast.models import forecaster
from panelcast.models.fitting import CACHED_ROWS_SETTING
from panelcast.models.forecaster import Forecaster
from panelcast.models.preparation import Preparation
from panelcast.models.search import LARGE_SEARCH_SETTING
from panelcast.models.settings import FOREST, TREE
from panelcast.models.shared_growth import _cell_sums, grow_ensembles
from panelcast.models.trees import feature_matrix
from panelcast.queries import stored_models, training
from panelcast.queries.inputs import build_feed_table
from panelcast.runtime import materialize

PREPARATION = Preparation(("lag_pg", "lag_ug", "lag_ng"), cuts=(-1.0, 25.0, 40.0))
SMALL_FOREST = replace(FOREST, num_trees=3, max_depth=3)


@pytest.fixture(scope="module")
def table(spark):
    features_df = spark.range(0, 2_000, numPartitions=2).selectExpr(
        "id AS obs_id",
        "map('source', id) AS notes",
        "double(pmod(hash(id, 1), 20)) AS lag_pg",
        "double(pmod(hash(id, 2), 9)) AS lag_ug",
        "if(pmod(hash(id, 3), 4) = 0, double('inf'), 0D) AS lag_ng",
    )
    signal = "lag_pg + 2 * lag_ug + least(lag_ng, 9)"
    return materialize(
        features_df.selectExpr("*", f"{signal} + pmod(hash(obs_id, 5), 20) AS rh")
    )


@pytest.fixture
def cached_fits(spark, monkeypatch):
    """Treat every table as large and record the estimators that still cache their input."""
    estimator_names = []
    original_fit = JavaEstimator._fit

    def spy_fit(estimator, df):
        estimator_names.append(type(estimator).__name__)
        return original_fit(estimator, df)

    monkeypatch.setattr(JavaEstimator, "_fit", spy_fit)
    for conf_key in (CACHED_ROWS_SETTING, LARGE_SEARCH_SETTING):
        spark.conf.set(conf_key, "10")
    yield estimator_names
    for conf_key in (CACHED_ROWS_SETTING, LARGE_SEARCH_SETTING):
        spark.conf.unset(conf_key)


@pytest.mark.parametrize(
    "changed", [{}, {"impurity": "entropy"}, {"min_info_gain": 0.9}]
)
def test_uncached_tree_matches_cached_fit(spark, table, cached_fits, changed):
    uncached = Forecaster.fit_with(table, replace(TREE, **changed), PREPARATION)
    spark.conf.unset(CACHED_ROWS_SETTING)
    cached = Forecaster.fit_with(table, replace(TREE, **changed), PREPARATION)
    assert len(cached_fits) == 1
    assert sorted(uncached.registry().nodes.collect()) == [
        tuple(map(pytest.approx, node))
        for node in sorted(cached.registry().nodes.collect())
    ]
    assert uncached.importances == pytest.approx(cached.importances)
    assert uncached.parameter_table().collect() == cached.parameter_table().collect()
    assert uncached.predict(table).collect() == cached.predict(table).collect()


def test_uncached_forest_parameters_match_cached_fit(spark, table, cached_fits):
    uncached = Forecaster.fit_with(table, SMALL_FOREST, PREPARATION)
    spark.conf.unset(CACHED_ROWS_SETTING)
    cached = Forecaster.fit_with(table, SMALL_FOREST, PREPARATION)
    assert len(cached_fits) == 1
    assert uncached.parameter_table().collect() == cached.parameter_table().collect()


@pytest.mark.parametrize("column", ["rh", "lag_pg"])
def test_uncached_fit_rejects_missing_values(table, cached_fits, column):
    with_null_df = table.withColumn(column, F.when(F.col("obs_id") != 7, F.col(column)))
    with pytest.raises(Exception, match="must not be null or NaN"):
        Forecaster.fit_with(with_null_df, TREE, PREPARATION)


def test_deeper_trees_do_not_add_table_scans(spark, table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def measure_rows_read(max_depth):
        initial_count = rows_read.value
        df = table.drop("notes")
        settings = replace(TREE, max_depth=max_depth)
        grow_ensembles(
            df.mapInArrow(count_batch_rows, df.schema), [settings], PREPARATION, seed=1
        )
        return rows_read.value - initial_count

    assert measure_rows_read(3) == measure_rows_read(1) > 0


def test_large_searches_refit_best_candidates_without_caching(
    spark, awkward_dir, cached_fits
):
    rows = training.tuned_model_parameters(spark, awkward_dir).collect()
    assert cached_fits == []
    assert {(row.model, len(row.accuracies)) for row in rows} == {
        ("tree", 54),
        ("forest", 96),
    }
    assert all(row.candidate_id == np.argmax(row.accuracies) for row in rows)
    assert [row.value for row in rows if row.param == "max_bins"] == ["32", "32"]


@pytest.mark.parametrize("n_rows", [0, 1, 4_369, 50_000])
def test_batched_cell_sums_match_per_sample_bincounts(n_rows):
    rng = np.random.default_rng(0)
    cells = np.stack([np.zeros(n_rows, dtype=np.intp), rng.integers(0, 6, n_rows)])
    weights = rng.integers(0, 16, (9, n_rows), dtype=np.uint8)
    weights[::2] = 15
    expected = [[np.bincount(column, w, 6) for column in cells] for w in weights]
    assert np.array_equal(list(_cell_sums(cells, weights, 6)), expected)


def test_tuned_forest_ranks_features_without_caching(spark, awkward_dir, cached_fits):
    rows = training.tuned_forest_importance(spark, awkward_dir).collect()
    assert cached_fits == [] and [row.rank for row in rows] == list(range(1, 13))
    assert sum(row.importance for row in rows) == pytest.approx(1)


def test_millions_of_rows_are_not_cached_by_default(spark, monkeypatch):
    monkeypatch.setattr(
        JavaEstimator, "_fit", lambda *_: pytest.fail("the rows were cached")
    )
    df = spark.range(2_100_000).selectExpr("id", "id % 2D AS lag_rh", "id % 2D AS rh")
    model = Forecaster.fit_with(df, TREE, Preparation(("lag_rh",), cuts=(0.5,)))
    assert [leaf.n_rows for leaf in model.rule_table().collect()] == [1_050_000] * 2


def test_publish_job_caches_large_input_only_for_boosting(
    spark, awkward_dir, cached_fits
):
    scored_df = stored_models.publish_trained_model(spark, awkward_dir)
    assert cached_fits == ["GBTClassifier"]
    leaves_df = (
        scored_df.filter("kind = 'tree'")
        .groupBy("probability")
        .agg(F.collect_list("label"))
    )
    for probabilities, labels in leaves_df.collect():
        frequencies = [
            labels.count(label) / len(labels) for label in range(len(probabilities))
        ]
        assert probabilities == pytest.approx(frequencies)


def test_uncached_forest_has_complete_trees_and_full_size_samples(
    spark, awkward_dir, cached_fits
):
    nodes = training.fit_random_forest(spark, awkward_dir).collect()
    counts = {
        (node.tree_no, node.node_no): np.array(node.class_counts) for node in nodes
    }
    n_rows = build_feed_table(spark, awkward_dir).count()
    assert cached_fits == [] and len(nodes) > 20
    for tree_no in range(20):
        assert abs(counts[tree_no, 0].sum() - 0.75 * n_rows) <= 5 * n_rows**0.5
    for node in (row for row in nodes if row.left_no is not None):
        child_counts = (
            counts[node.tree_no, node.left_no] + counts[node.tree_no, node.right_no]
        )
        assert child_counts.tolist() == node.class_counts


def test_uncached_forest_predictions_match_after_save_and_load(
    spark, table, cached_fits, tmp_path
):
    model = Forecaster.fit_with(table, SMALL_FOREST, PREPARATION)
    model.save(str(tmp_path / "model"))
    scored = Forecaster.load(spark, str(tmp_path / "model")).predict(table).toArrow()
    expected = model.ensemble().score(feature_matrix(scored, PREPARATION.features))
    assert (
        cached_fits == []
        and scored.to_pylist() == model.predict(table).toArrow().to_pylist()
    )
    assert np.allclose(scored["probability"].to_pylist(), expected.T)


def test_uncached_forest_scores_every_row_once(spark, awkward_dir, cached_fits):
    rows = training.predict_random_forest(spark, awkward_dir).collect()
    input_rows = build_feed_table(spark, awkward_dir).select("obs_id").collect()
    assert cached_fits == []
    assert sorted(row.obs_id for row in rows) == sorted(
        row.obs_id for row in input_rows
    )
    assert np.allclose([sum(row.probability) for row in rows], 1)
    assert all(row.prediction == np.argmax(row.probability) for row in rows)
