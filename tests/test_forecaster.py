from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelcast.models import explain, scoring
from panelcast.models.forecaster import Forecaster
from panelcast.models.publishing import publish
from panelcast.models.registry import ModelRegistry
from panelcast.models.settings import BOOSTED, FOREST, HALVES, TERCILES, TREE, WET_DRY
from panelcast.queries.inputs import materialize_feed_table
from tests.checks import assert_same_rows, to_records

SMALL_MODELS = [TREE, replace(FOREST, num_trees=4), replace(BOOSTED, num_trees=3)]


@pytest.fixture
def obvious(spark):
    """Return separable data: a row is wet exactly when `lag_a` >= 2; `lag_b` is uninformative."""
    return spark.range(400).selectExpr(
        "double(id % 4) AS lag_a",
        "double(id div 4 % 2) AS lag_b",
        "double(id % 4 >= 2) AS rh",
    )


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    return materialize_feed_table(spark, awkward_dir)


def test_tree_learns_separating_split(obvious):
    model = Forecaster.fit(obvious, TREE, WET_DRY)
    assert model.rule_table().collect() == [
        (0, 0, "lag_a <= 1.5", 0.0, 200),
        (0, 1, "lag_a > 1.5", 1.0, 200),
    ]
    assert model.importance_table().collect() == [("lag_a", 1.0, 1), ("lag_b", 0.0, 2)]


def test_single_leaf_tree_has_zero_importances_and_empty_rule(obvious):
    model = Forecaster.fit(obvious, replace(TREE, min_child_rows=201), WET_DRY)
    assert model.importances == [0, 0]
    assert model.rule_table().collect() == [(0, 0, "", 0.0, 400)]


@pytest.mark.parametrize(
    ("settings", "expected"),
    [
        (TREE, {"min_child_rows": "50", "impurity": "gini"}),
        (
            FOREST,
            {
                "num_trees": "20",
                "subsampling_rate": "0.75",
                "feature_subset_strategy": "all",
            },
        ),
        (BOOSTED, {"max_iter": "20", "subsampling_rate": "0.75", "step_size": "0.1"}),
    ],
)
def test_parameter_table_includes_defaults(obvious, settings, expected):
    reported = dict(
        Forecaster.fit(obvious, settings, WET_DRY).parameter_table().collect()
    )
    defaults = {"max_depth": "5", "max_bins": "32", "max_memory_in_mb": "256"}
    assert (expected | defaults).items() <= reported.items()


@pytest.mark.parametrize("settings", SMALL_MODELS, ids=lambda settings: settings.kind)
def test_saved_and_registered_models_match_fitted_predictions(
    spark, table, tmp_path, settings
):
    model = Forecaster.fit(table, settings, HALVES)
    model.save(str(tmp_path / "model"))
    publish({"spring": model}, str(tmp_path))
    (republished,) = publish({"summer": model}, str(tmp_path)).collect()
    assert republished.model_name == "spring"
    registry = ModelRegistry.read(spark, str(tmp_path))
    columns = ["obs_id", "label", "probability", "prediction"]
    expected = to_records(model.predict(table).select(columns))

    reordered_df = table.select(*reversed(table.columns))
    loaded_model = Forecaster.load(spark, str(tmp_path / "model"))
    assert_same_rows(
        to_records(loaded_model.predict(reordered_df).select(columns)), expected
    )
    assert_same_rows(
        to_records(scoring.score_table(registry, reordered_df).select(columns)),
        expected,
    )
    if settings.kind != "boosted":
        importance_df = explain.feature_importance(registry).drop("model_id")
        assert_same_rows(
            to_records(importance_df), to_records(model.importance_table())
        )


@pytest.mark.parametrize("settings", SMALL_MODELS, ids=lambda settings: settings.kind)
def test_fit_handles_single_row_and_single_class(obvious, settings):
    model = Forecaster.fit(obvious.limit(1), settings, HALVES)
    assert (
        model.classify(obvious.drop("rh")).select("prediction").distinct().count() == 1
    )


def test_infinite_features_fall_on_correct_side_of_split(obvious):
    inf_df = obvious.withColumn(
        "lag_a", F.expr("if(lag_a >= 2, double('inf'), double('-inf'))")
    )
    assert Forecaster.fit(inf_df, TREE, WET_DRY).evaluate(inf_df).accuracy == 1


def test_fit_rejects_multiclass_boosting_and_empty_input(obvious):
    with pytest.raises(ValueError, match="exactly 2 classes"):
        Forecaster.fit(None, BOOSTED, TERCILES)
    with pytest.raises(ValueError, match="no training rows"):
        Forecaster.fit(obvious.limit(0), TREE, WET_DRY)
