"""Jobs that train, tune and apply models on the forecast table built from the typed feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.labels import wet_label
from panelcast.models import exact_trees
from panelcast.models.explain import list_nodes, rule_coverage
from panelcast.models.forecaster import Forecaster
from panelcast.models.search import FOREST_GRID, TREE_GRID, ParameterGrid, Search, tune
from panelcast.models.settings import DEFAULT_CLASSES, DEFAULT_SETTINGS, FOREST, WET_DRY
from panelcast.models.station_models import score_by_station, store_station_models
from panelcast.models.station_trees import fit_station_trees
from panelcast.operators.splitting import (
    get_train_test_sets,
    with_keyed_split,
    with_random_split,
)
from panelcast.plans.analyses import LEADERBOARD_SIZE, show
from panelcast.plans.resumable_search import ResumableSearch
from panelcast.plans.saved_models import score_files
from panelcast.queries.inputs import (
    write_export_folder,
    build_feed_table,
    materialize_feed_table,
)
from panelcast.runtime import run_in_parallel, new_output_path

_SPLIT_COLUMNS = ("node_no", "left_no", "right_no", "feature", "threshold")
_ROW_COLUMNS = ("obs_id", "split", "rh", "label")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-class decision tree on all rows, save it and return its nodes."""
    nodes_df = _fit_and_save_nodes(spark, data_dir, "tree")
    return nodes_df.select(
        *_SPLIT_COLUMNS, "gain", "class_counts", "prediction", "cuts"
    )


def fit_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a three-class random forest of 20 trees on all rows, save it and return its nodes."""
    nodes_df = _fit_and_save_nodes(spark, data_dir, "forest")
    return nodes_df.select("tree_no", *_SPLIT_COLUMNS, "class_counts", "cuts")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a binary classifier of 20 boosted trees on all rows, save it and return its nodes."""
    nodes_df = _fit_and_save_nodes(spark, data_dir, "boosted")
    return nodes_df.selectExpr(
        "tree_no", *_SPLIT_COLUMNS, "leaf_value", "weight", "cuts[0] AS cut"
    )


def predict_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a tree on the training set and predict leaf, probabilities and class for all rows."""
    predictions_df = _fit_and_predict(spark, data_dir, "tree")
    return predictions_df.select(*_ROW_COLUMNS, "leaf_no", "probability", "prediction")


def predict_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest on the training set and predict probabilities and class for all rows."""
    predictions_df = _fit_and_predict(spark, data_dir, "forest")
    return predictions_df.select(*_ROW_COLUMNS, "probability", "prediction")


def predict_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees on the training set; predict margin, P(class 1) and class for all rows."""
    predictions_df = _fit_and_predict(spark, data_dir, "boosted")
    return predictions_df.selectExpr(
        *_ROW_COLUMNS, "margin", "probability[1] AS probability", "prediction"
    )


def train_save_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a wet/dry forest on the feed, save it, then reload it to score the text files."""
    output_dir = new_output_path(spark, "wet-dry-forest")
    Forecaster.fit(materialize_feed_table(spark, data_dir), FOREST, WET_DRY).save(
        f"{output_dir}/model"
    )
    export_dir = write_export_folder(spark, data_dir)
    predictions_df = score_files(
        spark, f"{output_dir}/model", export_dir, f"{output_dir}/scored"
    )
    base_columns = ("stn", "obs_date", "lag_obs_date", "rh", "label")
    return predictions_df.selectExpr(
        *base_columns, "probability[1] AS wet_probability", "prediction"
    )


def tuning_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten of the 54 tree parameter combinations by holdout accuracy."""
    return Search.run(materialize_feed_table(spark, data_dir), TREE_GRID).scores(
        top=LEADERBOARD_SIZE
    )


def tuned_tree_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one rule per leaf of the refitted best tree, with its parameters and cut points."""
    _, best_model = _tune_model(materialize_feed_table(spark, data_dir), TREE_GRID)
    return _with_constants(
        best_model.rule_table().drop("tree_no"),
        _get_params_and_cuts(TREE_GRID, best_model),
    )


def tuned_tree_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refitted best tree's ranked feature importances, with its decision rules."""
    feed_df = materialize_feed_table(spark, data_dir)
    _, best_model = _tune_model(feed_df, TREE_GRID)
    metadata = {
        "table_rows": F.lit(feed_df.count()).cast("bigint"),
        **_get_params_and_cuts(TREE_GRID, best_model),
        "rules": [leaf.rule for leaf in best_model.rule_table().collect()],
    }
    return _with_constants(best_model.importance_table(), metadata)


def tuned_forest_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule and row count for every leaf in the refitted best forest."""
    feed_df = materialize_feed_table(spark, data_dir)
    _, best_model = _tune_model(feed_df, FOREST_GRID)
    rules_df = rule_coverage(best_model.registry(), feed_df).selectExpr(
        "tree_no",
        "leaf_no",
        "rule",
        "prediction",
        "reached_rows AS n_rows",
        "class_counts",
    )
    return _with_constants(rules_df, _get_params_and_cuts(FOREST_GRID, best_model))


def tuned_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refitted best forest's ranked feature importances, parameters and score."""
    feed_df = materialize_feed_table(spark, data_dir)
    search, best_model = _tune_model(feed_df, FOREST_GRID)
    metadata = {
        "table_rows": F.lit(feed_df.count()).cast("bigint"),
        **FOREST_GRID.point(best_model.settings),
        "holdout_accuracy": F.lit(search.best_result.accuracy).cast("double"),
        "majority_share": F.lit(search.best_result.majority_share).cast("double"),
    }
    return _with_constants(best_model.importance_table(), metadata)


def tuned_model_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parameters, including defaults, of the refitted best tree and best forest."""
    feed_df = materialize_feed_table(spark, data_dir)

    def tune_and_summarize(grid: ParameterGrid) -> DataFrame:
        search, best_model = tune(feed_df, grid)
        accuracies = [
            search.results[candidate_id].accuracy for candidate_id in grid.candidates()
        ]
        return best_model.parameter_table().select(
            F.lit(grid.base.kind).alias("model"),
            "*",
            F.lit(search.ranking[0]).alias("candidate_id"),
            F.lit(feed_df.count()).cast("bigint").alias("table_rows"),
            F.lit(accuracies).cast("array<double>").alias("accuracies"),
            F.lit(search.best_result.majority_share)
            .cast("double")
            .alias("majority_share"),
        )

    tree_df, forest_df = run_in_parallel(
        spark, tune_and_summarize, (TREE_GRID, FOREST_GRID)
    )
    return tree_df.union(forest_df)


def resume_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the tree grid search halfway, resume it and return the recorded scores."""
    feed_df = materialize_feed_table(spark, data_dir)
    search_dir = new_output_path(spark, "tree-search")
    ResumableSearch(feed_df, TREE_GRID, search_dir).run(max_fits=3)
    resumed_search = ResumableSearch(feed_df, TREE_GRID, search_dir)
    resumed_search.run()
    return resumed_search.scores()


def per_station_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one wet/dry tree per station and return the nodes."""
    return fit_station_trees(build_feed_table(spark, data_dir)).drop(
        "feature_no", "gain"
    )


def score_with_station_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each row with its station's stored tree, or a pooled tree if history is too short."""
    labeled_df = with_keyed_split(materialize_feed_table(spark, data_dir)).withColumn(
        "label", wet_label()
    )
    models_dir = new_output_path(spark, "station-models")
    store_station_models(get_train_test_sets(labeled_df)[0], models_dir)
    return score_by_station(
        models_dir, labeled_df, keep=["obs_id", "stn", "split", "label"]
    )


def best_split_per_feature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact threshold that best separates wet and dry days for each individual feature."""
    return exact_trees.best_wet_dry_splits(build_feed_table(spark, data_dir))


def reproducible_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a deterministic three-class tree using exact cut points and split thresholds."""
    return exact_trees.fit_reproducible_tree(build_feed_table(spark, data_dir)).drop(
        "class_counts"
    )


def _fit_default_model(train_df: DataFrame, kind: str) -> Forecaster:
    return Forecaster.fit(train_df, DEFAULT_SETTINGS[kind], DEFAULT_CLASSES[kind])


def _fit_and_save_nodes(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    model = _fit_default_model(materialize_feed_table(spark, data_dir), kind)
    return list_nodes(model.save(new_output_path(spark, f"{kind}-model")))


def _fit_and_predict(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    split_df = with_random_split(materialize_feed_table(spark, data_dir))
    return _fit_default_model(get_train_test_sets(split_df)[0], kind).predict(split_df)


def _tune_model(df: DataFrame, grid: ParameterGrid) -> tuple[Search, Forecaster]:
    search, best_model = tune(df, grid)
    show("parameters of the winner", best_model.parameter_table())
    return search, best_model


def _get_params_and_cuts(grid: ParameterGrid, model: Forecaster) -> dict:
    return {**grid.point(model.settings), "cuts": list(model.preparation.cuts)}


def _with_constants(df: DataFrame, constants: dict) -> DataFrame:
    return df.withColumns({name: F.lit(value) for name, value in constants.items()})
