"""Experiments that fit several models on one forecast table to assess metric reliability.

Each materializes the table once, fits independent models in parallel, and returns a summary table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from statistics import fmean, stdev

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.evaluation import SUMMARY_SCHEMA
from panelcast.models.forecaster import Forecaster
from panelcast.models.preparation import Preparation
from panelcast.models.search import evaluate_families, fit_families
from panelcast.models.settings import (
    FOREST,
    TERCILES,
    TREE,
    WET_DRY,
    Classes,
    ModelSettings,
    QuantileClasses,
)
from panelcast.operators.splitting import (
    DEFAULT_SEED,
    get_train_test_sets,
    train_test_split,
    with_entity_split,
)
from panelcast.runtime import (
    run_in_parallel,
    materialize,
    materialized,
    create_small_dataframe,
)


def run_yearly_backtest(
    table: DataFrame,
    settings: ModelSettings = TREE,
    classes: Classes = TERCILES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Backtest each year using class thresholds and a model fitted only on earlier years."""
    year = F.year("obs_date")
    with materialized(table) as df:
        year_counts = dict(df.groupBy(year).count().collect())

        def evaluate_year(test_year: int) -> dict:
            model = Forecaster.fit(
                df.filter(year < test_year), settings, classes, seed=seed
            )
            return {
                "test_year": test_year,
                "train_rows": sum(
                    n for obs_year, n in year_counts.items() if obs_year < test_year
                ),
                "test_rows": year_counts[test_year],
                "cuts": model.preparation.cuts,
                **model.evaluate(df.filter(year == test_year)).summary(),
            }

        results = run_in_parallel(
            table.sparkSession, evaluate_year, sorted(year_counts)[1:]
        )
    return create_small_dataframe(
        table.sparkSession,
        results,
        f"test_year int, train_rows bigint, test_rows bigint, cuts array<double>, {SUMMARY_SCHEMA}",
    )


def evaluate_unseen_stations(
    table: DataFrame, settings: ModelSettings = FOREST, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute wet/dry accuracy per station, holding out 30% of stations as the `test` split."""
    split_df = with_entity_split(materialize(table), seed=seed)
    model = Forecaster.fit(
        get_train_test_sets(split_df)[0], settings, WET_DRY, seed=seed
    )
    return (
        model.classify(split_df)
        .groupBy("stn", "split")
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("count_if(label = 1) AS wet_rows"),
            F.expr("count_if(label = prediction) AS correct_rows"),
        )
        .withColumn("accuracy", F.expr("correct_rows / n_rows"))
    )


def sweep_class_counts(
    table: DataFrame,
    class_counts: Iterable[int] = range(2, 6),
    settings: ModelSettings = TREE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute test metrics for each number of severity classes, using the same split."""
    with materialized(table) as df:
        table_rows = df.count()
        train_df, test_df = train_test_split(df, seed=seed)

        def evaluate_class_count(num_classes: int) -> dict:
            model = Forecaster.fit(
                train_df, settings, QuantileClasses(num_classes), seed=seed
            )
            confusion = model.evaluate(test_df)
            return {
                "num_classes": num_classes,
                "table_rows": table_rows,
                "test_rows": confusion.n_rows,
                "cuts": model.preparation.cuts,
                **confusion.summary(),
            }

        results = run_in_parallel(
            table.sparkSession, evaluate_class_count, class_counts
        )
    return create_small_dataframe(
        table.sparkSession,
        results,
        "num_classes int, table_rows bigint, test_rows bigint, "
        f"cuts array<double>, {SUMMARY_SCHEMA}",
    )


def sweep_depths(
    table: DataFrame,
    depths: Sequence[int] = (1, 2, 3, 5, 7, 10),
    settings: ModelSettings = TREE,
    classes: Classes = TERCILES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute train and test accuracy by depth, deriving shallower models from the deepest fit."""
    candidates = {depth: replace(settings, max_depth=depth) for depth in depths}
    with materialized(table) as df:
        train_df, test_df = train_test_split(df, seed=seed)
        preparation = Preparation.fit(train_df, classes)
        fitted_families = fit_families(train_df, candidates, preparation, seed)
        train_results, test_results = run_in_parallel(
            table.sparkSession,
            lambda split_df: evaluate_families(split_df, fitted_families, preparation),
            (train_df, test_df),
        )
    return create_small_dataframe(
        table.sparkSession,
        (
            {
                "max_depth": depth,
                "table_rows": train_results[depth].n_rows + test_results[depth].n_rows,
                "train_rows": train_results[depth].n_rows,
                "majority_share": test_results[depth].majority_share,
                "n_leaves": fitted_families[0].n_leaves[depth],
                "train_accuracy": train_results[depth].accuracy,
                "test_accuracy": test_results[depth].accuracy,
            }
            for depth in depths
        ),
        "max_depth int, table_rows bigint, train_rows bigint, majority_share double, "
        "n_leaves int, train_accuracy double, test_accuracy double",
    )


def run_repeated_holdout(
    table: DataFrame,
    n_runs: int = 10,
    settings: ModelSettings = TREE,
    classes: Classes = TERCILES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Measure how test metrics and feature importances vary across random train/test splits."""
    with materialized(table) as df:
        table_rows = df.count()

        def run_holdout(run_no: int) -> dict:
            train_df, test_df = train_test_split(df, seed=seed + run_no)
            model = Forecaster.fit(train_df, settings, classes, seed=seed + run_no)
            confusion = model.evaluate(test_df)
            return {
                "run_no": run_no,
                "train_rows": table_rows - confusion.n_rows,
                "majority_share": confusion.majority_share,
                "importances": model.importances,
                **confusion.summary(),
            }

        results = run_in_parallel(table.sparkSession, run_holdout, range(1, n_runs + 1))
    accuracies = [
        result["accuracy"] for result in results if result["accuracy"] is not None
    ]
    summary_stats = {
        "table_rows": table_rows,
        "mean_accuracy": fmean(accuracies) if accuracies else None,
        "sd_accuracy": stdev(accuracies) if len(accuracies) > 1 else None,
    }
    return create_small_dataframe(
        table.sparkSession,
        (result | summary_stats for result in results),
        "run_no int, table_rows bigint, train_rows bigint, majority_share double, accuracy double, "
        "f1 double, importances array<double>, mean_accuracy double, sd_accuracy double",
    )


def run_feature_elimination(
    table: DataFrame,
    settings: ModelSettings = TREE,
    classes: Classes = TERCILES,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Run recursive feature elimination, dropping the least important feature before each refit."""
    with materialized(table) as df:
        table_rows = df.count()
        train_df, test_df = train_test_split(df, seed=seed)
        preparation = Preparation.fit(train_df, classes)
        models = [Forecaster.fit_with(train_df, settings, preparation, seed)]
        while len(preparation.features) > 1:
            dropped = _get_least_important_feature(models[-1])
            remaining = tuple(name for name in preparation.features if name != dropped)
            preparation = replace(preparation, features=remaining)
            models.append(Forecaster.fit_with(train_df, settings, preparation, seed))
        confusions = run_in_parallel(
            table.sparkSession, lambda model: model.evaluate(test_df), models
        )
    return create_small_dataframe(
        table.sparkSession,
        (
            {
                "n_features": len(model.preparation.features),
                "features": model.preparation.features,
                "importances": model.importances,
                "dropped_feature": (
                    None if model is models[-1] else _get_least_important_feature(model)
                ),
                "table_rows": table_rows,
                "majority_share": confusion.majority_share,
                "accuracy": confusion.accuracy,
            }
            for model, confusion in zip(models, confusions)
        ),
        "n_features int, features array<string>, importances array<double>, "
        "dropped_feature string, table_rows bigint, majority_share double, accuracy double",
    )


def _get_least_important_feature(model: Forecaster) -> str:
    """Return the model's least important feature, choosing the last one listed on ties."""
    importances = dict(zip(model.preparation.features, model.importances))
    return min(reversed(importances), key=importances.get)
