"""Main pipeline: read station text files, fit models, and report metrics and model explanations."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.parsing import DATE_FORMAT
from panelcast.models.evaluation import SUMMARY_SCHEMA, Confusion
from panelcast.models.forecaster import Forecaster
from panelcast.models.search import FOREST_GRID, TREE_GRID, ParameterGrid, Search, tune
from panelcast.models.settings import (
    BOOSTED,
    DEFAULT_SETTINGS,
    FOREST,
    HALVES,
    TERCILES,
    TREE,
    WET_DRY,
    Classes,
    ModelSettings,
    QuantileClasses,
)
from panelcast.operators.lagging import preview
from panelcast.operators.splitting import (
    DEFAULT_SEED,
    get_train_test_sets,
    with_random_split,
)
from panelcast.runtime import run_in_parallel, materialize, create_small_dataframe
from panelcast.sources.station_text import Paths, read_forecast_table

LEADERBOARD_SIZE = 10

_MAX_ROW_LIMIT = 2**31 - 2


@dataclass(frozen=True)
class Analysis:
    """Model settings or a hyperparameter grid, together with the target classes."""

    name: str
    model: ModelSettings | ParameterGrid
    classes: Classes

    def __post_init__(self) -> None:
        if isinstance(self.model, ModelSettings):
            self.model.check_class_count(self.classes.num_classes)

    def with_classes(self, classes: int | Classes) -> "Analysis":
        """Return a copy with new target classes. An integer sets the number of quantile classes."""
        target_classes = (
            QuantileClasses(classes) if isinstance(classes, int) else classes
        )
        return replace(self, classes=target_classes)


DECISION_TREE = Analysis("decision_tree_report", TREE, TERCILES)
TUNED_TREE = Analysis("tune_decision_tree", TREE_GRID, TERCILES)
RANDOM_FOREST = Analysis("random_forest_report", FOREST, TERCILES)
TUNED_FOREST = Analysis("tune_random_forest", FOREST_GRID, TERCILES)
BOOSTED_TREES = Analysis("boosted_trees_report", BOOSTED, HALVES)

ALL_ANALYSES = (DECISION_TREE, TUNED_TREE, RANDOM_FOREST, TUNED_FOREST, BOOSTED_TREES)
WET_DRY_ANALYSES = tuple(
    Analysis(kind, model, WET_DRY) for kind, model in DEFAULT_SETTINGS.items()
)


@dataclass(frozen=True)
class Report:
    """Results of running an analysis on `rows`, a forecast table with a `split` column.

    For a grid search, `forecaster` is the best model refitted on the full training set.
    """

    analysis: Analysis
    rows: DataFrame
    forecaster: Forecaster
    search: Search | None = None

    @cached_property
    def confusions(self) -> dict[str, Confusion]:
        return self.forecaster.evaluate_splits(self.rows)

    def metrics(self) -> DataFrame:
        """Return row counts, cut points, confusion matrix, metrics and importances per split."""
        common_fields = {
            "analysis": self.analysis.name,
            "num_classes": self.analysis.classes.num_classes,
            "table_rows": sum(
                confusion.n_rows for confusion in self.confusions.values()
            ),
            "cuts": self.forecaster.preparation.cuts,
            "importances": self.forecaster.importances,
        }
        return create_small_dataframe(
            self.rows.sparkSession,
            (
                {
                    **common_fields,
                    "split": split,
                    "n_rows": confusion.n_rows,
                    **confusion.summary(),
                }
                for split, confusion in self.confusions.items()
            ),
            "analysis string, num_classes int, split string, table_rows bigint, n_rows bigint, "
            f"cuts array<double>, {SUMMARY_SCHEMA}, importances array<double>",
        )

    @cached_property
    def sections(self) -> dict[str, DataFrame]:
        """Report tables by title. A grid search reports its best model without using test data."""
        importances_df = self.forecaster.importance_table()
        if self.search is None:
            return {
                "metrics": self.metrics().drop("importances"),
                "importances": importances_df,
            }
        return {
            "leaderboard": self.search.scores(top=LEADERBOARD_SIZE),
            "parameters": self.forecaster.parameter_table(),
            "importances": importances_df,
            "rules": self.forecaster.rule_table(),
        }

    def save(self, output_dir: str) -> None:
        """Write each section as Parquet and save the model under a new directory."""
        for title, section_df in self.sections.items():
            section_df.coalesce(1).write.parquet(f"{output_dir}/{title}")
        self.forecaster.save(f"{output_dir}/model")


def show(title: str, df: DataFrame) -> None:
    """Print a title and all rows of a small DataFrame without truncation."""
    print(title)
    df.show(_MAX_ROW_LIMIT, truncate=False)


def run_analysis(
    split_df: DataFrame, analysis: Analysis, seed: int = DEFAULT_SEED
) -> Report:
    """Fit or tune on the training rows of a materialized forecast table with a `split` column."""
    train_df, _ = get_train_test_sets(split_df)
    if isinstance(analysis.model, ParameterGrid):
        search, best_model = tune(train_df, analysis.model, analysis.classes, seed)
        return Report(analysis, split_df, best_model, search)
    model = Forecaster.fit(train_df, analysis.model, analysis.classes, seed=seed)
    return Report(analysis, split_df, model)


def analyse_files(
    spark: SparkSession,
    paths: Paths,
    analyses: Sequence[Analysis] = (DECISION_TREE,),
    seed: int = DEFAULT_SEED,
    date_format: str = DATE_FORMAT,
    verbose: bool = True,
) -> list[Report]:
    """Read station text files once and run every analysis on the same 70/30 train/test split.

    If `verbose`, print ten rows of the forecast table and then the sections of every report.
    """
    forecast_df = materialize(read_forecast_table(spark, paths, date_format))
    split_df = with_random_split(forecast_df, seed=seed)
    if verbose:
        show("forecast table: first rows", preview(forecast_df).drop("obs_id"))

    def build_report(analysis: Analysis) -> tuple[Report, dict[str, DataFrame]]:
        report = run_analysis(split_df, analysis, seed)
        return report, report.sections if verbose else {}

    results = run_in_parallel(spark, build_report, analyses)
    for report, sections in results:
        for title, section_df in sections.items():
            show(f"{report.analysis.name}: {title}", section_df)
    return [report for report, _ in results]
