"""End-to-end jobs that read station text files, fit models and report the results."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans import analyses
from panelcast.plans.analyses import Analysis, Report, analyse_files
from panelcast.queries.inputs import write_export_folder

_QUALITY_METRICS = (
    "confusion",
    "f1",
    "accuracy",
    "weighted_precision",
    "weighted_recall",
)


def decision_tree_report(
    spark: SparkSession, data_dir: str, num_classes: int = 3
) -> DataFrame:
    """Report train/test metrics and feature importances for a decision tree (the default run)."""
    return _build_model_report(
        spark, data_dir, analyses.DECISION_TREE.with_classes(num_classes)
    )


def random_forest_report(
    spark: SparkSession, data_dir: str, num_classes: int = 3
) -> DataFrame:
    """Report train/test metrics and feature importances for a 20-tree random forest."""
    return _build_model_report(
        spark, data_dir, analyses.RANDOM_FOREST.with_classes(num_classes)
    )


def boosted_trees_report(
    spark: SparkSession, data_dir: str, num_classes: int = 2
) -> DataFrame:
    """Report train/test metrics and feature importances for two-class gradient-boosted trees."""
    return _build_model_report(
        spark, data_dir, analyses.BOOSTED_TREES.with_classes(num_classes)
    )


def tune_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 54 tree configurations on one holdout set, then refit and summarise the best."""
    return _get_search_scores(spark, data_dir, analyses.TUNED_TREE)


def tune_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank 96 forest configurations on one holdout set, then refit and summarise the best."""
    return _get_search_scores(spark, data_dir, analyses.TUNED_FOREST)


def run_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five analyses with a shared read and split, and compare their final test metrics."""
    reports = analyse_files(
        spark, write_export_folder(spark, data_dir), analyses.ALL_ANALYSES
    )
    test_metrics_df = _union_metrics(reports).filter("split = 'test'")
    return test_metrics_df.selectExpr(
        "analysis",
        "num_classes",
        "table_rows",
        "n_rows AS test_rows",
        "cuts",
        *_QUALITY_METRICS,
    )


def wet_dry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tree, forest and boosted models on the fixed wet/dry label, using the same split."""
    reports = analyse_files(
        spark, write_export_folder(spark, data_dir), analyses.WET_DRY_ANALYSES
    )
    wet_rows = sum(
        confusion.class_sizes[1] for confusion in reports[0].confusions.values()
    )
    count_exprs = ("table_rows", f"{wet_rows}L AS table_wet_rows", "n_rows")
    return _union_metrics(reports).selectExpr(
        "analysis AS model", "split", *count_exprs, *_QUALITY_METRICS
    )


def _build_model_report(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    (report,) = analyse_files(spark, write_export_folder(spark, data_dir), [analysis])
    return report.metrics().drop("analysis", "num_classes")


def _get_search_scores(
    spark: SparkSession, data_dir: str, analysis: Analysis
) -> DataFrame:
    (report,) = analyse_files(spark, write_export_folder(spark, data_dir), [analysis])
    return report.search.scores().selectExpr(
        "candidate_id",
        *report.search.grid.axes,
        f"{report.rows.count()}L AS table_rows",
        "holdout_rows",
        "majority_share",
        "accuracy",
        "rank",
    )


def _union_metrics(reports: list[Report]) -> DataFrame:
    return reduce(DataFrame.unionByName, (report.metrics() for report in reports))
