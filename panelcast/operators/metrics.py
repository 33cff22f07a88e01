"""Classification metrics for predictions, with optional grouping.

Predictions are aggregated into confusion matrix counts in one pass, and the metrics are derived
from those counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import wet_label
from panelcast.operators.cleaning import drop_incomplete
from panelcast.operators.ordered import with_rank
from panelcast.runtime import materialize


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def class_counts(labelled_df: DataFrame) -> DataFrame:
    """Count rows per `label`."""
    return labelled_df.groupBy("label").agg(F.count("*").alias("n_rows"))


def confusion_cells(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Count rows per group, `label` and `prediction`, excluding rows missing either value."""
    return (
        drop_incomplete(scored_df, [label, prediction])
        .groupBy(
            *group_cols,
            F.col(label).alias("label"),
            F.col(prediction).alias("prediction"),
        )
        .agg(F.count("*").alias("n_rows"))
    )


def with_label_share(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `label_share`, the confusion matrix count normalized by true label within each group."""
    label_window = Window.partitionBy(*group_cols, "label")
    return confusion_df.withColumn(
        "label_share", F.col("n_rows") / F.sum("n_rows").over(label_window)
    )


def per_class_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall and F1 for each class present in the labels or predictions."""
    stacked_counts = F.expr("""stack(2,
            label, n_rows, 0L, if(label = prediction, n_rows, 0L),
            prediction, 0L, n_rows, 0L
        ) AS (class_no, true_rows, predicted_rows, correct_rows)""")
    count_cols = ("true_rows", "predicted_rows", "correct_rows")
    return (
        confusion_df.select(*group_cols, stacked_counts)
        .groupBy(*group_cols, "class_no")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
        .withColumns(
            {
                "class_precision": _safe_divide("correct_rows", "predicted_rows"),
                "class_recall": _safe_divide("correct_rows", "true_rows"),
                "class_f1": F.expr(
                    "2 * correct_rows / greatest(true_rows + predicted_rows, 1)"
                ),
            }
        )
    )


def weighted_metrics(
    confusion_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute accuracy and support-weighted F1, precision and recall."""
    n_rows = F.sum("true_rows")
    accuracy = F.try_divide(F.sum("correct_rows"), n_rows)

    def weighted_average(metric: str) -> Column:
        return F.try_divide(F.expr(f"sum(true_rows * {metric})"), n_rows)

    return (
        per_class_metrics(confusion_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            n_rows.alias("n_rows"),
            weighted_average("class_f1").alias("f1"),
            accuracy.alias("accuracy"),
            weighted_average("class_precision").alias("weighted_precision"),
            # Support cancels out of support-weighted recall, so it equals accuracy.
            accuracy.alias("weighted_recall"),
        )
    )


def classification_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compute `n_rows`, `f1`, `accuracy`, `weighted_precision` and `weighted_recall` per group."""
    return weighted_metrics(
        confusion_cells(scored_df, group_cols, label, prediction), group_cols
    )


def rank_stations_by_error(
    scored_df: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute per-station metrics and rank stations within each group by ascending accuracy."""
    station_metrics_df = classification_metrics(
        scored_df.filter("stn IS NOT NULL"), [*group_cols, "stn"]
    )
    return with_rank(materialize(station_metrics_df), group_cols, ["accuracy", "stn"])


def calibration_curve(
    scored_df: DataFrame, group_cols: Sequence[str] = (), n_bins: int = 10
) -> DataFrame:
    """Compute mean predicted probability and observed frequency per class and probability bin."""
    probabilities_df = (
        drop_incomplete(scored_df, ["label"])
        .select(
            *group_cols,
            "label",
            F.posexplode("probability").alias("class_no", "chance"),
        )
        .filter("chance BETWEEN 0 AND 1")
    )
    bin_index = F.least(F.floor(F.col("chance") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return probabilities_df.groupBy(
        *group_cols, "class_no", bin_index.alias("bin_no")
    ).agg(
        F.count("*").alias("n_rows"),
        F.avg("chance").alias("mean_probability"),
        F.expr("count_if(label = class_no) / count(*)").alias("observed_share"),
    )


def baseline_metrics(forecast_df: DataFrame) -> DataFrame:
    """Evaluate three naive wet/dry baselines on a forecast table.

    `majority` predicts the most frequent label overall, `persistence` predicts the previous row's
    label, and `climate` predicts the most frequent label per station and month. Ties predict dry.
    """
    transitions_df = forecast_df.groupBy(
        "stn",
        F.month("obs_date").alias("month"),
        wet_label("lag_rh").alias("previous"),
        wet_label().alias("label"),
    ).count()
    # Each baseline makes one prediction per grouping key, so it can be scored from the counts
    # without joining back to the input rows.
    baseline_keys = F.expr("""stack(3,
            'majority', NULL, NULL, NULL,
            'persistence', NULL, NULL, previous,
            'climate', stn, month, NULL
        ) AS (baseline, stn, month, previous)""")
    confusion_df = (
        transitions_df.select("label", "count", baseline_keys)
        .groupBy("baseline", "stn", "month", "previous")
        .agg(
            F.expr("sum(if(label = 0, count, 0)) AS dry"),
            F.expr("sum(if(label = 1, count, 0)) AS wet"),
        )
        .selectExpr(
            "baseline",
            "coalesce(previous, double(wet > dry)) AS prediction",
            "stack(2, 0D, dry, 1D, wet) AS (label, n_rows)",
        )
    )
    return weighted_metrics(confusion_df, ["baseline"])
