"""Streaming aggregates of the feed and model metrics, updated without rereading earlier batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from panelcast.functions.labels import wet_label
from panelcast.functions.missing import negative_to_null
from panelcast.operators.cleaning import drop_incomplete, clean_observations
from panelcast.operators.metrics import weighted_metrics
from panelcast.operators.quantiles import approx_quantiles
from panelcast.runtime import session_settings
from panelcast.schema import TARGET
from panelcast.sources.stored_table import StoredTable

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


class _RocksDBStateWriter(DataStreamWriter):
    """Stream writer that starts its query with the RocksDB state store.

    A query captures its configuration at startup, so other queries are not affected.
    """

    def start(self, *args, **options) -> StreamingQuery:
        with session_settings(self._spark, ROCKSDB_STATE_CONF):
            return super().start(*args, **options)


def weekly_class_counts(observations: DataFrame) -> DataFrame:
    """Count dry, wet and unlabeled rows per observation week (Monday to Sunday)."""
    week_start = F.trunc("obs_date", "week").alias("week_start")
    return (
        clean_observations(observations)
        .select(week_start, wet_label().alias("label"))
        .groupBy("week_start")
        .agg(
            F.expr("count_if(label = 0) AS dry_rows"),
            F.expr("count_if(label = 1) AS wet_rows"),
            F.expr("count_if(label IS NULL) AS missing_rows"),
        )
    )


def label_cuts(
    observations: DataFrame, class_counts: Sequence[int] = (2, 3)
) -> DataFrame:
    """Compute approximate precipitation quantile cut points for each class count.

    For streaming input, the state is a single quantile sketch.
    """
    cut_keys = [(k, cut_no) for k in class_counts for cut_no in range(1, k)]
    probabilities = [cut_no / k for k, cut_no in cut_keys]
    stack_args = ", ".join(
        f"{k}, {cut_no}, n_rows, cuts[{i}]" for i, (k, cut_no) in enumerate(cut_keys)
    )
    return (
        observations.select(negative_to_null(TARGET).alias(TARGET))
        .agg(
            F.count(TARGET).alias("n_rows"),
            approx_quantiles(TARGET, probabilities).alias("cuts"),
        )
        .filter("n_rows > 0")
        .selectExpr(
            f"stack({len(cut_keys)}, {stack_args}) AS (num_classes, cut_no, n_rows, cut)"
        )
    )


def write_summary(summary: DataFrame, table: StoredTable) -> DataStreamWriter:
    """Overwrite `table` with the complete output of a small aggregate after each micro-batch."""
    return summary.writeStream.outputMode("complete").foreachBatch(
        lambda batch_df, batch_id: table.replace(batch_df.repartition(1))
    )


def maintain_monthly_metrics(
    forecasts: DataFrame, confusion_table: StoredTable, metrics_table: StoredTable
) -> DataStreamWriter:
    """Incrementally update each model's monthly metrics and underlying confusion matrix counts.

    Rows are deduplicated by `forecast_id`. Duplicates can arrive arbitrarily late, so IDs are
    never evicted and the state is stored in RocksDB on executor disks rather than on the heap.
    """
    group_cols = ["model_name", "month_start"]
    cell_cols = [*group_cols, "label", "prediction"]

    def update_metrics(batch_df: DataFrame, batch_id: int) -> None:
        if confusion_table.has_batch(batch_id):
            # Already counted, but the state is only committed once the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            counts = batch_df.filter("is_first").select(
                *cell_cols, F.lit(1).alias("n_rows")
            )
            counts = (
                counts.unionByName(confusion_table.read())
                if confusion_table.exists()
                else counts
            )
            confusion_table.replace(
                counts.groupBy(*cell_cols).agg(F.sum("n_rows").alias("n_rows")),
                batch_id,
            )
        metrics_table.replace(
            weighted_metrics(
                confusion_table.read().repartition(*group_cols), group_cols
            ),
            batch_id,
        )

    # Deduplicate by aggregating: dropDuplicates would shuffle all duplicates of a row to one task.
    # In a stream, current_timestamp() is the micro-batch timestamp, so it identifies the batch in
    # which a row first arrived.
    timestamped_df = forecasts.withColumns(
        {
            "month_start": F.trunc("obs_date", "month"),
            "batch_time": F.current_timestamp(),
        }
    )
    deduplicated_df = (
        drop_incomplete(timestamped_df, cell_cols)
        .groupBy("forecast_id", *cell_cols)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_first"))
    )
    return (
        _RocksDBStateWriter(deduplicated_df)
        .outputMode("update")
        .foreachBatch(update_metrics)
    )
