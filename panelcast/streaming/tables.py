"""Stored tables that are updated incrementally from a stream of observations."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from panelcast.operators.cleaning import clean_observations
from panelcast.plans.refresh import ObservationHistory, add_batch
from panelcast.plans.upserts import upsert_latest
from panelcast.schema import KEYS, MEASURES
from panelcast.sources.stored_table import StoredTable


def upsert_latest_station_days(
    observations: DataFrame, table: StoredTable
) -> DataStreamWriter:
    """Upsert the latest record for each station and day, counting its versions in `n_reports`.

    Versions are ordered by `received_at` and then `obs_id`, regardless of processing order.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest(
            table, batch_df, KEYS, ["received_at", "obs_id"], ["n_reports"], batch_id
        )

    reports = clean_observations(observations).selectExpr(
        *KEYS, "obs_id", *MEASURES, "1L AS n_reports", "received_at"
    )
    return reports.writeStream.foreachBatch(upsert_batch)


def maintain_forecast_table(
    observations: DataFrame, history: ObservationHistory, table: StoredTable
) -> DataStreamWriter:
    """Incrementally update the forecast table, recomputing pairs affected by late-arriving rows.

    The result matches a full rebuild from all rows received so far. `history` stores the
    observations because a late row may fall between any two earlier ones.
    """
    return observations.writeStream.foreachBatch(
        lambda batch_df, batch_id: add_batch(table, history, batch_df, batch_id)
    )
