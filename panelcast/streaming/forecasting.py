"""Streaming jobs that generate next-day forecasts as observations arrive."""

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from panelcast.files import Files
from panelcast.functions.missing import all_not_null
from panelcast.models.forecaster import Forecaster
from panelcast.models.registry import ModelRegistry
from panelcast.models.scoring import forecast_observations
from panelcast.models.settings import TREE, WET_DRY, ModelSettings
from panelcast.operators.cleaning import clean_observations
from panelcast.operators.lagging import as_next_day_features, forecast_table
from panelcast.runtime import run_in_parallel, materialized
from panelcast.schema import KEYS, MEASURES
from panelcast.sources.stored_table import Partitioning, StoredTable

BY_ARRIVAL_YEAR = Partitioning("model_year", "model_year", KEYS)


def append_forecasts(
    observations_df: DataFrame, registry: ModelRegistry, table: StoredTable
) -> DataStreamWriter:
    """Append every stored model's forecast for each complete observation."""
    return observations_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.append(
            forecast_observations(registry, batch_df), batch_id
        )
    )


def append_retrained_forecasts(
    observations_df: DataFrame,
    state_dir: str,
    table: StoredTable,
    settings: ModelSettings = TREE,
) -> DataStreamWriter:
    """Append a wet/dry forecast per complete observation, using the model for its arrival year.

    Each year's model is trained when that year's first row arrives, on all data received in earlier
    years, so batches must arrive in `received_at` order. The history and models are stored under
    `state_dir`. The prediction is null if there is no training data.
    """
    history = StoredTable(table.spark, f"{state_dir}/history", BY_ARRIVAL_YEAR)
    models = YearlyModels(history, f"{state_dir}/models", settings)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        history.append(batch_df, batch_id)
        years = sorted(history.partitions_of(batch_df))
        # Empty batches are committed too; an untrained model provides the output schema.
        batch_models = run_in_parallel(table.spark, models.for_year, years) or [
            YearModel(year=0)
        ]
        features_df = as_next_day_features(batch_df.filter(all_not_null(MEASURES)))
        forecasts_df = reduce(
            DataFrame.union, (model.forecast(features_df) for model in batch_models)
        )
        table.append(forecasts_df, batch_id)

    cleaned_df = clean_observations(observations_df).selectExpr(
        "obs_id", *KEYS, *MEASURES, "year(received_at) AS model_year"
    )
    return cleaned_df.writeStream.foreachBatch(process_batch)


@dataclass(frozen=True)
class YearModel:
    """The model for one arrival year. `forecaster` is None if there was no training data."""

    year: int
    train_rows: int = 0
    forecaster: Forecaster | None = None

    def forecast(self, df: DataFrame) -> DataFrame:
        """Return forecasts for the rows that arrived in this model's year."""
        year_df = df.filter(F.col("model_year") == self.year)
        if self.forecaster is None:
            predictions_df = year_df.withColumn(
                "prediction", F.lit(None).cast("double")
            )
        else:
            predictions_df = self.forecaster.classify(year_df)
        train_rows = F.lit(self.train_rows).cast("bigint").alias("train_rows")
        return predictions_df.select(
            "obs_id", "stn", "forecast_date", "model_year", train_rows, "prediction"
        )


class YearlyModels:
    """Trains and persists one model per year, so a restarted job reuses the same models."""

    def __init__(self, history: StoredTable, models_dir: str, settings: ModelSettings):
        self._history = history
        self._folder = models_dir
        self._settings = settings
        self._files = Files(history.spark)
        self._ready: dict[int, YearModel] = {}

    def for_year(self, year: int) -> YearModel:
        if year not in self._ready:
            metadata_path = f"{self._folder}/{year}.json"
            is_saved = self._files.exists(metadata_path)
            self._ready[year] = (
                self._load(year, metadata_path)
                if is_saved
                else self._train(year, metadata_path)
            )
        return self._ready[year]

    def _train(self, year: int, metadata_path: str) -> YearModel:
        prior_years_df = self._history.read(range(year))
        with materialized(forecast_table(prior_years_df)) as train_df:
            train_rows = train_df.count()
            forecaster = (
                Forecaster.fit(train_df, self._settings, WET_DRY)
                if train_rows
                else None
            )
        # Save to a unique path before publishing metadata, so a partial save cannot block a retry.
        model_name = f"{year}-{uuid.uuid4().hex}" if forecaster else None
        if forecaster:
            forecaster.save(f"{self._folder}/{model_name}")
        self._files.publish_text(
            metadata_path, json.dumps({"train_rows": train_rows, "model": model_name})
        )
        return YearModel(year, train_rows, forecaster)

    def _load(self, year: int, metadata_path: str) -> YearModel:
        metadata = json.loads(self._files.read_text(metadata_path))
        if metadata["model"] is None:
            return YearModel(year)
        forecaster = Forecaster.load(
            self._history.spark, f"{self._folder}/{metadata['model']}"
        )
        return YearModel(year, metadata["train_rows"], forecaster)
