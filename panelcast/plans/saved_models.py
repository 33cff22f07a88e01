"""Batch scoring with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.functions.parsing import DATE_FORMAT
from panelcast.models.forecaster import Forecaster
from panelcast.runtime import write_and_read
from panelcast.sources.station_text import Paths, read_forecast_table


def score_files(
    spark: SparkSession,
    model_path: str,
    paths: Paths,
    output_path: str,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    """Score station text files with a saved model, then write and return a new predictions table.

    The labelling rule and feature order are loaded entirely from the model directory.
    """
    model = Forecaster.load(spark, model_path)
    predictions_df = model.predict(read_forecast_table(spark, paths, date_format))
    return write_and_read(
        predictions_df.drop("obs_id", *model.preparation.features), output_path
    )
