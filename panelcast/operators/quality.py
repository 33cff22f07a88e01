"""Data quality reports for reviewing raw observations before training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.missing import nan_to_null
from panelcast.operators.cleaning import has_keys, clean_observations
from panelcast.schema import KEYS, MEASURES


def find_duplicate_station_days(observations: DataFrame) -> DataFrame:
    """Find station-days with multiple rows and count the distinct versions of each.

    Duplicates cause lag features to come from the same day, which can leak the target.
    """
    versions_df = clean_observations(observations).groupBy(*KEYS, *MEASURES).count()
    return (
        versions_df.groupBy(*KEYS)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_versions"),
            F.min("rh").alias("min_rh"),
            F.max("rh").alias("max_rh"),
        )
        .filter("n_rows > 1")
    )


def station_coverage(observations: DataFrame) -> DataFrame:
    """Summarize each station's date range and gaps (runs of days with no observations)."""
    # Aggregate to one row per day first, so window size is bounded even for skewed stations.
    daily_counts_df = observations.filter(has_keys()).groupBy(*KEYS).count()
    previous_date = F.lag("obs_date").over(
        Window.partitionBy("stn").orderBy("obs_date")
    )
    gap_days = F.coalesce(F.datediff("obs_date", previous_date) - 1, F.lit(0)).cast(
        "bigint"
    )
    return (
        daily_counts_df.withColumn("gap", gap_days)
        .groupBy("stn")
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_days"),
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count_if(F.col("gap") > 0).alias("n_gaps"),
            F.sum("gap").alias("missing_days"),
            F.max("gap").alias("longest_gap"),
        )
    )


def profile_measures(observations: DataFrame) -> DataFrame:
    """Compute yearly counts, min, max and mean per measure, unmasked to expose sentinel values."""
    dated_df = observations.filter("obs_date IS NOT NULL").withColumns(
        {name: nan_to_null(name) for name in MEASURES}
    )
    # Aggregate before unpivoting to avoid multiplying the input rows.
    summaries = [
        F.expr(f"""struct(
                '{name}' AS measure,
                count(*) AS n_rows,
                count(*) - count({name}) AS n_missing,
                count_if({name} < 0) AS n_negative,
                count_if({name} = 0) AS n_zero,
                min({name}) AS min_value,
                max({name}) AS max_value,
                try_divide(sum({name}), count({name})) AS mean_value)""")
        for name in MEASURES
    ]
    return (
        dated_df.groupBy(F.year("obs_date").alias("obs_year"))
        .agg(F.array(*summaries).alias("summaries"))
        .select("obs_year", F.inline("summaries"))
    )
