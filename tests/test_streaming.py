from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from panelcast.files import Files
from panelcast.models.registry import ModelRegistry
from panelcast.plans.refresh import ObservationHistory
from panelcast.queries import streams
from panelcast.queries.inputs import read_observations
from panelcast.schema import MEASURES
from panelcast.sources.stored_table import BY_MONTH, StoredTable
from panelcast.sources.tables import read_table
from panelcast.streaming import forecasting, ingest, monitoring, tables
from panelcast.streaming.replay import Replay, run_available_now
from tests.checks import (
    assert_matches_sql,
    by_sql,
    is_within_rank_error,
    majority_share,
    to_pandas_df,
)


def make_shuffled_replay(df, **options):
    """Build a replay of four deliveries in random order, independent of actual arrival time."""
    random_timestamp = F.expr(
        "timestampadd(SECOND, int(rand(1) * 1000), TIMESTAMP_NTZ'2000-01-01')"
    )
    return Replay(
        df.withColumn("scrambled", random_timestamp), "scrambled", 4, **options
    )


def latest_days(spark, data_dir, replay):
    table = StoredTable(spark, f"{replay.folder}/out", BY_MONTH)
    return table, tables.upsert_latest_station_days(replay.stream(), table)


def pairs(spark, data_dir, replay):
    history = ObservationHistory(spark, f"{replay.folder}/all")
    table = StoredTable(spark, f"{replay.folder}/out", BY_MONTH)
    return table, tables.maintain_forecast_table(replay.stream(), history, table)


def forecasts(spark, data_dir, replay):
    table = StoredTable(spark, f"{replay.folder}/out")
    models = ModelRegistry.read(spark, data_dir)
    return table, forecasting.append_forecasts(replay.stream(), models, table)


def weekly_counts(spark, data_dir, replay):
    table = StoredTable(spark, f"{replay.folder}/out")
    return table, monitoring.write_summary(
        monitoring.weekly_class_counts(replay.stream()), table
    )


def monthly_metrics(spark, data_dir, replay):
    cells_table, table = (
        StoredTable(spark, f"{replay.folder}/{name}") for name in ("cells", "out")
    )
    return table, monitoring.maintain_monthly_metrics(
        replay.stream(), cells_table, table
    )


@pytest.mark.parametrize(
    ("source", "job", "expected"),
    [
        ("daily_obs", latest_days, "stream_latest_station_days"),
        ("daily_obs", pairs, "stream_forecast_table"),
        ("daily_obs", forecasts, "stream_score_observations"),
        ("daily_obs", weekly_counts, "stream_class_counts"),
        ("forecast_log", monthly_metrics, "stream_model_metrics"),
    ],
)
def test_exactly_once_with_out_of_order_data_and_commit_failures(
    spark, awkward_dir, monkeypatch, source, job, expected
):
    original_publish = Files.publish_text
    commit_attempts = []

    def fail_before_second_and_after_fourth_commit(fs, path, text):
        commit_attempts.extend([path] if "/out/" in path else [])
        if "/out/" in path and len(commit_attempts) == 2:
            raise InterruptedError
        original_publish(fs, path, text)
        if "/out/" in path and len(commit_attempts) == 4:
            raise InterruptedError

    monkeypatch.setattr(
        Files, "publish_text", fail_before_second_and_after_fourth_commit
    )
    replay = make_shuffled_replay(read_table(spark, awkward_dir, source))
    for _ in range(2):
        with pytest.raises(StreamingQueryException):
            replay.run(job(spark, awkward_dir, replay)[1])
    table, writer = job(spark, awkward_dir, replay)
    replay.run(writer)
    assert_matches_sql(table.read().drop("received_at"), expected, awkward_dir)


def test_dedup_state_uses_rocksdb_and_replay_cleans_up(spark, awkward_dir):
    original_conf = {
        name: spark.conf.get(name) for name in monitoring.ROCKSDB_STATE_CONF
    }
    with Replay(
        read_table(spark, awkward_dir, "forecast_log"), "logged_at", 2
    ) as replay:
        replay.run(monthly_metrics(spark, awkward_dir, replay)[1])
        assert "RocksDB" in Path(replay.folder, "checkpoints/0/offsets/1").read_text()
    assert not Path(replay.folder).exists()
    assert (
        original_conf
        == {name: spark.conf.get(name) for name in original_conf}
        != monitoring.ROCKSDB_STATE_CONF
    )


def test_every_data_line_is_ingested_or_quarantined_once(spark, awkward_dir):
    replay = make_shuffled_replay(
        read_table(spark, awkward_dir, "export_lines"), text_column="line_text"
    )
    daily_path = f"{replay.folder}/daily"
    quarantine_path = f"{replay.folder}/quarantine"
    writers = [
        ingest.append_daily_rows(spark, replay.inbox, daily_path),
        ingest.quarantine_bad_keys(spark, replay.inbox, quarantine_path),
    ]
    replay.run(*writers)
    run_available_now(writers, f"{replay.folder}/checkpoints")
    assert_matches_sql(
        spark.read.parquet(daily_path), "stream_ingest_exports", awkward_dir
    )
    stored_count = (
        spark.read.parquet(daily_path).count()
        + spark.read.parquet(quarantine_path).count()
    )
    assert stored_count == len(by_sql("scan_station_text", awkward_dir))


def test_streaming_label_cuts_are_within_rank_error(spark, any_dir):
    precipitation = by_sql("mask_negative", any_dir).to_pandas().rh.dropna()
    rows = sorted(streams.stream_label_cuts(spark, any_dir).collect())
    assert [row[:3] for row in rows] == [
        (k, i, len(precipitation)) for k, i in [(2, 1), (3, 1), (3, 2)]
    ]
    assert all(
        is_within_rank_error(precipitation, row.cut, row.cut_no / row.num_classes)
        for row in rows
    )


@pytest.mark.parametrize(
    "job", [streams.stream_label_cuts, streams.stream_retrain_and_score]
)
def test_empty_stream_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def get_consecutive_complete_rows(pdf):
    """Return complete rows whose next row per station is also complete, with its precipitation."""
    pdf = pdf.sort_values(["stn", "obs_date", "obs_id"])
    next_rh = pdf.rh.where(pdf.complete).groupby(pdf.stn).shift(-1)
    return pdf.assign(next_rh=next_rh)[pdf.complete & next_rh.notna()]


def test_each_year_is_scored_by_model_trained_on_earlier_arrivals(spark, any_dir):
    result_pdf = to_pandas_df(streams.stream_retrain_and_score(spark, any_dir))
    arrivals_df = read_observations(spark, any_dir).selectExpr(
        "obs_id", "year(received_at) AS year"
    )
    obs_pdf = (
        by_sql("keyed_observations", any_dir)
        .to_pandas()
        .merge(to_pandas_df(arrivals_df))
    )
    obs_pdf["complete"] = obs_pdf[list(MEASURES)].notna().all(axis=1)

    complete_pdf = obs_pdf[obs_pdf.complete]
    expected = sorted(zip(complete_pdf.obs_id, complete_pdf.year))
    assert sorted(zip(result_pdf.obs_id, result_pdf.model_year)) == expected
    for year, predictions_pdf in result_pdf.groupby("model_year"):
        train_count = len(get_consecutive_complete_rows(obs_pdf[obs_pdf.year < year]))
        assert set(predictions_pdf.train_rows) == {train_count}
        assert set(predictions_pdf.prediction.isna()) == {train_count == 0}

    eval_pdf = pd.merge(
        get_consecutive_complete_rows(obs_pdf),
        result_pdf[result_pdf.train_rows >= 500],
        on="obs_id",
    )
    is_wet = eval_pdf.next_rh >= 0.1
    assert np.mean(eval_pdf.prediction == is_wet) - majority_share(is_wet) >= 0.05
