"""Tests for stored tables and their maintenance jobs. All lines, valid or malformed, are synthetic."""

import os
import re
from datetime import datetime

import pytest

from panelcast.files import Files
from panelcast.operators.lagging import forecast_table
from panelcast.operators.skew import join_lookup
from panelcast.plans import exports
from panelcast.plans.refresh import (
    ObservationHistory,
    add_batch,
    affected_pairs,
    refresh,
)
from panelcast.plans.upserts import upsert_latest
from panelcast.queries.inputs import is_after_first_load, read_observations
from panelcast.runtime import session_settings
from panelcast.schema import KEYS
from panelcast.sources import stored_table
from panelcast.sources.stored_table import BY_MONTH, StoredTable
from panelcast.sources.tables import read_table
from tests.checks import assert_matches_sql, assert_same_rows, to_records
from tests.made_up import (
    make_date,
    make_export_line,
    make_df,
    make_observation,
    make_text_line,
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "a table"), BY_MONTH)


@pytest.fixture
def history(spark, tmp_path):
    return ObservationHistory(spark, str(tmp_path / "history"))


@pytest.fixture
def months_read(monkeypatch):
    """Record which month partitions are scanned."""
    months, original_scan = set(), StoredTable._scan

    def scan_spy(table, files, schema):
        months.update(map(int, re.findall(r"obs_month=(\d+)", " ".join(files))))
        return original_scan(table, files, schema)

    monkeypatch.setattr(StoredTable, "_scan", scan_spy)
    return months


@pytest.fixture
def stop_at_next_commit(monkeypatch):
    def fail_once(*_):
        monkeypatch.undo()
        raise InterruptedError

    return lambda: monkeypatch.setattr(Files, "publish_text", fail_once)


def make_delivery_df(spark, *lines, first_id=0, year=2023):
    rows = [
        make_export_line(line_id, line, received_at=datetime(year, 1, 1))
        for line_id, line in enumerate(lines, start=first_id)
    ]
    return make_df(spark, "export_lines", rows)


def test_reading_missing_table_raises(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_batch_append_is_idempotent_and_visible_to_other_readers(spark, tmp_path):
    writer, reader = (StoredTable(spark, str(tmp_path)) for _ in range(2))
    assert not reader.exists()
    for batch_id in (0, 1, 1, 0):
        writer.append(spark.range(3), batch_id)
    assert (
        reader.read().count() == 6 and reader.has_batch(1) and not reader.has_batch(2)
    )


def test_appends_compact_small_files_and_report_unused_files(spark, table, monkeypatch):
    monkeypatch.setattr(stored_table, "MAX_SMALL_COMMITS", 3)
    rows = [
        make_observation(0, 260, 400),
        *(make_observation(n, 260, n) for n in range(1, 11)),
    ]
    for row in rows:
        table.append(make_df(spark, "daily_obs", [row]))
        assert len(table.read([202201]).inputFiles()) <= 3
    assert len(table.read().inputFiles()) == 2 and len(table.unused_files()) == 12
    assert_same_rows(to_records(StoredTable(spark, table.path, BY_MONTH).read()), rows)


def test_merge_rewrites_only_files_with_updated_rows(spark, table):
    exports.merge_delivery(
        table,
        make_delivery_df(
            spark, make_text_line(1, 20200101), make_text_line(1, 20210101)
        ),
    )
    files_before = set(table.read().inputFiles())
    updates_df = make_delivery_df(
        spark,
        make_text_line(1, 20210101, tg=""),
        make_text_line(1, 20200102),
        year=2024,
    )
    exports.merge_delivery(table, updates_df)
    (replaced_file,) = files_before - set(table.read().inputFiles())
    assert "obs_month=202101" in replaced_file
    assert [row.tg for row in table.read().orderBy("obs_date").collect()] == [
        12,
        12,
        None,
    ]


def test_merge_is_order_independent_idempotent_and_atomic(
    spark, awkward_dir, tmp_path, stop_at_next_commit
):
    table = StoredTable(spark, str(tmp_path), BY_MONTH)
    lines_df = read_table(spark, awkward_dir, "export_lines")
    early_df = lines_df.filter(~is_after_first_load())
    late_df = lines_df.filter(is_after_first_load())
    exports.merge_delivery(table, late_df)
    rows_before = to_records(table.read())

    stop_at_next_commit()
    with pytest.raises(InterruptedError):
        exports.merge_delivery(table, early_df)
    assert_same_rows(to_records(table.read()), rows_before)

    for delivery_df in (early_df, late_df):
        exports.merge_delivery(table, delivery_df)
    assert_matches_sql(
        table.read().drop("received_at"), "upsert_export_deliveries", awkward_dir
    )


@pytest.fixture
def load(spark, tmp_path):
    """Provide a file loader that returns the archive rows and quarantine count read from Parquet."""

    def load_file(name, *lines):
        (tmp_path / name).write_text("\n".join(lines))
        output_dirs = f"{tmp_path}/a", f"{tmp_path}/q"
        result_df = exports.load_archive(spark, f"{tmp_path}/{name}", *output_dirs)
        archive_df, quarantine_df = map(spark.read.parquet, output_dirs)
        assert result_df.count() == archive_df.count()
        return (
            sorted(archive_df.select("obs_year", "rh").collect()),
            quarantine_df.count(),
        )

    return load_file


@pytest.mark.parametrize(
    "step", ["/complete", "/replaced/obs_year", "/a/obs_year", "/q/load_id"]
)
def test_retrying_interrupted_load_creates_no_duplicates(
    load, tmp_path, monkeypatch, step
):
    lines = (make_text_line(1, 20200101), make_text_line(1, 20210101), "S1,20210101")
    original_move = Files.move

    def fail_at_step(fs, source, target):
        if step in target:
            raise InterruptedError
        original_move(fs, source, target)

    expected = load("daily.txt", *lines)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Files, "move", fail_at_step)
        load("daily.txt", *lines)
    assert load("other.txt", "# no rows") == load("daily.txt", *lines) == expected
    assert sorted(os.listdir(tmp_path / "a")) == [
        "_loads",
        "obs_year=2020",
        "obs_year=2021",
    ]


def test_load_overwrites_only_its_year_partitions_and_quarantined_lines(load):
    first_lines = (
        make_text_line(1, 20200101, rh=-1),
        make_text_line(1, 20210101),
        "S1,20210101",
    )
    assert (
        load("first.txt", *first_lines)
        == load("first.txt", *first_lines)
        == ([(2020, -1), (2021, 23)], 1)
    )
    assert load("second.txt", make_text_line(2, 20210505, rh=5), "1,x") == (
        [(2020, -1), (2021, 5)],
        2,
    )
    assert load("second.txt", make_text_line(2, 20210505, rh=6)) == (
        [(2020, -1), (2021, 6)],
        1,
    )


def test_validation_quarantines_invalid_lines_with_reason(spark, tmp_path):
    lines = [
        "# note",
        " ",
        "1,20200101",
        make_text_line("x", 20200101),
        make_text_line(1, 20200101, q="NaN"),
    ]
    lines_df = make_delivery_df(
        spark, *lines, make_text_line(1, 20200101, rh=-1, tg=" ", tx="junk")
    )
    counts = exports.validate_files(lines_df, f"{tmp_path}/bad").collect()
    assert counts == [("daily.txt", 6, 1, 1, 1, 1, 1, 1, 2)]
    assert sorted(spark.read.parquet(f"{tmp_path}/bad").collect()) == [
        ("daily.txt", line_no, reason, lines[line_no])
        for line_no, reason in enumerate(exports.ERROR_KINDS, start=2)
    ]


def test_refresh_matches_full_rebuild_after_failures_and_reruns(
    spark, awkward_dir, table, history, monkeypatch
):
    obs_df = read_observations(spark, awkward_dir)
    add_batch(table, history, obs_df.filter(~is_after_first_load()), batch_id=0)
    updates_df = obs_df.filter(is_after_first_load())
    original_publish = Files.publish_text
    failure_paths = ["/history/rows/", table.path]

    def fail_once_per_path(fs, path, text):
        if failure_paths and failure_paths[0] in path:
            raise InterruptedError(failure_paths.pop(0))
        original_publish(fs, path, text)

    monkeypatch.setattr(Files, "publish_text", fail_once_per_path)
    while failure_paths:
        with pytest.raises(InterruptedError):
            refresh(table, history, updates_df)

    changes_df = refresh(table, history, updates_df)
    assert {row.change_type for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert refresh(table, history, updates_df).isEmpty()
    assert_matches_sql(table.read(), "forecast_table", awkward_dir)


def test_affected_pairs_include_new_row_and_successor_across_date_gaps(spark, history):
    keys_by_id = {
        1: (260, 1),
        2: (260, 100),
        3: (260, 400),
        4: (260, 800),
        5: (260, 900),
        6: (270, 400),
    }
    obs_df = make_df(
        spark,
        "daily_obs",
        [make_observation(obs_id, *key) for obs_id, key in keys_by_id.items()],
    )
    history.add(obs_df)
    with affected_pairs(history, obs_df.filter("obs_id = 3")) as affected_df:
        lag_dates = dict(affected_df.select("obs_id", "lag_obs_date").collect())
    assert lag_dates == {3: make_date(100), 4: make_date(400)}


@pytest.mark.parametrize("job", ["refresh", "add_batch", "upsert"])
def test_current_and_late_arriving_rows_touch_only_nearby_partitions(
    spark, table, history, months_read, job
):
    station_days = [
        (stn, day_no) for stn in range(40) for day_no in range(1, 1_096, 91)
    ]
    existing_df = make_df(
        spark,
        "daily_obs",
        [make_observation(obs_id, *key) for obs_id, key in enumerate(station_days)],
    )
    new_df = make_df(
        spark,
        "daily_obs",
        [make_observation(9_000, 7, 183), make_observation(9_001, 30, 1_093)],
    )

    def write_batch(batch_df, batch_id):
        if job == "upsert":
            upsert_latest(table, batch_df, KEYS, ["obs_id"], batch_id=batch_id)
        elif job == "refresh" and batch_id:
            refresh(table, history, batch_df)
        else:
            add_batch(table, history, batch_df, batch_id)

    many_files_conf = {
        "spark.sql.shuffle.partitions": "36",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, many_files_conf):
        write_batch(existing_df, 0)
    files_before = set(table.read().inputFiles())
    months_read.clear()
    write_batch(new_df, 1)

    expected_months = (
        {202207, 202412}
        if job == "upsert"
        else {202204, 202207, 202210, 202409, 202412}
    )
    assert months_read == expected_months
    assert (
        len(files_before) > 30
        and len(files_before - set(table.read().inputFiles())) <= 2
    )
    if job != "upsert":
        assert_same_rows(
            to_records(table.read()),
            to_records(forecast_table(existing_df.union(new_df))),
        )


def test_append_batch_joins_only_earlier_rows_for_neighbour_lookup(
    spark, table, history, monkeypatch
):
    joined_ids = []

    def join_lookup_spy(df, lookup_df, keys, *args, **kwargs):
        if "stn" in keys and "lag_rh" not in df.columns:
            joined_ids.extend(row.obs_id for row in df.collect())
        return join_lookup(df, lookup_df, keys, *args, **kwargs)

    days = [1, 40, 70, 71, 100, 130, 160]
    obs_df = make_df(
        spark,
        "daily_obs",
        [make_observation(obs_id, 260, day_no) for obs_id, day_no in enumerate(days)],
    )
    add_batch(table, history, obs_df.filter("obs_id < 3"), 0)
    monkeypatch.setattr("panelcast.plans.refresh.join_lookup", join_lookup_spy)
    add_batch(table, history, obs_df.filter("obs_id >= 3"), 1)
    assert sorted(joined_ids) == [1, 2]
    assert_same_rows(to_records(table.read()), to_records(forecast_table(obs_df)))
