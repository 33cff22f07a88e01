"""Tests for scanning and parsing export lines. All lines, including malformed ones, are synthetic."""

from collections import Counter
from datetime import date

import pytest

from panelcast.functions.parsing import parse_date, parse_decimal, parse_integer
from panelcast.operators.skew import LARGE_GROUP_SETTING
from panelcast.operators.splitting import with_random_split
from panelcast.runtime import create_small_dataframe
from panelcast.schema import FIELDS
from panelcast.sources import station_text
from panelcast.streaming import ingest
from panelcast.streaming.replay import Replay
from tests.checks import (
    assert_same_rows,
    assert_fraction,
    get_executed_plan,
    to_records,
)
from tests.made_up import make_export_line, make_df, make_text_line


def write(path, *lines, ending="\n"):
    path.write_bytes("".join(line + ending for line in lines).encode())
    return str(path)


def parse_cases(spark, parser, cases):
    text_df = create_small_dataframe(
        spark, ({"text": text} for text in cases), "text string"
    )
    return dict(text_df.select("text", parser("text")).collect())


def test_parse_decimal_accepts_only_decimal_literals(spark):
    cases = {"   12 ": 12, "+14": 14, "-.5": -0.5, "5.": 5, "1e2": 100, "1E-2": 0.01}
    invalid = [
        "",
        "  ",
        "1 2",
        "\t1",
        *"NaN inf 12mm 12d 0x1p3 −12 3..5 . 1e ١".split(),
    ]
    cases |= dict.fromkeys([*invalid, "1" * 20_000 + "x", None])
    assert parse_cases(spark, parse_decimal, cases) == cases


def test_parse_integer_accepts_only_64_bit_integers(spark):
    cases = {" 0260 ": 260, "-5": -5, str(2**63 - 1): 2**63 - 1, "0" * 30 + "7": 7}
    cases |= dict.fromkeys([str(2**63), "260.0", "2e2", "S260", ""])
    assert parse_cases(spark, parse_integer, cases) == cases


def test_parse_date_accepts_only_valid_eight_digit_dates(spark):
    cases = {" 20200229 ": date(2020, 2, 29), "99991231": date(9999, 12, 31)}
    invalid = (
        "20210229 2021-02-01 2021021 202102011 +202102011 +20210201 +020210201".split()
    )
    cases |= dict.fromkeys([*invalid, "-20210201", "00000101", "Date"])
    assert parse_cases(spark, parse_date, cases) == cases


def test_daily_table_casts_leniently_and_masks_only_precipitation(spark, tmp_path):
    path = write(
        tmp_path / "export.txt",
        "# station export, with commas, in a comment",
        "",
        make_text_line(260, 20180101),
        make_text_line(
            "  260", 20180102, fg="abc", tg="  -12", rh="   -1", ng="     ", ev24=""
        ),
        "260,20180103,3",
        ending="\r\n",
    )
    assert sorted(map(tuple, station_text.read_daily_table(spark, path).collect())) == [
        (260, date(2018, 1, 1), 3, 4, 5, 12, 19, 20, 21, 26, 35, 36, 41, 23),
        (260, date(2018, 1, 2), 3, 4, None, -12, 19, 20, 21, 26, None, 36, None, None),
        (260, date(2018, 1, 3), 3, *[None] * 11),
    ]


def test_scan_preserves_raw_field_values(spark, tmp_path):
    path = write(tmp_path / "export.txt", '"a,b",, \\ ,#c', " # data", "\0x,y\0")
    rows = station_text.scan_station_text(spark, path).select(*FIELDS[:5]).collect()
    assert set(map(tuple, rows)) == {
        ('"a', 'b"', None, " \\ ", "#c"),
        (" # data", None, None, None, None),
        ("\0x", "y\0", None, None, None),
    }


def test_scan_keeps_control_character_and_oversized_lines(spark, tmp_path):
    path = write(
        tmp_path / "export.txt", "\t", "\x01\x1f", "   ", "260" + ",7" * 300_000
    )
    rows = station_text.scan_station_text(spark, path).select("stn", "ev24").collect()
    assert sorted(rows) == [("\x01\x1f", None), ("\t", None), ("260", "7")]


@pytest.mark.parametrize("direction", [1, -1])
def test_byte_order_mark_is_preserved_on_any_line(spark, tmp_path, direction):
    lines = [
        "\ufeff" + make_text_line(260, 20180101),
        "\t",
        make_text_line(270, 20180101) + "," * 300_000,
    ]
    rows = [
        make_export_line(*indexed_line)
        for indexed_line in enumerate(lines[::direction])
    ]
    lines_df = make_df(spark, "export_lines", rows).coalesce(1)
    files = station_text.write_text_files(lines_df, f"{tmp_path}/files")
    stations = station_text.scan_station_text(spark, files).select("stn").collect()
    assert sorted(row.stn for row in stations) == ["\t", "270", "\ufeff260"]

    with Replay(lines_df, "received_at", text_column="line_text") as replay:
        replay.run(ingest.append_daily_rows(spark, replay.inbox, f"{tmp_path}/daily"))
    assert [row.stn for row in spark.read.parquet(f"{tmp_path}/daily").collect()] == [
        270
    ]


def test_strict_scan_rejects_wrong_field_count(spark, tmp_path):
    valid_path = write(
        tmp_path / "good.txt", "# note", "", make_text_line(260, 20180103)
    )
    assert station_text.scan_station_text(spark, valid_path, strict=True).count() == 1
    truncated_path = write(tmp_path / "short.txt", "260,20180103,3")
    with pytest.raises(Exception, match="not 41 fields: 260,20180103,3"):
        station_text.scan_station_text(spark, truncated_path, strict=True).collect()


def test_daily_table_supports_custom_date_format(spark, tmp_path):
    path = write(tmp_path / "export.txt", make_text_line(260, "31/12/2018"))
    row = station_text.read_daily_table(spark, path, "dd/MM/yyyy").first()
    assert row.obs_date == date(2018, 12, 31)


def test_forecast_table_is_independent_of_file_layout(spark, tmp_path):
    lines = [make_text_line(260, 20180101 + i // 2, tg=-i) for i in range(8)]
    single_path = write(tmp_path / "whole.txt", *lines)
    part_paths = [
        write(tmp_path / "b.txt", *lines[::-2]),
        write(tmp_path / "a.txt", *lines[::2]),
    ]
    single_df, parts_df = (
        station_text.read_forecast_table(spark, p).drop("obs_id")
        for p in (single_path, part_paths)
    )
    assert_same_rows(to_records(single_df), to_records(parts_df))
    assert sorted(row.lag_tg for row in single_df.collect()) == [
        -7,
        -5,
        -4,
        -3,
        -2,
        -1,
        0,
    ]


def test_seeded_split_is_independent_of_file_layout(spark, tmp_path, tiny_groups):
    lines = [make_text_line(stn, 20180101 + i) for stn in range(20) for i in range(20)]
    lines += [make_text_line(999, 20180101)] * 401

    def count_split_rows(paths):
        forecast_df = station_text.read_forecast_table(spark, paths)
        return Counter(with_random_split(forecast_df, seed=3).collect())

    part_paths = [
        write(tmp_path / f"{part}.txt", *lines[::-1][part::3]) for part in range(3)
    ]
    expected = count_split_rows(write(tmp_path / "whole.txt", *lines))
    assert expected == count_split_rows(part_paths) and len(expected) == 380 + 400
    assert_fraction(
        sum(row.split == "train" for row in expected if row.stn == 999), 400, 0.7
    )

    spark.conf.set(LARGE_GROUP_SETTING, str(len(lines)))
    assert count_split_rows(part_paths) == expected


def test_parser_prunes_columns_and_avoids_python_udfs_and_shuffles(spark, tmp_path):
    path = write(tmp_path / "export.txt", make_text_line(260, 20180101))
    plan = get_executed_plan(station_text.read_daily_table(spark, path))
    assert "fhx" not in plan and "Python" not in plan and "Exchange" not in plan
