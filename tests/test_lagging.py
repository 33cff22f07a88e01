from math import nan

from panelcast.operators import lagging
from panelcast.runtime import create_small_dataframe
from panelcast.schema import Panel
from panelcast.sources.tables import read_table
from tests.checks import get_executed_plan
from tests.made_up import make_date, make_df, make_observation

SERIES = [
    (260, 1, {"rh": 0.0}, "first_row"),
    (260, 2, {"rh": 35.0, "tg": -12.0}, "kept"),
    (260, 3, {"rh": -1.0}, "negative_rh"),
    (260, 4, {"rh": 12.0}, "previous_negative_rh"),
    (260, 5, {"rh": 0.0}, "kept"),
    (260, 9, {"rh": 7.0}, "kept"),
    (260, 10, {"ng": nan}, "missing_measure"),
    (260, 11, {}, "previous_missing_measure"),
    (260, None, {}, "no_key"),
    (270, 1, {"rh": 5.0}, "first_row"),
    (270, 1, {"rh": 6.0}, "kept"),
    (None, 1, {}, "no_key"),
]


def make_series_df(spark):
    rows = [
        make_observation(i, stn, day, **measures)
        for i, (stn, day, measures, _) in enumerate(SERIES)
    ]
    return make_df(spark, "daily_obs", rows[::-1])


def test_rows_are_masked_then_lagged_then_filtered(spark):
    forecast_df = lagging.forecast_table(make_series_df(spark))
    assert sorted(
        forecast_df.select("stn", "obs_date", "lag_obs_date", "lag_rh", "rh").collect()
    ) == [
        (260, make_date(2), make_date(1), 0, 35),
        (260, make_date(5), make_date(4), 12, 0),
        (260, make_date(9), make_date(5), 0, 7),
        (270, make_date(1), make_date(1), 5, 6),
    ]


def test_every_row_has_one_outcome(spark):
    outcomes = [(stn, outcome) for stn, _, _, outcome in SERIES]
    expected = {(*outcome, outcomes.count(outcome)) for outcome in outcomes}
    assert set(lagging.count_row_outcomes(make_series_df(spark)).collect()) == expected


def test_forecast_table_supports_custom_panel_columns(spark):
    panel = Panel("shop", "week", "entry", ("visits", "sales"), target="sales")
    rows = [
        dict(shop="a", week=n, entry=n, visits=n * 2.0, sales=n - 1.0) for n in range(3)
    ]
    schema = "shop string, week int, entry int, visits double, sales double"
    df = create_small_dataframe(spark, rows, schema)
    assert lagging.forecast_table(df, panel).collect() == [
        (2, 2, "a", 1, 2.0, 0.0, 1.0)
    ]


def test_forecast_table_plan_has_one_shuffle_and_one_window(spark, data_dir):
    plan = get_executed_plan(
        lagging.forecast_table(read_table(spark, data_dir, "daily_obs"))
    )
    assert (plan.count("Exchange"), plan.count("Window ["), plan.count("Python")) == (
        1,
        1,
        0,
    )
    assert "PushedFilters: [IsNotNull(stn), IsNotNull(obs_date)]" in plan


def test_unselected_measures_are_pruned_before_lagging(spark, data_dir):
    forecast_df = lagging.forecast_table(read_table(spark, data_dir, "daily_obs"))
    post_shuffle_plan = get_executed_plan(forecast_df.select("rh")).partition(
        "Exchange"
    )[0]
    assert "ddvec" not in post_shuffle_plan
