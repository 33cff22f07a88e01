"""Test jobs on small synthetic datasets against hand-computed results."""

import hashlib
from datetime import datetime
from math import exp, log, nan

import pytest

from panelcast.queries import feed, preparation, stored_models
from panelcast.schema import MEASURES
from tests.checks import assert_same_rows, to_records
from tests.made_up import make_date, make_observation, write_tables

# The lagged pairs, as obs_id: (lag_pg, lag_rh, rh), are
# 2: (1, 0, 5), 3: (9, 5, 0), 4: (1, 0, 2), 5: (9, 2, 3) and 7: (1, 0, 0).
FEED = [
    make_observation(1, 10, 1, pg=1.0, rh=0.0),
    make_observation(2, 10, 2, pg=9.0, rh=5.0),
    make_observation(3, 10, 5, pg=1.0, rh=0.0),
    make_observation(4, 10, 5, pg=9.0, rh=2.0),
    make_observation(5, 10, 9, pg=1.0, rh=3.0),
    make_observation(6, 20, 1, pg=1.0, rh=0.0),
    make_observation(7, 20, 2, pg=9.0, rh=0.0),
    make_observation(8, 20, 3, rh=-1.0),
    make_observation(9, 20, 3, rh=nan),
]

FORECAST_LOG = [
    dict(zip(("split_name", "stn", "label", "prediction", "probability"), row))
    | {"forecast_id": forecast_id, "model_name": "m", "logged_at": datetime(2023, 1, 1)}
    for forecast_id, row in enumerate(
        [
            ("test", 10, 0.0, 0.0, [0.75, 0.25]),
            ("test", 10, 1.0, 0.0, [0.71, 0.29]),
            ("test", 10, 1.0, 1.0, [0.0, 1.0]),
            ("test", 20, 0.0, 1.0, [nan, 0.95]),
            ("train", 20, 1.0, 1.0, [0.5, 0.5]),
        ]
    )
]

MODELS = [
    dict(
        model_id=1, model_name="f", kind="forest", cuts=[0.1], tree_weights=[1.0, 1.0]
    ),
    dict(
        model_id=2, model_name="b", kind="boosted", cuts=[2.5], tree_weights=[1.0, 0.1]
    ),
]

# Each model has a stump that splits at lag_pg 5.5 and a single-leaf tree. For the left and right
# branches, the forest's class 1 probability is 0.875 and 0.625; the boosted margin is -0.5 and -2.
SPLIT_NODE = dict(
    left_no=1, right_no=2, feature_no=MEASURES.index("pg"), threshold=5.5, gain=0.1
)
LEAF_NODE = dict(left_no=-1, right_no=-1, feature_no=-1, threshold=0.0, gain=0.0)
NODES = [
    template
    | dict(
        zip(("model_id", "tree_no", "node_no", "class_counts", "leaf_value"), values)
    )
    | {"node_id": node_id, "n_rows": 4}
    for node_id, (template, *values) in enumerate(
        [
            (SPLIT_NODE, 1, 0, 0, [4, 4], 0.0),
            (LEAF_NODE, 1, 0, 1, [1, 3], 0.0),
            (LEAF_NODE, 1, 0, 2, [3, 1], 0.0),
            (LEAF_NODE, 1, 1, 0, [0, 4], 0.0),
            (SPLIT_NODE, 2, 0, 0, [], 0.0),
            (LEAF_NODE, 2, 0, 1, [], 0.5),
            (LEAF_NODE, 2, 0, 2, [], -1.0),
            (LEAF_NODE, 2, 1, 0, [], -10.0),
        ]
    )
]


def mean_loss(*true_class_margins):
    return sum(log(1 + exp(-2 * margin)) for margin in true_class_margins) / 5


def expected_keyed_split_row(obs_id, stn, day_no):
    bucket = (
        int(hashlib.md5(f"42|{stn}|{make_date(day_no)}".encode()).hexdigest()[:8], 16)
        % 10_000
    )
    return obs_id, stn, make_date(day_no), bucket, "train" if bucket < 7_000 else "test"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "daily_obs": FEED,
        "forecast_log": FORECAST_LOG,
        "tree_models": MODELS,
        "tree_nodes": NODES,
    }
    return write_tables(tmp_path_factory.mktemp("by-hand"), tables)


def assert_rows(actual_df, expected):
    assert_same_rows(
        to_records(actual_df), [dict(zip(actual_df.columns, row)) for row in expected]
    )


def test_profile_counts_sentinel_codes_as_values_and_nan_as_missing(spark, folder):
    profile = feed.measure_profile(spark, folder).filter("measure IN ('pg', 'rh')")
    expected = [
        (2022, "pg", 9, 0, 0, 0, 1, 9, 33 / 9),
        (2022, "rh", 9, 1, 1, 4, -1, 5, 9 / 8),
    ]
    assert_rows(profile, expected)


def test_verifies_forecasts_against_latest_next_day_observation(spark, folder):
    verified_df = stored_models.verify_issued_forecasts(spark, folder).filter(
        "model_id = 1"
    )
    expected = [(1, 2, 1, "right"), (6, 7, 0, "wrong"), (7, 9, None, "missing_rh")]
    expected += [(obs_id, None, None, "unobserved") for obs_id in (2, 3, 4, 5)]
    assert_rows(
        verified_df.select("obs_id", "truth_obs_id", "label", "outcome"), expected
    )


def test_preview_returns_first_ten_pairs_ordered_by_station_date_and_id(
    spark, tmp_path
):
    days_by_station = {30: [1, 2, 3], 20: range(9, 0, -1), 10: [2, 2, 1]}
    keys = [(stn, day_no) for stn in days_by_station for day_no in days_by_station[stn]]
    rows = [make_observation(obs_id, *key) for obs_id, key in enumerate(keys)]
    preview = feed.preview_rows(spark, write_tables(tmp_path, {"daily_obs": rows}))
    assert [row.obs_id for row in preview.collect()] == [
        12,
        13,
        10,
        9,
        8,
        7,
        6,
        5,
        4,
        3,
    ]
