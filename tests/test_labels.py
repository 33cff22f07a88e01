from math import inf

import numpy as np
import pytest
from pyspark.ml.feature import QuantileDiscretizer, VectorAssembler

from panelcast.models.preparation import Preparation, feature_columns
from panelcast.models.settings import WET_DRY, FixedClasses, QuantileClasses
from panelcast.operators.quantiles import compute_exact_classes
from panelcast.queries import preparation
from panelcast.queries.inputs import build_feed_table
from panelcast.runtime import create_small_dataframe
from panelcast.schema import FEATURES
from tests.checks import (
    assert_quantile_cuts,
    assert_fraction,
    expected_feed_table,
    is_within_rank_error,
    assign_labels,
    to_pandas_df,
)
from tests.made_up import make_observation, write_tables


def make_precipitation_df(spark, values):
    rows = ({"lag_rh": 1.0, "rh": value} for value in values)
    return create_small_dataframe(spark, rows, "lag_rh double, rh double")


@pytest.mark.parametrize(
    ("n_classes", "values", "cuts", "labels"),
    [
        (3, [1, 2, 3, 4, 5, 6, 7, 8, 9], (3, 6), [0, 0, 1, 1, 1, 2, 2, 2, 2]),
        (3, [0, 0, 0, 0, 0, 1, 2, 3, 4, 5], (0, 2), [1] * 6 + [2] * 4),
        (3, [0] * 8 + [1, 2], (0,), [1] * 10),
        (2, [0] * 6 + [1, 2, 3, 4], (0,), [1] * 10),
    ],
)
def test_cuts_are_deduplicated_without_renumbering_classes(
    spark, n_classes, values, cuts, labels
):
    df = make_precipitation_df(spark, values)
    fitted = Preparation.fit(df, QuantileClasses(n_classes))
    assert fitted.cuts == compute_exact_classes(df, [n_classes])[n_classes].cuts == cuts
    assert [row.label for row in fitted.transform(df).collect()] == labels
    bucketizer = QuantileDiscretizer(
        numBuckets=n_classes, inputCol="rh", outputCol="label"
    ).fit(df)
    assert bucketizer.getSplits() == [-inf, *cuts, inf]


def test_empty_class_is_logged(spark, caplog):
    Preparation.fit(make_precipitation_df(spark, [0, 0, 0, 1, 2, 3]))
    assert "fill only 2 of 3 classes" in caplog.text


def test_wet_label_threshold_is_inclusive(spark):
    df = make_precipitation_df(spark, [0, 0.05, 0.1, inf, None])
    labelled_df = Preparation.fit(df, WET_DRY).transform(df)
    assert [row.label for row in labelled_df.collect()] == [0, 0, 1, 1, None]


def test_features_are_lagged_measures_in_column_order(spark, awkward_dir):
    df = build_feed_table(spark, awkward_dir)
    assert feature_columns(df) == FEATURES
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="stock")
    assembled_df = assembler.transform(Preparation.fit(df, WET_DRY).transform(df))
    assert all(
        list(row.features) == list(row.stock.toArray())
        for row in assembled_df.collect()
    )


def test_rejects_invalid_training_data_and_class_settings(spark):
    with pytest.raises(ValueError, match="no feature columns"):
        Preparation.fit(make_precipitation_df(spark, [1]).drop("lag_rh"))
    with pytest.raises(ValueError, match="no training rows"):
        Preparation.fit(make_precipitation_df(spark, []))
    with pytest.raises(ValueError, match="at least 2"):
        QuantileClasses(1)
    with pytest.raises(ValueError, match="rising cuts"):
        FixedClasses((1.0, 1.0))


def test_quantile_labels_use_cuts_from_full_table(spark, any_dir):
    pdf = to_pandas_df(preparation.label_quantile(spark, any_dir))
    assert sorted(pdf.obs_id) == sorted(expected_feed_table(any_dir).obs_id)
    (cuts,) = set(pdf.cuts.map(tuple))
    assert_quantile_cuts(pdf.rh, cuts, 3)
    assert list(pdf.label) == list(assign_labels(pdf.rh, cuts))


def test_cuts_are_fitted_on_train_only_and_applied_to_both_splits(
    spark, any_dir, learned_from
):
    pdf = to_pandas_df(
        preparation.prepare_features_and_labels(spark, any_dir)
    ).sort_values("obs_id")
    expected_pdf = expected_feed_table(any_dir).sort_values("obs_id")
    assert np.array_equal(np.stack(pdf.features), expected_pdf[list(FEATURES)])
    train_pdf = pdf[pdf.split == "train"]
    assert_fraction(len(train_pdf), len(pdf), 0.7)
    assert learned_from == [set(train_pdf.obs_id)]
    (cuts,) = set(pdf.cuts.map(tuple))
    assert_quantile_cuts(train_pdf.rh, cuts, 3)
    assert list(pdf.label) == list(assign_labels(pdf.rh, cuts))


@pytest.mark.parametrize(
    "job", [preparation.assemble_features, preparation.prepare_features_and_labels]
)
def test_extreme_and_infinite_feature_values_are_preserved(spark, tmp_path, job):
    values = [1e305, -1.7e308, inf, -inf] * 3
    feed = [make_observation(i, 260, i, ddvec=value) for i, value in enumerate(values)]
    rows = (
        job(spark, write_tables(tmp_path, {"daily_obs": feed}))
        .orderBy("obs_id")
        .collect()
    )
    assert [row.features[0] for row in rows] == values[:-1]


def test_station_cuts_are_within_rank_error(spark, any_dir):
    rows = {
        row.stn: row
        for row in preparation.station_quantile_cuts(spark, any_dir).collect()
    }
    rh_by_station = expected_feed_table(any_dir).groupby("stn").rh
    assert rows.keys() == rh_by_station.groups.keys()
    for stn, values in rh_by_station:
        assert rows[stn].n_rows == len(values)
        assert is_within_rank_error(values, rows[stn].lower_cut, 1 / 3)
        assert is_within_rank_error(values, rows[stn].upper_cut, 2 / 3)


def test_feature_bin_edges_are_within_rank_error(spark, any_dir):
    pdf = expected_feed_table(any_dir)
    rows = preparation.feature_quantiles(spark, any_dir).collect()
    assert [row[:3] for row in rows] == [
        (f, n, len(pdf)) for f in FEATURES for n in range(1, 32)
    ]
    assert all(
        is_within_rank_error(pdf[row.feature], row.border, row.border_no / 32)
        for row in rows
    )


@pytest.mark.parametrize(
    "job",
    [
        preparation.label_quantile,
        preparation.prepare_features_and_labels,
        preparation.station_quantile_cuts,
        preparation.feature_quantiles,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
