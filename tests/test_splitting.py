import pytest

from panelcast.models.search import TREE_GRID
from panelcast.operators import splitting
from panelcast.queries import preparation
from tests.checks import assert_fraction, expected_feed_table, to_pandas_df


def ids(frame):
    return {row.obs_id for row in frame.collect()}


@pytest.fixture
def rows(spark):
    return spark.range(20_000).selectExpr("id AS obs_id", "id % 45 AS stn")


def test_splits_are_disjoint_complete_and_independent_of_partitioning(rows):
    train_ids, test_ids = map(ids, splitting.train_test_split(rows))
    assert not train_ids & test_ids and len(train_ids | test_ids) == 20_000
    assert ids(splitting.train_test_split(rows.repartition(3))[0]) == train_ids
    assert ids(splitting.train_test_split(rows, seed=1)[0]) != train_ids


def test_holdout_is_independent_of_train_test_split_with_same_seed(rows):
    train_df, _ = splitting.train_test_split(rows, seed=5)
    assert_fraction(TREE_GRID.divide(train_df, seed=5)[1].count(), 20_000, 0.07)


def test_random_split_preserves_train_fraction_per_station_and_year(spark, any_dir):
    pdf = to_pandas_df(preparation.train_test_split(spark, any_dir))
    assert sorted(pdf.obs_id) == sorted(expected_feed_table(any_dir).obs_id)
    is_train = pdf.split == "train"
    assert_fraction(is_train.sum(), len(pdf), 0.7)
    for key in (pdf.stn, pdf.obs_date.map(lambda date: date.year)):
        for _, group in is_train.groupby(key):
            assert_fraction(group.sum(), len(group), 0.7, spread=3)


@pytest.mark.parametrize(("stations", "held_out"), [(1, 0), (2, 1), (5, 2), (44, 13)])
def test_entity_split_rounds_holdout_to_nearest_whole_station(
    rows, tiny_groups, stations, held_out
):
    split_df = splitting.with_entity_split(rows.where(f"stn < {stations}"))
    splits = [row.split for row in split_df.select("stn", "split").distinct().collect()]
    assert (len(splits), splits.count("test")) == (stations, held_out)


@pytest.mark.parametrize("share", [0, 1, 70])
def test_random_split_rejects_out_of_range_train_fraction(rows, share):
    with pytest.raises(ValueError, match="train share"):
        splitting.with_random_split(rows, share)
