import pytest

from panelcast.queries import preparation, text
from tests.failures import assert_survives_lost_shuffles


@pytest.mark.parametrize(
    "job", [preparation.train_test_split, text.forecast_table_from_text]
)
def test_sliced_lags_and_splits_match_after_shuffle_loss(
    spark, awkward_dir, tiny_groups, job
):
    assert_survives_lost_shuffles(spark, job, awkward_dir)
