import pytest

import corpus_pipeline
from panelcast.llm import queries
from tests.failures import assert_survives_lost_shuffles


@pytest.mark.parametrize(
    "job", [corpus_pipeline.run, queries.kd_tree_shards, queries.toxicity_scores]
)
def test_recomputation_after_shuffle_loss_is_deterministic(spark, data_dir, job):
    assert_survives_lost_shuffles(spark, job, data_dir)
