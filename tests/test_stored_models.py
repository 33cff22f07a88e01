from dataclasses import replace

import pytest

from panelcast.models import explain, registry, scoring
from panelcast.models.registry import ModelRegistry
from panelcast.queries.inputs import materialize_feed_table
from tests.checks import assert_same_rows, get_executed_plan, to_records


@pytest.fixture(scope="module")
def table(spark, awkward_dir):
    return materialize_feed_table(spark, awkward_dir)


@pytest.fixture
def models(spark, awkward_dir):
    return ModelRegistry.read(spark, awkward_dir)


def test_scoring_with_small_models_avoids_shuffle(models, table):
    assert "Exchange" not in get_executed_plan(scoring.score_table(models, table))


@pytest.mark.parametrize(
    "job",
    [
        scoring.score_table,
        scoring.yearly_metrics,
        scoring.boosting_curve,
        scoring.forest_curve,
        explain.rule_coverage,
    ],
)
def test_cogroup_fallback_matches_broadcast_results(models, table, job, monkeypatch):
    monkeypatch.setattr(registry, "ROWS_PER_BLOCK", 500)
    cogrouped_df = job(replace(models, max_broadcast_nodes=10), table)
    assert "FlatMapCoGroupsInArrow" in get_executed_plan(cogrouped_df)
    assert_same_rows(to_records(cogrouped_df), to_records(job(models, table)))


def test_rows_are_replicated_once_per_model_group(models, table, monkeypatch):
    two_group_registry = replace(models, max_broadcast_nodes=models.nodes.count() - 1)
    monkeypatch.setattr(
        ModelRegistry, "_meet", lambda _, shuffled_df, *args: shuffled_df
    )
    assert two_group_registry.apply(table, [], None, "").count() == 2 * table.count()


def test_scoring_empty_blocks_returns_no_rows(models, table):
    empty_df = table.filter("rh < 0")
    assert (
        scoring.score_table(replace(models, max_broadcast_nodes=10), empty_df).collect()
        == []
    )


def test_scoring_with_empty_registry_returns_no_rows(models, table):
    assert (
        scoring.score_table(models.of_kind("tree").of_kind("forest"), table).collect()
        == []
    )
