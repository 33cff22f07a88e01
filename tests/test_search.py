import pytest

from panelcast.models import search
from panelcast.models.forecaster import Forecaster
from panelcast.models.preparation import Preparation
from panelcast.models.search import FOREST_GRID, TREE_GRID, ParameterGrid
from panelcast.models.settings import FOREST, TREE
from panelcast.plans.resumable_search import ResumableSearch
from panelcast.queries.inputs import materialize_feed_table
from panelcast.runtime import run_in_parallel
from tests.checks import collect_obs_ids

FOREST_AXES = {
    "max_depth": (2, 3),
    "min_info_gain": (0.001, 0.005, 0.02),
    "num_trees": (20, 50),
}


@pytest.fixture(scope="module")
def table(spark, data_dir):
    return materialize_feed_table(spark, data_dir)


def test_default_grids_enumerate_with_last_axis_varying_fastest():
    trees = TREE_GRID.candidates()
    forests = FOREST_GRID.candidates()
    assert (len(trees), len(forests)) == (54, 96)
    assert list(TREE_GRID.point(trees[28]).values()) == ["entropy", 1, 0.01, 50]
    assert list(FOREST_GRID.point(forests[7]).values()) == ["gini", 2, 0.005, 20, 50]
    assert (
        len(search.group_into_families(trees)),
        len(search.group_into_families(forests)),
    ) == (6, 12)


@pytest.mark.parametrize(
    "grid",
    [
        TREE_GRID,
        ParameterGrid(TREE, {"max_depth": (0, 2, 5, 7, 10)}, 0.3),
        ParameterGrid(FOREST, FOREST_AXES, 0.3),
    ],
    ids=["trees", "depths", "forests"],
)
def test_shared_fit_scores_match_per_candidate_fits(spark, table, grid):
    train_df, holdout_df = grid.divide(table, seed=3)
    preparation = Preparation.fit(train_df)
    candidates = grid.candidates()
    families = search.fit_families(train_df, candidates, preparation)
    confusions = search.evaluate_families(holdout_df, families, preparation)
    n_leaves = {
        candidate_id: n
        for family in families
        for candidate_id, n in family.n_leaves.items()
    }

    def fit_and_evaluate(settings):
        model = Forecaster.fit_with(train_df, settings, preparation)
        trees = (
            [model.classifier] if settings.kind == "tree" else model.classifier.trees
        )
        return model.evaluate(holdout_df).counts.tolist(), sum(
            (t.numNodes + 1) // 2 for t in trees
        )

    expected = run_in_parallel(spark, fit_and_evaluate, candidates.values())
    assert [
        (confusions[i].counts.tolist(), n_leaves[i]) for i in candidates
    ] == expected


def test_candidates_exclude_holdout_and_best_model_is_refit_on_all_rows(
    table, learned_from
):
    grid = ParameterGrid(TREE, {"min_child_rows": (20, 50)}, 0.3)
    search.tune(table, grid, seed=3)
    train_ids = collect_obs_ids(table) - collect_obs_ids(grid.divide(table, seed=3)[1])
    assert learned_from == [train_ids] * 3 + [collect_obs_ids(table)] * 2


def test_resumed_search_skips_completed_fits(table, tmp_path, monkeypatch):
    fit_calls = []
    original_fit_with = Forecaster.fit_with

    def fail_on_third_fit(train_df, settings, *args):
        fit_calls.append(settings)
        if len(fit_calls) == 3:
            raise InterruptedError
        return original_fit_with(train_df, settings, *args)

    monkeypatch.setattr(Forecaster, "fit_with", fail_on_third_fit)
    with pytest.raises(InterruptedError):
        ResumableSearch(table, TREE_GRID, str(tmp_path)).run(fits_per_commit=1)
    resumed_search = ResumableSearch(table, TREE_GRID, str(tmp_path))
    resumed_search.run()
    resumed_search.run()
    assert len(fit_calls) == 7 and not set(fit_calls[:2]) & set(fit_calls[3:])

    scores_df = resumed_search.scores()
    assert dict(scores_df.groupBy("attempt").count().collect()) == {1: 18, 2: 36}
    uninterrupted_df = search.Search.run(table, TREE_GRID).scores()
    assert (
        scores_df.select(uninterrupted_df.columns).collect()
        == uninterrupted_df.collect()
    )


def test_resume_rejects_changed_data_or_seed(table, tmp_path):
    ResumableSearch(table, TREE_GRID, str(tmp_path)).run(max_fits=0)
    with pytest.raises(ValueError, match="checksum"):
        ResumableSearch(
            table.withColumn("rh", table.rh + 1), TREE_GRID, str(tmp_path)
        ).run()
    with pytest.raises(ValueError, match="seed"):
        ResumableSearch(table, TREE_GRID, str(tmp_path), seed=1).run()
