"""Tree and forest grid search by accuracy on a single holdout set, with few passes over the data.

Candidates that differ only in `max_depth` or `min_info_gain` form a *family*. Every member can be
derived exactly by pruning the most permissive one, since stricter limits only stop the same tree
earlier. So one model is fitted per family (6 fits instead of 54 and 12 instead of 96 for the
standard grids), and one pass over the holdout set scores every candidate. On a large table, the
families also share their training passes.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.evaluation import Confusion
from panelcast.models.forecaster import Forecaster
from panelcast.models.preparation import Preparation
from panelcast.models.settings import FOREST, TERCILES, TREE, Classes, ModelSettings
from panelcast.models.shared_growth import grow_ensembles
from panelcast.models.trees import Ensemble, feature_matrix, most_probable_class
from panelcast.operators.splitting import DEFAULT_SEED, train_test_split
from panelcast.runtime import run_in_parallel, create_small_dataframe

# Model settings keyed by candidate id.
Candidates = Mapping[int, ModelSettings]

LARGE_SEARCH_SETTING = "spark.panelcast.largeSearchRows"
DEFAULT_LARGE_SEARCH_ROWS = 400_000

_SQL_TYPES = {str: "string", int: "int", float: "double"}


@dataclass(frozen=True)
class ParameterGrid:
    """Hyperparameter values to try on top of `base`, and the fraction of rows to hold out."""

    base: ModelSettings
    axes: Mapping[str, Sequence[Any]]
    holdout_share: float

    def __post_init__(self) -> None:
        if self.base.kind == "boosted":
            raise ValueError("only trees and forests can be searched")

    def candidates(self) -> dict[int, ModelSettings]:
        """Return every combination, numbered from 0 with the last axis varying fastest."""
        points = product(*self.axes.values())
        return dict(
            enumerate(replace(self.base, **dict(zip(self.axes, p))) for p in points)
        )

    def point(self, settings: ModelSettings) -> dict[str, Any]:
        """Return the values of the grid's hyperparameters in `settings`."""
        return {name: getattr(settings, name) for name in self.axes}

    @property
    def point_schema(self) -> str:
        params = self.point(self.base)
        return ", ".join(
            f"{name} {_SQL_TYPES[type(value)]}" for name, value in params.items()
        )

    def divide(self, train_df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
        """Split into fit and holdout sets, independently of a train/test split with this seed."""
        return train_test_split(train_df, 1 - self.holdout_share, f"holdout {seed}")


TREE_GRID = ParameterGrid(
    TREE,
    {
        "impurity": ("gini", "entropy"),
        "max_depth": (1, 2, 3),
        "min_info_gain": (0.01, 0.02, 0.04),
        "min_child_rows": (20, 50, 100),
    },
    holdout_share=0.1,
)

FOREST_GRID = ParameterGrid(
    FOREST,
    {
        "impurity": ("gini", "entropy"),
        "max_depth": (2, 3),
        "min_info_gain": (0.001, 0.005, 0.01, 0.02),
        "min_child_rows": (20, 50, 100),
        "num_trees": (20, 50),
    },
    holdout_share=0.15,
)


def group_into_families(candidates: Candidates) -> list[dict[int, ModelSettings]]:
    """Group the candidates that can be derived from the same fitted model."""
    families = defaultdict(dict)
    for candidate_id, settings in candidates.items():
        families[replace(settings, max_depth=0, min_info_gain=0.0)][candidate_id] = (
            settings
        )
    return list(families.values())


def _most_permissive_settings(family: Candidates) -> ModelSettings:
    members = list(family.values())
    return replace(
        members[0],
        max_depth=max(member.max_depth for member in members),
        min_info_gain=min(member.min_info_gain for member in members),
    )


@dataclass(frozen=True, eq=False)
class FittedFamily:
    """A family's most permissive model, with a `votes[class][member][leaf]` array per tree."""

    members: tuple[int, ...]
    model: Ensemble
    votes: tuple[np.ndarray, ...]
    n_leaves: dict[int, int]

    @classmethod
    def of(cls, family: Candidates, model: Ensemble) -> "FittedFamily":
        votes, n_leaves = [], dict.fromkeys(family, 0)
        for tree in model.trees:
            node_votes = tree.shares / len(model.trees)
            tree_votes = np.zeros((len(node_votes), len(family), len(tree.right)))
            for i, (candidate_id, member) in enumerate(family.items()):
                terminal_nodes = tree.cut_back(member.max_depth, member.min_info_gain)
                tree_votes[:, i] = node_votes[:, terminal_nodes]
                n_leaves[candidate_id] += len(set(terminal_nodes[tree.leaves]))
            votes.append(tree_votes)
        return cls(tuple(family), model, tuple(votes), n_leaves)

    def predictions(self, matrix: np.ndarray) -> np.ndarray:
        """Return `predictions[member][row]`, traversing each tree once for all members."""
        total_votes = np.zeros((matrix.shape[1], *self.votes[0].shape[:2]))
        for tree, votes in zip(self.model.trees, self.votes):
            total_votes += np.moveaxis(votes, -1, 0).take(tree.route(matrix), axis=0)
        return most_probable_class(np.moveaxis(total_votes, 0, -1))


def fit_families(
    train_df: DataFrame,
    candidates: Candidates,
    preparation: Preparation,
    seed: int = DEFAULT_SEED,
) -> list[FittedFamily]:
    """Fit one model per candidate family.

    Families are fitted in parallel, unless there are too many rows for each fit to cache its own
    copy. In that case they are trained together in shared passes.
    """
    spark = train_df.sparkSession
    families = group_into_families(candidates)
    row_threshold = int(
        spark.conf.get(LARGE_SEARCH_SETTING, str(DEFAULT_LARGE_SEARCH_ROWS))
    )
    if train_df.count() > row_threshold:
        models = grow_ensembles(
            train_df, list(map(_most_permissive_settings, families)), preparation, seed
        )
        return list(map(FittedFamily.of, families, models))

    def fit_family(family: Candidates) -> FittedFamily:
        forecaster = Forecaster.fit_with(
            train_df, _most_permissive_settings(family), preparation, seed
        )
        return FittedFamily.of(family, forecaster.ensemble())

    return run_in_parallel(spark, fit_family, families)


def evaluate_families(
    df: DataFrame, families: Sequence[FittedFamily], preparation: Preparation
) -> dict[int, Confusion]:
    """Compute every candidate's confusion matrix in a single pass, keyed by candidate id."""
    features = preparation.features
    target = preparation.target
    n_labels = preparation.n_labels
    candidate_ids = [
        candidate_id for family in families for candidate_id in family.members
    ]

    def count_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(candidate_ids) * n_labels * n_labels, dtype=np.int64)
        offsets = np.arange(len(candidate_ids))[:, None] * n_labels * n_labels
        for batch in batches:
            matrix = feature_matrix(batch, features)
            labels = families[0].model.labels(batch.column(target))
            predictions = np.concatenate(
                [family.predictions(matrix) for family in families]
            )
            cells = offsets + labels * n_labels + predictions
            counts += np.bincount(cells.ravel(), minlength=len(counts))
        yield pa.record_batch({"cell": np.arange(len(counts)), "n_rows": counts})

    totals_df = (
        df.select(target, *features)
        .mapInArrow(count_cells, "cell bigint, n_rows bigint")
        .groupBy("cell")
        .agg(F.sum("n_rows"))
    )
    matrices = np.zeros((len(candidate_ids), n_labels, n_labels), dtype=np.int64)
    for cell, n_rows in totals_df.collect():
        matrices.flat[cell] = n_rows
    return {
        candidate_id: Confusion(matrix)
        for candidate_id, matrix in zip(candidate_ids, matrices)
    }


@dataclass(frozen=True)
class Search:
    """Holdout results for every candidate in a grid search."""

    spark: SparkSession
    grid: ParameterGrid
    results: Mapping[int, Confusion]

    @classmethod
    def run(
        cls,
        train_df: DataFrame,
        grid: ParameterGrid,
        classes: Classes = TERCILES,
        seed: int = DEFAULT_SEED,
    ) -> "Search":
        """Fit class boundaries and candidates on one split of `train_df` and score on the other."""
        fit_df, holdout_df = grid.divide(train_df, seed)
        preparation = Preparation.fit(fit_df, classes)
        families = fit_families(fit_df, grid.candidates(), preparation, seed)
        return cls(
            train_df.sparkSession,
            grid,
            evaluate_families(holdout_df, families, preparation),
        )

    @property
    def ranking(self) -> list[int]:
        """Candidate ids by descending accuracy, with ties broken by lowest id."""
        accuracy = {
            candidate_id: result.accuracy or 0
            for candidate_id, result in self.results.items()
        }
        return sorted(
            accuracy, key=lambda candidate_id: (-accuracy[candidate_id], candidate_id)
        )

    @property
    def best_settings(self) -> ModelSettings:
        return self.grid.candidates()[self.ranking[0]]

    @property
    def best_result(self) -> Confusion:
        return self.results[self.ranking[0]]

    def scores(self, top: int | None = None) -> DataFrame:
        """Return each candidate's settings, accuracy and rank, optionally only the `top` best."""
        candidates = self.grid.candidates()
        return create_small_dataframe(
            self.spark,
            (
                {
                    "candidate_id": candidate_id,
                    **self.grid.point(candidates[candidate_id]),
                    "holdout_rows": self.results[candidate_id].n_rows,
                    "majority_share": self.results[candidate_id].majority_share,
                    "accuracy": self.results[candidate_id].accuracy,
                    "rank": rank,
                }
                for rank, candidate_id in enumerate(self.ranking[:top], start=1)
            ),
            f"candidate_id int, {self.grid.point_schema}, holdout_rows bigint, "
            "majority_share double, accuracy double, rank int",
        )


def tune(
    train_df: DataFrame,
    grid: ParameterGrid,
    classes: Classes = TERCILES,
    seed: int = DEFAULT_SEED,
) -> tuple[Search, Forecaster]:
    """Search the grid, then refit the best candidate and class boundaries on all of `train_df`."""
    search = Search.run(train_df, grid, classes, seed)
    return search, Forecaster.fit(train_df, search.best_settings, classes, seed=seed)
