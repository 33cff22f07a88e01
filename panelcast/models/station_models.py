"""Persisted per-station wet/dry trees, with a pooled fallback for stations with little history.

The trees are stored in the `tree_models` and `tree_nodes` tables (see `registry`). Each model also
records its `stn`, which is null for the pooled tree.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.models.registry import ModelRegistry
from panelcast.models.settings import TREE, ModelSettings
from panelcast.models.station_trees import fit_station_trees
from panelcast.models.trees import Ensemble
from panelcast.operators.skew import join_lookup
from panelcast.runtime import materialize
from panelcast.schema import FEATURES, TARGET, WET_THRESHOLD
from panelcast.sources.tables import table_path

MIN_STATION_ROWS = 100

_POOLED_MODEL_ID = 0


def store_station_models(
    train_df: DataFrame,
    model_dir: str,
    settings: ModelSettings = TREE,
    min_rows: int = MIN_STATION_ROWS,
) -> None:
    """Fit the pooled and per-station trees and write them to new tables in `model_dir`.

    Only stations with at least `min_rows` rows get their own tree.
    """
    stations_df = materialize(
        train_df.groupBy("stn")
        .count()
        .filter(F.col("count") >= min_rows)
        .select(
            "stn",
            (F.monotonically_increasing_id() + _POOLED_MODEL_ID + 1).alias("model_id"),
        )
    )
    df = train_df.select("obs_id", "stn", TARGET, *FEATURES)
    pooled_id = F.lit(_POOLED_MODEL_ID).alias("model_id")
    combined_df = join_lookup(df, stations_df, ["stn"]).unionByName(
        df.select("*", pooled_id)
    )
    fit_station_trees(combined_df, settings, by="model_id").selectExpr(
        f"model_id * {2 ** (settings.max_depth + 1)} + node_no AS node_id",
        "model_id",
        "0 AS tree_no",
        "node_no",
        *(
            f"coalesce({name}, -1) AS {name}"
            for name in ("left_no", "right_no", "feature_no")
        ),
        *(f"coalesce({name}, 0D) AS {name}" for name in ("threshold", "gain")),
        "n_rows",
        "array(n_rows - wet_rows, wet_rows) AS class_counts",
        "0D AS leaf_value",
    ).write.parquet(table_path(model_dir, "tree_nodes"))

    stations_df.unionByName(
        train_df.limit(1).select(pooled_id), allowMissingColumns=True
    ).selectExpr(
        "model_id",
        "coalesce(concat('station ', stn), 'pooled') AS model_name",
        "'tree' AS kind",
        f"array({WET_THRESHOLD}D) AS cuts",
        "array(1D) AS tree_weights",
        "stn",
    ).write.parquet(
        table_path(model_dir, "tree_models")
    )


def score_by_station(
    model_dir: str, df: DataFrame, keep: Sequence[str] = ("obs_id",)
) -> DataFrame:
    """Score each row of a stored forecast table with the trees saved in `model_dir`.

    Returns the `keep` columns plus the leaf and wet-day probability from both the station's tree
    (null if it has none) and the pooled tree. `prediction` uses the station's tree if available and
    falls back to the pooled tree.
    """
    registry = ModelRegistry.read(df.sparkSession, model_dir)
    models_df = df.sparkSession.read.parquet(table_path(model_dir, "tree_models"))
    joined_df = join_lookup(df, models_df.select("stn", "model_id"), ["stn"], "left")

    passthrough_cols = list(dict.fromkeys([*keep, *FEATURES]))
    scored_df = _predict_leaves(
        registry.apply_own,
        joined_df.filter("model_id IS NOT NULL"),
        passthrough_cols,
        "station",
    )
    unmatched_df = joined_df.filter("model_id IS NULL").select(passthrough_cols)
    return _predict_leaves(
        registry.only(models_df.filter("stn IS NULL")).apply,
        scored_df.unionByName(unmatched_df, allowMissingColumns=True),
        [*keep, "station_leaf", "station_probability"],
        "pooled",
    ).selectExpr(
        *keep,
        "station_leaf IS NOT NULL AS has_station_tree",
        "station_leaf",
        "station_probability",
        "pooled_leaf",
        "pooled_probability",
        "double(coalesce(station_probability, pooled_probability) > 0.5) AS prediction",
    )


def _predict_leaves(
    apply_fn: Callable, df: DataFrame, keep: Sequence[str], prefix: str
) -> DataFrame:
    def predict_batch(
        model: Ensemble, batch: pa.RecordBatch, matrix: np.ndarray
    ) -> dict:
        (tree,) = model.trees
        leaf_indices = tree.route(matrix)
        return {
            **{name: batch.column(name) for name in keep},
            f"{prefix}_leaf": tree.node_no[leaf_indices].astype(np.int32),
            f"{prefix}_probability": tree.shares[1, leaf_indices],
        }

    keep_schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in df.select(*keep).dtypes
    )
    return apply_fn(
        df,
        keep,
        predict_batch,
        f"{keep_schema}, {prefix}_leaf int, {prefix}_probability double",
    )
