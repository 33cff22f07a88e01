"""Fit a separate wet/dry decision tree for every station, regardless of its row count.

A typical station fits easily in one task, so those are trained in parallel after a single shuffle.
Stations above the large-group threshold are never collected into one task: they are binned once and
then trained level by level from distributed counts. Both strategies use the same exact bins and
split criterion, so the threshold does not affect the resulting trees.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.functions.labels import wet_label
from panelcast.models.exact_trees import (
    GAIN_TOLERANCE,
    validate_exact_settings,
    grow_trees,
)
from panelcast.models.explain import feature_name
from panelcast.models.preparation import feature_columns
from panelcast.models.settings import TREE, ModelSettings
from panelcast.models.trees import feature_matrix
from panelcast.operators.ordered import with_bin_indices
from panelcast.operators.quantiles import exact_bin_edges
from panelcast.operators.skew import join_lookup, get_large_group_threshold
from panelcast.runtime import materialize

_NODE_SCHEMA = pa.schema(
    {
        "stn": pa.int64(),
        "node_no": pa.int32(),
        "feature_no": pa.int32(),
        "threshold": pa.float64(),
        "gain": pa.float64(),
        "n_rows": pa.int64(),
        "wet_rows": pa.int64(),
    }
)


def fit_station_trees(
    df: DataFrame, settings: ModelSettings = TREE, by: str = "stn"
) -> DataFrame:
    """Fit a Gini tree per station on a forecast table and return one row per station and node.

    Roots have `node_no` 0. Split thresholds are the edges of each station's own `max_bins`
    equal-frequency bins. Set `by` to group by a different integer column.
    """
    validate_exact_settings(settings)
    features = feature_columns(df)
    group_key = F.col(by).cast("bigint").alias("stn")
    train_df = materialize(
        df.select("obs_id", group_key, wet_label().alias("label"), *features)
    )
    counts_df = train_df.groupBy("stn").count()
    large_keys_df = materialize(
        counts_df.where(F.col("count") > get_large_group_threshold(train_df)).select(
            "stn"
        )
    )

    if large_keys_df.isEmpty():
        nodes_df = _grow_in_tasks(train_df, features, settings)
    else:
        small_groups_df = join_lookup(train_df, large_keys_df, ["stn"], "left_anti")
        large_groups_df = join_lookup(train_df, large_keys_df, ["stn"], "left_semi")
        nodes_df = _grow_in_tasks(small_groups_df, features, settings)
        nodes_df = nodes_df.unionByName(
            _grow_by_levels(large_groups_df, features, settings)
        )
    # Both strategies number nodes from 1, with the children of n at 2n and 2n + 1.
    return nodes_df.withColumn("feature", feature_name(features)).selectExpr(
        f"stn AS `{by}`",
        "node_no - 1 AS node_no",
        "if(feature IS NULL, NULL, 2 * node_no - 1) AS left_no",
        "if(feature IS NULL, NULL, 2 * node_no) AS right_no",
        "feature_no",
        "feature",
        "threshold",
        "gain",
        "n_rows",
        "wet_rows",
        "double(2 * wet_rows > n_rows) AS prediction",
    )


def _grow_by_levels(
    df: DataFrame, features: Sequence[str], settings: ModelSettings
) -> DataFrame:
    edges_df = exact_bin_edges(df, "stn", features, settings.max_bins)
    joined_df = join_lookup(
        df, edges_df, ["stn"], width=len(features) * settings.max_bins
    )
    edges_by_feature = {name: F.col("borders")[i] for i, name in enumerate(features)}
    binned_df = with_bin_indices(joined_df, edges_by_feature, settings.max_bins - 1)
    return (
        grow_trees(
            binned_df, ["stn"], [f"{name}_below" for name in features], 2, settings
        )
        .join(edges_df, "stn")
        .withColumn("threshold", F.expr("borders[feature_no][threshold]"))
        .withColumn("wet_rows", F.expr("class_counts[1]"))
        .select(_NODE_SCHEMA.names)
    )


def _grow_in_tasks(
    df: DataFrame, features: Sequence[str], settings: ModelSettings
) -> DataFrame:
    def fit_group(group: pa.Table) -> pa.Table:
        labels = np.asarray(group.column("label")).astype(np.intp)
        nodes = _grow_single_tree(feature_matrix(group, features), labels, settings)
        stn = group.column("stn")[0].as_py()
        return pa.Table.from_pylist(
            [{"stn": stn, **node} for node in nodes], _NODE_SCHEMA
        )

    return (
        df.drop("obs_id")
        .groupBy("stn")
        .applyInArrow(fit_group, from_arrow_schema(_NODE_SCHEMA))
    )


def _grow_single_tree(
    values: np.ndarray, labels: np.ndarray, settings: ModelSettings
) -> Iterator[dict]:
    n_features = len(values)
    n_bins = settings.max_bins
    edge_indices = -(-np.arange(1, n_bins + 1) * len(labels) // n_bins) - 1
    bin_edges = np.sort(values, axis=1)[:, edge_indices]
    bins = np.stack([np.searchsorted(*pair) for pair in zip(bin_edges, values)], axis=1)
    cells = (np.arange(n_features) * n_bins + bins) * 2 + labels[:, None]

    stack = [(1, np.arange(len(labels)))]
    while stack:
        node_no, row_indices = stack.pop()
        node = {
            "node_no": node_no,
            "n_rows": len(row_indices),
            "wet_rows": int(labels[row_indices].sum()),
        }
        if node_no.bit_length() <= settings.max_depth:
            counts = np.bincount(
                cells[row_indices].ravel(), minlength=n_features * n_bins * 2
            )
            gains = _gini_gains(
                counts.reshape(n_features, n_bins, 2), settings.min_child_rows
            )
            feature, split_bin = divmod(
                np.argmax(gains >= gains.max() - GAIN_TOLERANCE), n_bins
            )
            gain = gains[feature, split_bin]
            if gain > GAIN_TOLERANCE and gain >= settings.min_info_gain:
                node |= {
                    "feature_no": feature,
                    "threshold": bin_edges[feature, split_bin],
                    "gain": gain,
                }
                goes_left = bins[row_indices, feature] <= split_bin
                stack += [
                    (2 * node_no, row_indices[goes_left]),
                    (2 * node_no + 1, row_indices[~goes_left]),
                ]
        yield node


def _gini_gains(counts: np.ndarray, min_child_rows: int) -> np.ndarray:
    """Compute `gains[feature][split_bin]` from `counts[feature][bin][label]`.

    The gain is 0 where either child would have fewer than `min_child_rows` rows.
    """

    def weighted_purity(class_counts: np.ndarray) -> np.ndarray:
        return (class_counts**2).sum(axis=-1) / np.maximum(class_counts.sum(axis=-1), 1)

    left = counts.cumsum(axis=1, dtype=np.float64)
    totals = left[0, -1]
    right = totals - left
    is_valid = np.minimum(left.sum(axis=-1), right.sum(axis=-1)) >= min_child_rows
    return (
        is_valid
        * (weighted_purity(left) + weighted_purity(right) - weighted_purity(totals))
        / totals.sum()
    )
