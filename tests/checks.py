"""Assertion helpers and brute-force reference implementations of the library's Spark logic."""

from collections import Counter
from functools import cache
from math import isclose, isnan, sqrt

import duckdb
import numpy as np
from pytest import approx

from panelcast.queries.sql import load_statement
from panelcast.schema import FEATURES
from panelcast.sources.tables import SCHEMAS


@cache
def by_sql(name, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            # Parquet statistics exclude NaN, and DuckDB relies on them unless can_have_nan is set.
            source = (
                f"FROM read_parquet('{data_dir}/{table}.parquet', can_have_nan = true)"
            )
            connection.sql(source).create_view(table)
        return connection.sql(load_statement(name)).to_arrow_table()


def expected_feed_table(data_dir):
    return by_sql("forecast_table", data_dir).to_pandas()


def expected_text_table(data_dir):
    return by_sql("forecast_table_from_text", data_dir).to_pandas()


def to_records(df):
    return df.toArrow().to_pylist()


def to_pandas_df(df):
    return df.toArrow().to_pandas()


def collect_obs_ids(df):
    return frozenset(df.select("obs_id").toArrow()["obs_id"].to_pylist())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, list):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if isnan(value) else (1, round(value, 6))
    return (0, 0) if value is None else (1, value)


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            isnan(left) and isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of row dicts match, ignoring row order and floating-point error."""
    assert len(actual) == len(expected)
    sorted_rows = [
        sorted(([*r.values()] for r in rows), key=_sort_key)
        for rows in (actual, expected)
    ]
    assert [pair for pair in zip(*sorted_rows) if not _is_close(*pair)][:3] == []


def assert_matches_sql(df, name, data_dir):
    expected = by_sql(name, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(to_records(df), expected.to_pylist())


def assign_labels(values, cuts):
    return np.array([sum(cut <= value for cut in cuts) for value in values], dtype=int)


def majority_share(labels):
    return max(Counter(labels).values()) / len(labels)


def is_within_rank_error(values, cut, probability):
    """Return whether `cut` occurs in `values` within the allowed rank error of the quantile."""
    values = np.sort(values)
    min_rank = np.searchsorted(values, cut, "left") + 1
    max_rank = np.searchsorted(values, cut, "right")
    tolerance = 0.001 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= probability * len(values) <= max_rank + tolerance
    )


def assert_quantile_cuts(values, cuts, n_classes):
    probabilities = [i / n_classes for i in range(1, n_classes)]
    assert list(cuts) == sorted(set(cuts))
    assert all(
        any(is_within_rank_error(values, cut, p) for cut in cuts) for p in probabilities
    )
    assert all(
        any(is_within_rank_error(values, cut, p) for p in probabilities) for cut in cuts
    )


def assert_fraction(count, total, expected_fraction, spread=2):
    assert abs(count - expected_fraction * total) <= spread * sqrt(total)


def assert_metrics_match_confusion(row):
    matrix = np.array(row["confusion"])
    class_stats = [
        (matrix[c].sum(), matrix[:, c].sum(), matrix[c, c]) for c in range(len(matrix))
    ]
    total = matrix.sum()
    assert row["accuracy"] == row["weighted_recall"] == approx(matrix.trace() / total)
    assert row["weighted_precision"] == approx(
        sum(n_true * tp / n_pred for n_true, n_pred, tp in class_stats if n_pred)
        / total
    )
    assert row["f1"] == approx(
        sum(
            n_true * 2 * tp / (n_true + n_pred)
            for n_true, n_pred, tp in class_stats
            if n_true
        )
        / total
    )


def gain_over_majority_baseline(confusion):
    matrix = np.array(confusion)
    return (matrix.trace() - matrix.sum(axis=1).max()) / matrix.sum()


def route_rows_to_nodes(nodes, table):
    """Map each `node_no` of a single tree to a boolean mask of the rows that reach that node."""
    nodes_by_no = {node["node_no"]: node for node in nodes}
    node_masks = {}
    stack = [(0, np.ones(len(table), dtype=bool))]
    while stack:
        node_no, mask = stack.pop()
        node_masks[node_no], node = mask, nodes_by_no[node_no]
        if node["feature"] is not None:
            left = (table[node["feature"]] <= node["threshold"]).to_numpy()
            stack += [(node["left_no"], mask & left), (node["right_no"], mask & ~left)]
    assert len(node_masks) == len(nodes)
    return node_masks


def gini(labels):
    return 1 - sum((count / len(labels)) ** 2 for count in np.bincount(labels))


def split_gain(labels, left):
    weighted_impurity = left.sum() * gini(labels[left]) + (~left).sum() * gini(
        labels[~left]
    )
    return gini(labels) - weighted_impurity / len(labels)


def brute_force_tree(table, labels, node_no=1, depth=0):
    """Yield the nodes of a Gini decision tree (max depth 5) built by exhaustive split search."""
    candidates = []
    for feature in FEATURES if depth < 5 else ():
        values = table[feature].to_numpy()
        for threshold in np.unique(values):
            left = values <= threshold
            if 50 <= left.sum() <= len(left) - 50:
                candidates.append(
                    (feature, float(threshold), float(split_gain(labels, left)))
                )
    best_gain = max((gain for *_, gain in candidates), default=0)
    best_splits = (
        c for c in candidates if best_gain > 1e-12 and c[2] >= best_gain - 1e-12
    )
    feature, threshold, gain = next(best_splits, (None, None, None))
    yield {
        "node_no": node_no,
        "depth": depth,
        "feature": feature,
        "threshold": threshold,
        "gain": gain,
        "n_rows": len(labels),
        "prediction": float(np.bincount(labels).argmax()),
    }
    if feature is not None:
        left = (table[feature] <= threshold).to_numpy()
        yield from brute_force_tree(table[left], labels[left], 2 * node_no, depth + 1)
        yield from brute_force_tree(
            table[~left], labels[~left], 2 * node_no + 1, depth + 1
        )
