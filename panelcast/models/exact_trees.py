"""Deterministic Gini decision trees trained on exact counts.

MLlib derives split thresholds from a sample, which depends on the partitioning. Here every value of
every feature is a candidate. Each level takes one pass that counts classes per node, feature and
value; the counts are partially aggregated before the shuffle, and the input rows are not sorted.
Any number of trees, one per group, can be trained in the same passes.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from panelcast.functions.labels import bucketize, wet_label
from panelcast.models.explain import majority_class, feature_name
from panelcast.models.preparation import feature_columns
from panelcast.models.settings import TREE, ModelSettings
from panelcast.operators.ordered import with_running_totals
from panelcast.operators.quantiles import compute_exact_classes
from panelcast.operators.skew import join_lookup, find_large_groups
from panelcast.runtime import materialize, materialized, create_small_dataframe
from panelcast.schema import TARGET

# Gains within this tolerance are ties, so floating-point error cannot decide between two splits.
GAIN_TOLERANCE = 1e-12


def validate_exact_settings(settings: ModelSettings) -> None:
    if (settings.kind, settings.impurity) != ("tree", "gini") or settings.max_depth < 1:
        raise ValueError("exact trees are single Gini trees with a depth of at least 1")


def grow_trees(
    labelled: DataFrame,
    by: Sequence[str],
    features: Sequence[str],
    n_labels: int,
    settings: ModelSettings = TREE,
) -> DataFrame:
    """Fit one unpruned tree per `by` group (a single tree if `by` is empty) and return the nodes.

    The input requires `obs_id`, `label` and the feature columns. The root is `node_no` 1. Rows at
    or below a node's `threshold` go to node 2 * node_no, and the rest to 2 * node_no + 1.
    `feature_no`, `threshold` and `gain` are null for leaves. Ties in gain are broken by feature
    order, then by lowest threshold.
    """
    validate_exact_settings(settings)
    node = [*by, "node_no"]
    root_rows = labelled.select(
        "obs_id", *by, F.lit(1).alias("node_no"), "label", *features
    )
    counts = F.array(
        *(F.expr(f"count_if(label = {label})") for label in range(n_labels))
    )

    def choose_splits(values: DataFrame, large_groups: Sequence[Row]) -> DataFrame:
        candidates = _candidate_splits(
            values, node, n_labels, settings.min_child_rows, large_groups
        )
        eligible = candidates.filter(f"gain > 0 AND gain >= {settings.min_info_gain}D")
        return materialize(
            _select_best_splits(eligible, node).filter(
                F.col("greatest") > GAIN_TOLERANCE
            )
        )

    with ExitStack() as stack:
        rows = stack.enter_context(materialized(root_rows))
        roots = materialize(rows.groupBy(*node).agg(counts.alias("class_counts")))
        level_splits, large_groups = [], []
        for _ in range(settings.max_depth):
            if level_splits:
                # Release the previous level's rows once the next level has been materialized.
                with stack.pop_all():
                    child_rows = _route_to_children(
                        rows, level_splits[-1], node, features
                    )
                    rows = stack.enter_context(materialized(child_rows))
            values = _value_counts(rows, node, features, n_labels)
            if level_splits and not large_groups:
                # Skip the skew check: no parent had high cardinality, so no child can.
                level_splits.append(choose_splits(values, large_groups))
            else:
                with materialized(values) as materialized_values:
                    large_groups = find_large_groups(
                        materialized_values, [*node, "feature_no"]
                    )
                    level_splits.append(
                        choose_splits(materialized_values, large_groups)
                    )
    return _list_nodes(roots, reduce(DataFrame.unionByName, level_splits), by)


def fit_reproducible_tree(
    df: DataFrame, num_classes: int = 3, settings: ModelSettings = TREE
) -> DataFrame:
    """Fit an exact tree on a forecast table, with exact class boundaries, and return its nodes."""
    boundaries = compute_exact_classes(df, [num_classes])[num_classes].cuts
    labelled = df.withColumn("label", bucketize(TARGET, boundaries))
    features = feature_columns(df)
    nodes = grow_trees(labelled, [], features, len(boundaries) + 1, settings)
    named_nodes = nodes.withColumn("feature_no", feature_name(features))
    return named_nodes.withColumnRenamed("feature_no", "feature")


def best_wet_dry_splits(
    df: DataFrame, min_child_rows: int = TREE.min_child_rows
) -> DataFrame:
    """Find the threshold that best separates wet from dry days for each feature independently.

    A feature gets nulls if no threshold leaves at least `min_child_rows` rows in both children.
    """
    features = feature_columns(df)
    values = materialize(
        _value_counts(df.withColumn("label", wet_label()), [], features, 2)
    )
    best_splits = _select_best_splits(
        _candidate_splits(values, [], 2, min_child_rows), ["feature_no"]
    )
    feature_names = create_small_dataframe(
        df.sparkSession,
        ({"feature_no": i, "feature": name} for i, name in enumerate(features)),
        "feature_no int, feature string",
    )
    return feature_names.join(best_splits, "feature_no", "left").selectExpr(
        "feature",
        "threshold",
        "gain",
        "left_rows",
        "right_rows",
        "left_counts[1] / left_rows AS left_wet_share",
        "right_counts[1] / right_rows AS right_wet_share",
    )


def _value_counts(
    df: DataFrame, node: Sequence[str], features: Sequence[str], n_labels: int
) -> DataFrame:
    """Count each label (`n_<label>`) per node, feature and value (a candidate `threshold`)."""
    exploded_features = F.posexplode(F.array(*features)).alias(
        "feature_no", "threshold"
    )
    unpivoted = df.select(*node, "label", exploded_features)
    return unpivoted.groupBy(*node, "feature_no", "threshold").agg(
        *(
            F.expr(f"count_if(label = {label}) AS n_{label}")
            for label in range(n_labels)
        )
    )


def _candidate_splits(
    values: DataFrame,
    node: Sequence[str],
    n_labels: int,
    min_child_rows: int,
    large_groups: Sequence[Row] | None = None,
) -> DataFrame:
    """Compute child class counts and Gini gain for each threshold satisfying `min_child_rows`."""
    group_cols = [*node, "feature_no"]
    count_cols = [f"n_{label}" for label in range(n_labels)]
    left = [f"{n}_so_far" for n in count_cols]
    right = [f"({n}_total - {n}_so_far)" for n in count_cols]
    parent = [f"{n}_total" for n in count_cols]

    def sum_sql(terms: Sequence[str]) -> str:
        return f"({' + '.join(terms)})"

    def purity_sql(counts: Sequence[str]) -> str:
        """Build the SQL expression for row count * (1 - Gini impurity)."""
        return f"{sum_sql([f'pow({n}, 2)' for n in counts])} / greatest({sum_sql(counts)}, 1)"

    return (
        with_running_totals(values, group_cols, ["threshold"], count_cols, large_groups)
        .selectExpr(
            *group_cols,
            "threshold",
            f"{sum_sql(left)} AS left_rows",
            f"{sum_sql(right)} AS right_rows",
            f"array({', '.join(left)}) AS left_counts",
            f"array({', '.join(right)}) AS right_counts",
            f"({purity_sql(left)} + {purity_sql(right)} - {purity_sql(parent)}) / {sum_sql(parent)} AS gain",
        )
        .filter(f"least(left_rows, right_rows) >= {max(min_child_rows, 1)}")
    )


def _select_best_splits(candidates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the highest-gain split per group, breaking ties by feature, then lowest threshold."""
    window = Window.partitionBy(*by)
    # Spark applies the rank limit before the shuffle, so only near-best candidates are shuffled.
    band = F.dense_rank().over(
        window.orderBy(F.floor(F.col("gain") / (2 * GAIN_TOLERANCE)).desc())
    )
    return (
        candidates.withColumn("band", band)
        .filter("band <= 2")
        .withColumn("greatest", F.max("gain").over(window))
        .filter(F.col("gain") >= F.col("greatest") - GAIN_TOLERANCE)
        .withColumn(
            "place", F.row_number().over(window.orderBy("feature_no", "threshold"))
        )
        .filter("place = 1")
        .drop("band", "place")
    )


def _route_to_children(
    df: DataFrame, splits: DataFrame, node: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Route the rows of split nodes to their children, dropping rows that have reached a leaf."""
    cases = " ".join(f"WHEN {i} THEN `{name}`" for i, name in enumerate(features))
    child_no = F.expr(f"2 * node_no + int(CASE feature_no {cases} END > threshold)")
    split_rules = splits.select(*node, "feature_no", "threshold")
    return (
        join_lookup(df, split_rules, node)
        .withColumn("node_no", child_no)
        .select(*df.columns)
    )


def _list_nodes(roots: DataFrame, splits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return all root and child nodes, each joined to its own split if it has one."""
    children = splits.selectExpr(
        *by, "stack(2, 2 * node_no, left_counts, 2 * node_no + 1, right_counts)"
    )
    return (
        roots.union(children)
        .join(splits, [*by, "node_no"], "left")
        .select(
            *by,
            "node_no",
            F.expr("length(bin(node_no)) - 1 AS depth"),
            "feature_no",
            "threshold",
            "gain",
            "class_counts",
            F.expr("aggregate(class_counts, 0L, (total, n) -> total + n) AS n_rows"),
            majority_class().alias("prediction"),
        )
    )
