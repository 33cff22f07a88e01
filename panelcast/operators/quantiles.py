"""Approximate quantiles where a small rank error is acceptable, and exact ones for auditability."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.ordered import with_running_totals
from panelcast.runtime import materialize, materialized, create_small_dataframe
from panelcast.schema import TARGET

# Approximate quantiles guarantee a relative rank error of at most 0.001. The sketches are twice as
# accurate to allow for error from merging partial sketches.
SKETCH_ACCURACY = 2_000

# A single task merges all partial sketches in a global aggregation, so limit their number.
MAX_PARTIAL_SKETCHES = 10_000


def quantile_probabilities(n_bins: int) -> list[float]:
    """Return the quantile probabilities that define `n_bins` equal-frequency bins."""
    if n_bins < 2:
        raise ValueError(f"at least 2 parts are needed, not {n_bins}")
    return [i / n_bins for i in range(1, n_bins)]


def approx_quantiles(column: str, shares: Sequence[float]) -> Column:
    """Build an aggregate expression for approximate quantiles at the probabilities in `shares`."""
    probabilities_sql = ", ".join(f"{probability}D" for probability in shares)
    return F.expr(
        f"percentile_approx(`{column}`, array({probabilities_sql}), {SKETCH_ACCURACY})"
    )


def sketched_quantiles(
    table: DataFrame, column: str, shares: Sequence[float]
) -> list[float]:
    """Return a column's approximate quantiles, or an empty list if it has no values."""
    coalesced_df = table.coalesce(MAX_PARTIAL_SKETCHES)
    return coalesced_df.approxQuantile(column, list(shares), 1 / SKETCH_ACCURACY)


def approx_bin_edges(
    table: DataFrame, columns: Sequence[str], n_bins: int = 32
) -> DataFrame:
    """Compute approximate equal-frequency bin edges for each column, keeping duplicate edges."""
    quantile_exprs = (
        approx_quantiles(name, quantile_probabilities(n_bins)).alias(name)
        for name in columns
    )
    return (
        table.coalesce(MAX_PARTIAL_SKETCHES)
        .agg(F.count("*").alias("n_rows"), *quantile_exprs)
        .unpivot("n_rows", list(columns), "feature", "borders")
        .select("feature", "n_rows", F.posexplode("borders"))
        .selectExpr("feature", "pos + 1 AS border_no", "n_rows", "col AS border")
    )


def exact_bin_edges(
    table: DataFrame, group_col: str, columns: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute `borders[column]` per group: the distinct values at ranks ceil(i * N / n_bins).

    Operates on value counts, so a group does not need to fit in a single task.
    """
    values_df = table.select(
        group_col, F.posexplode(F.array(*columns)).alias("column_no", "value")
    )
    bins_filled = f"count_so_far * {n_bins} DIV count_total"
    previous_bins_filled = f"(count_so_far - count) * {n_bins} DIV count_total"
    edge_arrays = (
        F.expr(f"sort_array(collect_list(if(column_no = {col_index}, value, NULL)))")
        for col_index in range(len(columns))
    )
    with materialized(
        values_df.groupBy(group_col, "column_no", "value").count()
    ) as counts_df:
        return materialize(
            with_running_totals(
                counts_df, [group_col, "column_no"], ["value"], ["count"]
            )
            .filter(f"{bins_filled} > {previous_bins_filled}")
            .groupBy(group_col)
            .agg(F.array(*edge_arrays).alias("borders"))
        )


def approx_terciles_by_group(
    table: DataFrame, group_cols: Sequence[str], column: str = TARGET
) -> DataFrame:
    """Compute approximate terciles per group. Map-side aggregation avoids shuffle skew."""
    return (
        table.groupBy(*group_cols)
        .agg(
            F.count(column).alias("n_rows"),
            approx_quantiles(column, quantile_probabilities(3)).alias("cuts"),
        )
        .selectExpr(
            *group_cols, "n_rows", "cuts[0] AS lower_cut", "cuts[1] AS upper_cut"
        )
    )


@dataclass(frozen=True)
class ExactClasses:
    """Distinct ascending cut points and row counts per class. Both are empty for empty input."""

    cuts: tuple[float, ...] = ()
    sizes: tuple[int, ...] = ()


def compute_exact_classes(
    table: DataFrame, class_counts: Iterable[int], column: str = TARGET
) -> dict[int, ExactClasses]:
    """Compute quantile classes for each class count k, with cut points at ranks ceil(i * N / k).

    Operates on value counts to avoid sorting the input rows.
    """
    classes = dict.fromkeys(class_counts, ExactClasses())
    quantiles_sql = ", ".join(
        f"({k}, {i})"
        for k in classes
        for i, _ in enumerate(quantile_probabilities(k), 1)
    )
    counts_df = (
        table.select(F.col(column).alias("value")).dropna().groupBy("value").count()
    )
    with materialized(counts_df) as materialized_counts_df:
        cut_rows = (
            with_running_totals(materialized_counts_df, [], ["value"], ["count"])
            .selectExpr(
                "*",
                "count_so_far - count AS below",
                f"inline(array({quantiles_sql})) AS (k, i)",
            )
            .filter(
                "below * k < i * count_total AND i * count_total <= count_so_far * k"
            )
            .collect()
        )

    for k in {row.k for row in cut_rows}:
        cuts, counts_below = zip(
            *sorted({(row.value, row.below) for row in cut_rows if row.k == k})
        )
        sizes = tuple(
            end - start
            for start, end in pairwise([0, *counts_below, cut_rows[0].count_total])
        )
        classes[k] = ExactClasses(cuts, sizes)
    return classes


def class_balance(
    table: DataFrame, class_counts: Iterable[int] = range(2, 6)
) -> DataFrame:
    """Report exact quantile class bounds and sizes, showing where dry days collapse classes."""
    return create_small_dataframe(
        table.sparkSession,
        (
            {
                "num_classes": k,
                "label": label,
                "low_cut": low,
                "high_cut": high,
                "n_rows": size,
            }
            for k, classes in compute_exact_classes(table, class_counts).items()
            for label, (size, (low, high)) in enumerate(
                zip(classes.sizes, pairwise([None, *classes.cuts, None]))
            )
        ),
        "num_classes int, label double, low_cut double, high_cut double, n_rows bigint",
    )
