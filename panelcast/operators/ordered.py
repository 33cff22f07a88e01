"""Window operations that stay balanced when one group holds much of the table.

A plain window sends a whole group to one task. Here a large group is first cut into consecutive
slices at a bounded number of its own rows, the *fences*, and the window runs per slice. Each slice
gets one extra *lead-in* row that stands for everything before it: the fence itself for a lag, or
the total so far for a running sum. Every row is kept and shuffled once, and the result is exact
wherever the fences fall. Without large groups the plan is the plain window.

The `order` columns must identify a row within its group. They sort ascending, nulls first. The
input is read more than once, so materialize it first if it is costly or not deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.operators.skew import (
    get_large_group_threshold,
    find_large_groups,
    get_shuffle_partitions,
)
from panelcast.runtime import materialize
from panelcast.schema import lagged

# Bounds what is gathered in one place. It affects the balance, never the result.
MAX_RANGE_BOUNDARIES = 32_767

_SLICES_PER_TASK = 8
_SAMPLES_PER_BOUNDARY = 4
_SLICE = "_slice"
_LEAD_IN = "_lead_in"
_FENCE_RANK = "_fence_rank"


def with_lag(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    ranked: bool = False,
) -> DataFrame:
    """Add `lag_<column>`: its value on the row just before in the group, null on the first row.

    If `ranked`, the same shuffle also adds `rank`, as `with_rank` does.
    """

    def added(window: WindowSpec, stands_for: Column) -> dict[str, Column]:
        lags = {lagged(name): F.lag(name).over(window) for name in columns}
        rank = F.sum(stands_for).over(window.rowsBetween(Window.unboundedPreceding, 0))
        return lags | {"rank": rank} if ranked else lags

    large = find_large_groups(rows, group)
    if not large:
        return rows.withColumns(
            added(Window.partitionBy(*group).orderBy(*order), F.lit(1))
        )
    fences = _Fences.draw(rows, group, order, large)
    in_large = rows.filter(_group_pushdown_filter(large, group))
    lead_ins = fences.ranked_rows(in_large, group) if ranked else fences.rows()
    columns_added = added(
        _slice_window(group, order), F.coalesce(_FENCE_RANK, F.lit(1))
    )
    return _apply_over_slices(fences.assign(rows), lead_ins, columns_added).drop(
        _FENCE_RANK
    )


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    large: Sequence[Row] | None = None,
) -> DataFrame:
    """Add `<column>_so_far`, its sum up to and with the row, and `<column>_total` for the group.

    A caller that already knows the `large_groups` can pass them as `large` to save that pass.
    """

    def so_far(window: WindowSpec) -> dict[str, Column]:
        up_to_row = window.rowsBetween(Window.unboundedPreceding, 0)
        return {f"{name}_so_far": F.sum(name).over(up_to_row) for name in columns}

    def totals(window: WindowSpec, summed: str = "{}") -> dict[str, Column]:
        whole = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        return {
            f"{name}_total": F.sum(summed.format(name)).over(whole) for name in columns
        }

    large = find_large_groups(rows, group) if large is None else large
    if not large:
        window = Window.partitionBy(*group).orderBy(*order)
        return rows.withColumns(so_far(window) | totals(window))

    sliced = _Fences.draw(rows, group, order, large).assign(rows)
    slices = Window.partitionBy(*group).orderBy(_SLICE)
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    lead_ins = (
        sliced.groupBy(*group, _SLICE)
        .agg(*(F.sum(name).alias(name) for name in columns))
        .withColumns(
            {name: F.sum(name).over(earlier) for name in columns} | totals(slices)
        )
    )
    window = _slice_window(group, order)
    return _apply_over_slices(
        sliced, lead_ins, so_far(window) | totals(window, summed="{}_total")
    )


def with_rank(rows: DataFrame, group: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add `rank`, the row's position in its group from 1, as a bigint."""
    counted = with_running_totals(
        rows.withColumn("_one", F.lit(1)), group, order, ["_one"]
    )
    return counted.select(*rows.columns, F.col("_one_so_far").alias("rank"))


def with_bin_indices(
    rows: DataFrame, rising: Mapping[str, Column], max_length: int
) -> DataFrame:
    """Add `<column>_below`: how many entries of that column's sorted array lie below its value.

    A binary search, unrolled into one projection per step so that it stays in generated code. A
    null value has none below it and is not searched for.
    """

    def step(column: str, bit: int) -> Column:
        so_far = F.col(f"{column}_below")
        probe = so_far.bitwiseOR(1 << bit)
        passed = F.col(column) > F.try_element_at(rising[column], probe)
        return F.when(passed, probe).otherwise(so_far)

    rows = rows.withColumns({f"{column}_below": F.lit(0) for column in rising})
    for bit in reversed(range(max_length.bit_length())):
        rows = rows.withColumns(
            {f"{column}_below": step(column, bit) for column in rising}
        )
    return rows


@dataclass(frozen=True)
class _Fences:
    """Evenly spaced rows in sort order. Slice i is the rows after fence i, through fence i + 1."""

    table: DataFrame
    key: Column
    at_most: int

    @classmethod
    def draw(
        cls,
        rows: DataFrame,
        group: Sequence[str],
        order: Sequence[str],
        large: Sequence[Row],
    ) -> "_Fences":
        large_rows = sum(row.group_rows for row in large)
        tasks_to_fill = min(
            get_shuffle_partitions(rows),
            2 * large_rows // get_large_group_threshold(rows),
        )
        at_most = min(tasks_to_fill * _SLICES_PER_TASK - 1, MAX_RANGE_BOUNDARIES)
        n_draws = at_most * _SAMPLES_PER_BOUNDARY
        share = min(n_draws / large_rows, 1.0)
        is_large = _group_pushdown_filter(large, group)
        drawn = rows.filter(is_large).sample(share, seed=0).limit(2 * n_draws)

        key = F.struct(*group, *order)
        fence = F.struct(key.alias("key"), F.struct("*").alias("row"))
        table = drawn.agg(
            F.sort_array(F.collect_list(fence)).alias("drawn")
        ).selectExpr(
            f"filter(drawn, (fence, at) -> (at + 1) % ceil(size(drawn) / {at_most}) = 0) AS fences"
        )
        # Written down, so that a task that is run again sees the same fences as the others did.
        return cls(materialize(table), F.when(is_large, key), at_most)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's slice: the number of fences before it, or 0 outside the large groups."""
        keys = self.table.select("fences.key").scalar()
        counted = with_bin_indices(
            rows.withColumn("_key", self.key), {"_key": keys}, self.at_most
        )
        return counted.drop("_key").withColumnRenamed("_key_below", _SLICE)

    def rows(self) -> DataFrame:
        """The fences as table rows, each in the slice that follows it."""
        numbered = self.table.select(F.posexplode("fences.row"))
        return numbered.select("col.*", (F.col("pos") + 1).alias(_SLICE))

    def ranked_rows(self, in_large: DataFrame, group: Sequence[str]) -> DataFrame:
        """The same with each fence's rank: its group's rows through the slice that it closes."""
        sizes = (
            self.assign(in_large)
            .groupBy(F.struct(*group, _SLICE).alias("_part"))
            .count()
        )
        slices = Window.partitionBy(*(F.col("_part")[name] for name in group)).orderBy(
            "_part"
        )
        ranks = sizes.select("_part", F.sum("count").over(slices).alias(_FENCE_RANK))
        closed = F.struct(*group, (F.col(_SLICE) - 1).alias(_SLICE))
        return (
            self.rows()
            .withColumn("_part", closed)
            .join(ranks, "_part", "left")
            .drop("_part")
        )


def _group_pushdown_filter(groups: Sequence[Row], group: Sequence[str]) -> Column:
    """A filter that keeps at least the given groups and that a scan can push down."""
    keep = F.lit(True)
    for name in group:
        values = {row[name] for row in groups}
        listed = F.col(name).isin(*(values - {None}))
        keep &= (listed | F.isnull(name)) if None in values else listed
    return keep


def _slice_window(group: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group, _SLICE).orderBy(F.desc(_LEAD_IN), *order)


def _apply_over_slices(
    sliced: DataFrame, lead_ins: DataFrame, added: Mapping[str, Column]
) -> DataFrame:
    return (
        sliced.withColumn(_LEAD_IN, F.lit(False))
        .unionByName(
            lead_ins.withColumn(_LEAD_IN, F.lit(True)), allowMissingColumns=True
        )
        .withColumns(dict(added))
        .filter(~F.col(_LEAD_IN))
        .drop(_SLICE, _LEAD_IN)
    )
