"""Incremental refresh of a stored forecast table.

A new observation, even a late-arriving one, affects at most two lag pairs: its own and the next
row's. Only the months around new rows are read and paired again, and only files containing an
outdated pair are rewritten. Cost scales with the new rows rather than the size of the history.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.cleaning import clean_observations
from panelcast.operators.lagging import forecast_table, pair_with_previous
from panelcast.operators.skew import join_lookup
from panelcast.runtime import materialize, materialized
from panelcast.schema import KEYS, MEASURES, STATIONS
from panelcast.sources.stored_table import BY_MONTH, Partitioning, StoredTable

_VALUE_COLUMNS = [name for name in STATIONS.forecast_columns if name != "obs_id"]


class ObservationHistory:
    """Historical observations partitioned by month, with an index of each station's months."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._rows = StoredTable(spark, f"{base_path}/rows", BY_MONTH)
        self._index = StoredTable(
            spark, f"{base_path}/months", Partitioning(order=("stn",))
        )

    def add(self, new: DataFrame) -> None:
        """Append rows whose `obs_id` is not already stored."""
        months_df = _collect_months_by_station(new)

        def merge_months(index_df: DataFrame) -> DataFrame:
            merged = F.expr(
                "sort_array(array_distinct(flatten(collect_list(months)))) AS months"
            )
            return index_df.union(months_df).groupBy("stn").agg(merged)

        self._index.merge(months_df, ["stn"], merge_months)
        if not self._rows.exists():
            self._rows.append(new)
            return
        with self._known_ids(new) as existing_ids_df:
            self._rows.append(
                join_lookup(new, existing_ids_df, ["obs_id"], "left_anti")
            )

    @contextmanager
    def around(self, new: DataFrame) -> Iterator[DataFrame]:
        """Yield new rows (`is_new`) plus their stations' rows from the same and adjacent months.

        Empty months are skipped, so each new row's previous and next rows are included. Only stored
        rows are scanned and materialized, so this is cheapest before the new rows are added.
        """
        if not self._rows.exists():
            yield _mark_as_new(new)
            return
        month_window_sql = "array(get(merged, at - 1), month, get(merged, at + 1))"
        nearby_months_sql = f"filter(merged, (month, at) -> arrays_overlap(touched, {month_window_sql}))"
        new_months_df = _collect_months_by_station(new).withColumnRenamed(
            "months", "touched"
        )
        nearby_months_df = (
            self._index.read()
            .join(new_months_df, "stn")
            .withColumn("merged", F.sort_array(F.array_union("months", "touched")))
            .selectExpr(
                "stn", f"array_intersect(months, {nearby_months_sql}) AS months"
            )
        )
        with materialized(nearby_months_df) as months_df, self._known_ids(
            new
        ) as existing_ids_df:
            months = {
                row[0]
                for row in months_df.select(F.explode("months")).distinct().collect()
            }
            nearby_df, _ = _split_by_months(self._rows.read(months), months_df)
            flagged_df = join_lookup(
                nearby_df, _mark_as_new(existing_ids_df), ["obs_id"], "left"
            )
            unmatched_df = join_lookup(new, existing_ids_df, ["obs_id"], "left_anti")
            with materialized(flagged_df.fillna({"is_new": False})) as stored_df:
                yield stored_df.unionByName(_mark_as_new(unmatched_df))

    def _known_ids(self, new: DataFrame) -> AbstractContextManager[DataFrame]:
        """Find the `obs_id` values in `new` that are already stored, shuffling only the IDs."""
        stored_df = self._rows.read(self._rows.partitions_of(new))
        return materialized(
            stored_df.select("obs_id").join(new, "obs_id", "left_semi").distinct()
        )


def refresh(
    table: StoredTable, history: ObservationHistory, observations: DataFrame
) -> DataFrame:
    """Merge observations into a table initialized by `add_batch` and return the changes.

    The resulting table matches a full rebuild. Rows already applied have no effect, so the refresh
    is idempotent. A `delete` record contains the old values; an `insert` or `update` record
    contains the new ones.
    """
    with _materialize_observations(observations) as new_df, affected_pairs(
        history, new_df
    ) as affected_df:
        history.add(new_df)
        stored_df = table.read(table.partitions_of(affected_df))
        changes_df = materialize(_compute_changes(stored_df, affected_df))
    outdated_df = changes_df.filter("change_type != 'insert'")
    _replace_rows(
        table, outdated_df, current=changes_df.filter("change_type != 'delete'")
    )
    return changes_df


def add_batch(
    table: StoredTable,
    history: ObservationHistory,
    observations: DataFrame,
    batch_id: int,
) -> None:
    """Create or extend the table with rows known to be new, skipping change detection."""
    if table.has_batch(batch_id):
        return
    with _materialize_observations(observations) as new_df:
        if not table.exists():
            history.add(new_df)
            table.replace(forecast_table(new_df), batch_id)
            return
        with affected_pairs(history, new_df) as affected_df:
            history.add(new_df)
            _replace_rows(
                table,
                affected_df.filter("NOT is_new"),
                affected_df.filter("is_pair"),
                batch_id,
            )


@contextmanager
def affected_pairs(history: ObservationHistory, new: DataFrame) -> Iterator[DataFrame]:
    """Yield new rows and their successors with lag columns and `is_new` and `is_pair` flags."""
    with history.around(new) as nearby_df:
        affected_df = (
            pair_with_previous(nearby_df, also_lag=["is_new"])
            .filter("is_new OR lag_is_new")
            .select(*STATIONS.forecast_columns, "is_new", "is_pair")
        )
        with materialized(affected_df) as materialized_df:
            yield materialized_df


@contextmanager
def _materialize_observations(observations: DataFrame) -> Iterator[DataFrame]:
    """Yield a materialized copy of the cleaned observations."""
    with materialized(
        clean_observations(observations).select("obs_id", *KEYS, *MEASURES)
    ) as df:
        yield df


def _collect_months_by_station(df: DataFrame) -> DataFrame:
    return df.groupBy("stn").agg(
        F.expr(f"collect_set({BY_MONTH.expression}) AS months")
    )


def _split_by_months(
    df: DataFrame, months_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the rows inside and outside their station's `months` in a materialized lookup."""
    joined_df = join_lookup(df, months_df, ["stn"], "left", width=2)
    in_months = F.expr(f"array_contains(months, {BY_MONTH.expression}) IS TRUE")
    return joined_df.filter(in_months).select(df.columns), joined_df.filter(
        ~in_months
    ).select(df.columns)


def _mark_as_new(df: DataFrame) -> DataFrame:
    return df.withColumn("is_new", F.lit(True))


def _compute_changes(stored_df: DataFrame, affected_df: DataFrame) -> DataFrame:
    # Filter with a semi-join first so that a small refresh does not shuffle the stored table.
    matched_df = stored_df.join(affected_df, "obs_id", "left_semi")
    old_df = matched_df.select("obs_id", F.struct(*_VALUE_COLUMNS).alias("old"))
    new_df = affected_df.select(
        "obs_id", F.when(F.col("is_pair"), F.struct(*_VALUE_COLUMNS)).alias("new")
    )
    change_type = (
        F.when(F.isnull("old"), "insert")
        .when(F.isnull("new"), "delete")
        .otherwise("update")
    )
    return (
        new_df.join(old_df, "obs_id", "left")
        .filter("new IS DISTINCT FROM old")
        .select(
            "obs_id",
            change_type.alias("change_type"),
            F.coalesce("new", "old").alias("row"),
        )
        .select("obs_id", "change_type", "row.*")
    )


def _replace_rows(
    table: StoredTable,
    outdated_df: DataFrame,
    current: DataFrame,
    batch_id: int | None = None,
) -> None:
    """Delete outdated pairs by `obs_id` and insert the current ones in a single commit."""

    def apply_changes(stored_df: DataFrame) -> DataFrame:
        # Most pairs in a rewritten file belong to unchanged station months and can skip the join.
        candidate_df, unchanged_df = _split_by_months(stored_df, changed_months_df)
        retained_df = unchanged_df.unionByName(
            candidate_df.join(outdated_df, "obs_id", "left_anti")
        )
        return retained_df.unionByName(current.select(stored_df.columns))

    with materialized(_collect_months_by_station(outdated_df)) as changed_months_df:
        table.merge(outdated_df, ["obs_id"], apply_changes, batch_id)
