"""Tests that sliced windows and salted joins match the standard versions and reduce data skew."""

from dataclasses import replace
from itertools import accumulate, groupby

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.models import exact_trees, station_trees
from panelcast.models.settings import TREE
from panelcast.operators import skew
from panelcast.operators.ordered import with_lag, with_rank, with_running_totals
from panelcast.runtime import session_settings, create_small_dataframe
from tests.checks import assert_same_rows, get_executed_plan, to_records

GROUPS = st.sampled_from([None, "a", "a", "a", "b"])
TIMES = st.sampled_from([None, -1.5, -0.0, 0.0, 0.0, 2.0, float("inf")])
ROWS = st.lists(st.tuples(GROUPS, TIMES, st.integers(0, 9)), min_size=12, max_size=60)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    values=ROWS, copies=st.sampled_from([1, 7, 30]), limit=st.sampled_from([1, 10, 100])
)
def test_sliced_windows_are_exact_for_any_rows_and_limit(
    spark, tiny_groups, values, copies, limit
):
    spark.conf.set(skew.LARGE_GROUP_SETTING, str(limit))
    rows = [
        dict(id=i, key=k, time=t, value=v)
        for i, (k, t, v) in enumerate(values * copies)
    ]
    df = create_small_dataframe(
        spark, rows, "id int, key string, time double, value bigint"
    )

    rows.sort(
        key=lambda r: (r["key"] or "", r["time"] is not None, r["time"] or 0, r["id"])
    )
    lag_ids, totals, ranks = {}, [], []
    for _, group in groupby(rows, lambda row: row["key"]):
        ids, amounts = zip(*((row["id"], row["value"]) for row in group))
        lag_ids |= zip(ids, (None, *ids))
        totals += [(*pair, sum(amounts)) for pair in zip(ids, accumulate(amounts))]
        ranks += [(row_id, lag_ids[row_id], rank) for rank, row_id in enumerate(ids, 1)]

    lagged_df = with_lag(df, ["key"], ["time", "id"], ["id"])
    totals_df = with_running_totals(df, ["key"], ["time", "id"], ["value"])
    assert sorted(lagged_df.select("id", "lag_id").collect()) == sorted(lag_ids.items())
    assert sorted(
        totals_df.select("id", "value_so_far", "value_total").collect()
    ) == sorted(totals)
    ranked_df = with_lag(df, ["key"], ["time", "id"], ["id"], ranked=True)
    assert sorted(ranked_df.drop("key", "time", "value").collect()) == sorted(ranks)


def test_ranks_globally_without_partition_keys(spark, tiny_groups):
    ranked_df = with_rank(
        spark.range(500).withColumn("reversed", -F.col("id")), [], ["reversed"]
    )
    assert ranked_df.count() == ranked_df.filter("rank = 500 - id").count() == 500


def test_unused_rank_aggregation_is_pruned_from_plan(spark, tiny_groups):
    ranked_df = with_lag(spark.range(500), [], ["id"], ["id"], ranked=True)
    assert ranked_df.filter("rank = id + 1").count() == 500
    assert "Aggregate" in get_executed_plan(
        ranked_df
    ) and "Aggregate" not in get_executed_plan(ranked_df.drop("rank"))


def test_hot_key_with_single_date_is_spread_across_all_partitions(spark):
    df = spark.range(400_000).selectExpr(
        "id", "999 AS stn", "DATE'2020-01-01' AS obs_date"
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        lagged_df = with_lag(df, ["stn"], ["obs_date", "id"], ["id"])
        partitions = lagged_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("size"), F.expr("count_if(lag_id = id - 1) AS paired")
        )
        partitions = partitions.collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (
        sum(p.size for p in partitions)
        == sum(p.paired for p in partitions) + 1
        == 400_000
    )
    assert len(partitions) == 8 and max(p.size for p in partitions) < 400_000 / 3


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_uses_salted_join(
    spark, tiny_groups, monkeypatch, how
):
    df = spark.range(600).selectExpr(
        "nullif(if(id < 400, id % 2, id % 9), 8) AS key", "id"
    )
    lookup_df = spark.range(1, 6).selectExpr("id AS key", "-id AS value")
    assert "_salt" not in get_executed_plan(
        skew.join_lookup(df, lookup_df, ["key"], how)
    )

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 4)
    salted_df = skew.join_lookup(df, lookup_df, ["key"], how)
    assert "_salt" in get_executed_plan(salted_df)
    assert_same_rows(to_records(salted_df), to_records(df.join(lookup_df, "key", how)))


def test_salting_distributes_identical_rows_of_skewed_station(
    spark, tiny_groups, monkeypatch
):
    max_partition_fractions = []

    def spy_join_lookup(df, *args, **kwargs):
        joined_df = skew.join_lookup(df, *args, **kwargs)
        sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        max_partition_fractions.append(max(sizes, default=0) / 4_000)
        return joined_df

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    for module in (exact_trees, station_trees):
        monkeypatch.setattr(module, "join_lookup", spy_join_lookup)
    value_exprs = [f"double(id < 100) AS {name}" for name in ("lag_rh", "rh")]
    train_df = spark.range(4_000).selectExpr(
        "id AS obs_id", "999L AS stn", *value_exprs
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        assert (
            station_trees.fit_station_trees(
                train_df, replace(TREE, max_depth=2)
            ).count()
            == 3
        )
    assert len(max_partition_fractions) == 4 and max(max_partition_fractions) < 0.6
