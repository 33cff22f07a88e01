"""Detect skewed keys and handle them with broadcast or salted joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from panelcast.runtime import create_small_dataframe

LARGE_GROUP_SETTING = "spark.panelcast.largeGroupRows"
DEFAULT_LARGE_GROUP_ROWS = 50_000

# Limits the keys collected to the driver. Affects load balancing only, not results: a group outside
# the 10,000 largest holds less than 0.01% of the rows and is processed without splitting.
MAX_LARGE_GROUPS = 10_000

MAX_BROADCAST_ROWS = 200_000


def get_large_group_threshold(df: DataFrame) -> int:
    """Return the row count above which a group is split across tasks."""
    return int(
        df.sparkSession.conf.get(LARGE_GROUP_SETTING, str(DEFAULT_LARGE_GROUP_ROWS))
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def find_large_groups(df: DataFrame, group: Sequence[str]) -> list[Row]:
    """Scan the key columns and return the keys and `group_rows` of groups above the threshold."""
    return (
        df.groupBy(*group)
        .agg(F.count("*").alias("group_rows"))
        .filter(f"group_rows > {get_large_group_threshold(df)}")
        .orderBy(F.desc("group_rows"))
        .take(MAX_LARGE_GROUPS)
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    width: int = 1,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a materialized lookup table with one row per key.

    The lookup is broadcast if its row count times `width` (the relative row size) is at most
    `MAX_BROADCAST_ROWS`. Otherwise, skewed keys are salted and their lookup rows are replicated
    for each salt value. The salt is a hash of the full row, so `df` should include a row ID. `how`
    may be inner or any left join type.
    """
    keys = list(keys)
    if lookup_df.count() * width <= MAX_BROADCAST_ROWS:
        return df.join(F.broadcast(lookup_df), keys, how)

    threshold = get_large_group_threshold(df)
    n_partitions = get_shuffle_partitions(df)
    salt_counts_df = create_small_dataframe(
        df.sparkSession,
        (
            group.asDict()
            | {"_n_salts": min(group.group_rows // threshold + 1, n_partitions)}
            for group in find_large_groups(df, keys)
        ),
        f"{df.select(keys).schema.toDDL()}, _n_salts int",
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted_df, replicated_lookup_df = (
        input_df.join(F.broadcast(salt_counts_df), keys, "left")
        .withColumn("_salt", salt)
        .drop("_n_salts")
        for input_df, salt in (
            (df, F.pmod(F.xxhash64(*df.columns), n_salts).cast("int")),
            (lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))),
        )
    )
    return salted_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop("_salt")
