"""Deterministic train/test splits.

Splits are assigned by hashing a key rather than with a random number generator. Assignments are
therefore stable across recomputation, and the train and test sets stay disjoint without caching.

Row-level splits share dates and stations between train and test, so test scores are optimistic. See
`plans.experiments` for evaluation on later years and unseen stations.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.hashing import MD5_BUCKETS, md5_bucket, hash_uniform
from panelcast.operators.ordered import with_rank
from panelcast.runtime import materialized
from panelcast.schema import KEYS, STATIONS

TRAIN, TEST = "train", "test"
TRAIN_FRACTION = 0.7
DEFAULT_SEED = 42


def _split_label(is_train: Column) -> Column:
    return F.when(is_train, TRAIN).otherwise(TEST)


def _validate_train_fraction(train_fraction: float) -> None:
    if not 0 < train_fraction < 1:
        raise ValueError(
            f"the train share must lie between 0 and 1, not {train_fraction}"
        )


def get_train_test_sets(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the train and test sets from a DataFrame with a `split` column."""
    return split_df.filter(f"split = '{TRAIN}'"), split_df.filter(f"split = '{TEST}'")


def with_random_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int | str = DEFAULT_SEED,
    row_id: str = STATIONS.row_id,
) -> DataFrame:
    """Set `split` per row to `train` with probability `train_fraction`, otherwise to `test`."""
    _validate_train_fraction(train_fraction)
    return df.withColumn(
        "split", _split_label(hash_uniform([row_id], seed) < train_fraction)
    )


def train_test_split(
    df: DataFrame,
    train_fraction: float = TRAIN_FRACTION,
    seed: int | str = DEFAULT_SEED,
    row_id: str = STATIONS.row_id,
) -> tuple[DataFrame, DataFrame]:
    """Split all rows deterministically into disjoint train and test sets."""
    return get_train_test_sets(with_random_split(df, train_fraction, seed, row_id))


def with_keyed_split(
    df: DataFrame,
    keys: Sequence[str] = KEYS,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set `bucket` and `split` from an MD5 hash of the keys, so other tools can reproduce them."""
    _validate_train_fraction(train_fraction)
    bucketed_df = df.withColumn("bucket", md5_bucket(keys, seed))
    is_train = F.col("bucket") < round(train_fraction * MD5_BUCKETS)
    return bucketed_df.withColumn("split", _split_label(is_train))


def with_entity_split(
    df: DataFrame,
    entity: str = STATIONS.entity,
    train_fraction: float = TRAIN_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Set `split` per entity, rounding the number of test entities to the nearest integer.

    Entities are ordered by a seeded hash and only the last test entity is collected. Rows are
    assigned by comparing against that cutoff, which avoids a join.
    """
    _validate_train_fraction(train_fraction)
    entity_hash = hash_uniform([entity], seed)
    with materialized(
        df.select(entity).distinct().withColumn("draw", entity_hash)
    ) as entities_df:
        n_test = int(
            entities_df.count() * (1 - Fraction(str(train_fraction))) + Fraction(1, 2)
        )
        cutoff = (
            with_rank(entities_df, [], ["draw", entity])
            .filter(F.col("rank") == n_test)
            .first()
        )
    if cutoff is None:
        return df.withColumn("split", F.lit(TRAIN))
    is_train = (entity_hash > cutoff["draw"]) | (
        (entity_hash == cutoff["draw"]) & (F.col(entity) > cutoff[entity])
    )
    return df.withColumn("split", _split_label(is_train))
