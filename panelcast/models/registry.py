"""A registry of tree models stored in two tables, with distributed batch inference.

`tree_models` has one row per model: `model_id`, `kind`, the class `cuts` and one weight per tree in
`tree_weights`. `tree_nodes` has one row per `model_id`, `tree_no` and `node_no`, where node 0 is a
root: `left_no`, `right_no` and `feature_no` (all -1 on a leaf), `threshold`, `gain`, `n_rows`, and
either `class_counts` or, in a boosted model, `leaf_value`.

Trees are evaluated with NumPy on Arrow batches. As nested SQL conditions, even a few thousand
nodes exceed the JVM's method size limit and take seconds to plan.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.models.trees import Ensemble, feature_matrix
from panelcast.operators.skew import join_lookup
from panelcast.runtime import materialize
from panelcast.schema import FEATURES
from panelcast.sources.tables import read_table

# Takes a model, a record batch and its feature matrix; returns the output columns in schema order.
Kernel = Callable[[Ensemble, pa.RecordBatch, np.ndarray], Mapping[str, Any]]

MAX_BROADCAST_NODES = 200_000
ROWS_PER_BLOCK = 1_000_000


@dataclass(frozen=True)
class ModelRegistry:
    """Stored models and the feature columns that `feature_no` indexes into.

    Each row of `nodes` also holds its model's `kind` and `cuts` and its tree's `weight`.
    """

    nodes: DataFrame
    features: tuple[str, ...] = FEATURES
    max_broadcast_nodes: int = MAX_BROADCAST_NODES

    @classmethod
    def from_tables(cls, models: DataFrame, nodes: DataFrame) -> "ModelRegistry":
        joined_df = nodes.join(
            models.select("model_id", "kind", "cuts", "tree_weights"), "model_id"
        )
        weighted_df = joined_df.withColumn("weight", F.expr("tree_weights[tree_no]"))
        return cls(weighted_df.drop("node_id", "tree_weights"))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "ModelRegistry":
        models = read_table(spark, data_dir, "tree_models")
        return cls.from_tables(models, read_table(spark, data_dir, "tree_nodes"))

    def of_kind(self, *kinds: str) -> "ModelRegistry":
        return replace(self, nodes=self.nodes.filter(F.col("kind").isin(*kinds)))

    def only(self, models: DataFrame) -> "ModelRegistry":
        """Filter the registry to the `model_id` values in `models`."""
        return replace(self, nodes=self.nodes.join(models, "model_id", "left_semi"))

    def model_ids(self) -> DataFrame:
        return self.nodes.filter("tree_no = 0 AND node_no = 0").select("model_id")

    def apply(
        self, df: DataFrame, columns: Sequence[str], kernel: Kernel, schema: str
    ) -> DataFrame:
        """Run `kernel` for every model on every batch, prepending `model_id` to the output.

        Batches contain `columns` and the features. Models within the node limit are broadcast to
        avoid a shuffle. Otherwise, they are hash-partitioned into groups of about that size, and
        each group is cogrouped with each block of rows.
        """
        input_cols = list(dict.fromkeys([*columns, *self.features]))
        broadcast_nodes = self._broadcast
        run = partial(_run_models, kernel, self.features)
        if broadcast_nodes is not None:
            return df.select(input_cols).mapInArrow(
                lambda batches: run(broadcast_nodes.value, batches),
                f"model_id bigint, {schema}",
            )

        n_groups = ceil(self.nodes.count() / self.max_broadcast_nodes)
        # Each task buffers a block's results: rows per block times models per group.
        n_results = df.count() * ceil(self.model_ids().count() / n_groups)
        n_blocks = max(ceil(n_results / ROWS_PER_BLOCK), 1)
        rows_df = df.select(
            *input_cols,
            F.pmod(F.hash(*df.columns), n_blocks).alias("block"),
            _explode_range(F.lit(n_groups)).alias("group"),
        )
        nodes_df = self.nodes.select(
            "*",
            F.pmod(F.hash("model_id"), n_groups).alias("group"),
            _explode_range(F.lit(n_blocks)).alias("block"),
        )
        return self._meet(rows_df, nodes_df, ["group", "block"], kernel, schema)

    def apply_own(
        self, df: DataFrame, columns: Sequence[str], kernel: Kernel, schema: str
    ) -> DataFrame:
        """Like `apply`, but evaluate each row only against the model matching its `model_id`.

        Rows and nodes are shuffled once, so this scales to any number of models. Rows of a skewed
        `model_id` are salted into blocks, and the model is replicated to each block.
        """
        blocks_df = materialize(
            df.groupBy("model_id").agg(
                F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("n_blocks")
            )
        )
        salt = F.pmod(F.xxhash64(*df.columns), F.coalesce("n_blocks", F.lit(1)))
        rows_df = join_lookup(
            df, blocks_df.filter("n_blocks > 1"), ["model_id"], "left"
        ).select(
            *dict.fromkeys(["model_id", *columns, *self.features]), salt.alias("block")
        )
        matched_nodes_df = self.nodes.join(blocks_df, "model_id")
        nodes_df = matched_nodes_df.withColumn(
            "block", _explode_range(F.col("n_blocks"))
        )
        return self._meet(rows_df, nodes_df, ["model_id", "block"], kernel, schema)

    @cached_property
    def _broadcast(self) -> Broadcast | None:
        """The nodes as a broadcast variable, or None if they exceed `max_broadcast_nodes`."""
        nodes = self.nodes.limit(self.max_broadcast_nodes + 1).toArrow()
        if len(nodes) > self.max_broadcast_nodes:
            return None
        return self.nodes.sparkSession.sparkContext.broadcast(nodes)

    def _meet(
        self,
        df: DataFrame,
        nodes: DataFrame,
        keys: list[str],
        kernel: Kernel,
        schema: str,
    ) -> DataFrame:
        features = self.features

        def run_block(block: pa.Table, model_nodes: pa.Table) -> pa.Table:
            results = list(
                _run_models(kernel, features, model_nodes, block.to_batches())
            )
            return pa.Table.from_batches(results) if results else pa.table({})

        cogrouped = df.groupBy(keys).cogroup(nodes.groupBy(keys))
        return cogrouped.applyInArrow(run_block, f"model_id bigint, {schema}")


def _explode_range(count: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1))


def _run_models(
    kernel: Kernel,
    features: Sequence[str],
    nodes: pa.Table,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    models = Ensemble.all_from(nodes)
    for batch in batches:
        matrix = feature_matrix(batch, features)
        for model in models:
            result = pa.record_batch(dict(kernel(model, batch, matrix)))
            yield result.add_column(
                0, "model_id", pa.repeat(model.model_id, len(result))
            )
