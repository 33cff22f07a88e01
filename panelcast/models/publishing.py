"""Publish fitted models to the two model tables with idempotent, append-only writes.

A published model's ID is a hash of its content, and each write appends only the rows missing from
the table, so publishing is safe to retry after an interruption. Nodes are written first, and a
model is visible to readers only once its model row is written. Concurrent writers are unsupported.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.files import Files
from panelcast.models.forecaster import Forecaster
from panelcast.runtime import materialize
from panelcast.schema import FEATURES
from panelcast.sources.tables import SCHEMAS, read_table, table_path


def publish(models: Mapping[str, Forecaster], data_dir: str) -> DataFrame:
    """Append the named models to `tree_models` and `tree_nodes`; return their `tree_models` rows.

    Existing rows are never updated, so an already published model keeps its original name.
    """
    if any(model.preparation.features != FEATURES for model in models.values()):
        raise ValueError(
            f"the stored tables number the features {FEATURES}, and no others"
        )
    node_dfs = (
        model.registry().nodes.drop("model_id").withColumn("model_name", F.lit(name))
        for name, model in models.items()
    )
    nodes = materialize(_with_node_ids(reduce(DataFrame.unionByName, node_dfs)))
    model_metadata = (
        nodes.filter("node_no = 0")
        .groupBy("model_id", "model_name", "kind", "cuts")
        .agg(
            F.expr("sort_array(collect_list((tree_no, weight))).weight AS tree_weights")
        )
    )
    _append_missing(
        nodes, data_dir, "tree_nodes", ["node_id", "model_id", "tree_no", "node_no"]
    )
    _append_missing(
        model_metadata, data_dir, "tree_models", ["model_id", "kind", "cuts"]
    )
    stored_models = read_table(nodes.sparkSession, data_dir, "tree_models")
    return stored_models.join(nodes, "model_id", "left_semi")


def _with_node_ids(nodes: DataFrame) -> DataFrame:
    content_hash = F.xxhash64(*nodes.drop("model_name").columns)
    model_ids = (
        nodes.groupBy("model_name")
        .agg(F.shiftrightunsigned(F.bit_xor(content_hash), 1).alias("model_id"))
        .groupBy("model_id")
        .agg(F.min("model_name").alias("model_name"))
    )
    node_id = F.shiftrightunsigned(F.xxhash64("model_id", "tree_no", "node_no"), 1)
    return nodes.join(model_ids, "model_name").withColumn("node_id", node_id)


def _append_missing(
    rows: DataFrame, data_dir: str, table: str, identity: list[str]
) -> None:
    """Append rows that are not already in the table, raising on an ID collision.

    `identity` lists the table's ID column, then the columns that must match for rows sharing an ID.
    """
    spark = rows.sparkSession
    path = table_path(data_dir, table)
    if Files(spark).exists(path):
        existing_rows = read_table(spark, data_dir, table)
        rows = materialize(rows.join(existing_rows, identity, "left_anti"))
        if not rows.join(existing_rows, identity[0], "left_semi").isEmpty():
            raise ValueError(f"a new {identity[0]} is already in use in {path}")
    if not rows.isEmpty():
        rows.select(StructType.fromDDL(SCHEMAS[table]).names).write.mode(
            "append"
        ).parquet(path)
