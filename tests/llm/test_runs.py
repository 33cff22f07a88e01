import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from panelcast.llm.runs import CheckpointStore, corpus_sizes
from panelcast.llm.tables import stored
from panelcast.runtime import get_shared_folder


def never():
    raise AssertionError("a finished table was built again")


@pytest.fixture
def open_run(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/given")
    return lambda name="run": CheckpointStore(
        spark, f"{tmp_path}/{name}", {"given": spark.read.parquet(f"{tmp_path}/given")}
    )


def test_resume_rebuilds_failed_table_and_reuses_completed_table(spark, open_run):
    df = spark.range(100, numPartitions=4)
    store = open_run()
    store.table("first", lambda: df)
    with pytest.raises(PySparkException):
        store.table(
            "second", lambda: df.filter(F.assert_true(F.col("id") < 90).isNull())
        )

    resumed_store = open_run()
    assert resumed_store.table("first", never).count() == 100
    assert resumed_store.table("second", lambda: df).count() == 100


def test_rejects_changed_input_files_and_non_checkpoint_directories(
    spark, open_run, tmp_path
):
    open_run()
    spark.range(1).write.mode("append").parquet(f"{tmp_path}/given")
    with pytest.raises(ValueError, match="other input files"):
        open_run()
    with pytest.raises(ValueError, match="neither empty"):
        open_run("given")


def test_checkpoint_cleans_up_only_its_own_intermediate_tables(spark, open_run):
    external_df = stored(spark.range(3))
    store = open_run()
    entries_before = set(os.listdir(get_shared_folder(spark)))
    doubled_df = store.table(
        "doubled", lambda: stored(stored(external_df.union(external_df)))
    )
    assert set(os.listdir(get_shared_folder(spark))) == entries_before
    assert (doubled_df.count(), external_df.count(), stored(doubled_df).count()) == (
        6,
        3,
        6,
    )


def test_corpus_sizes_counts_rows_and_bytes(spark, no_docs):
    docs = spark.sql("SELECT * FROM VALUES ('né'), ('né'), (''), (NULL) AS docs(text)")
    sizes = corpus_sizes({"some": docs, "none": no_docs})
    assert sorted(map(tuple, sizes.collect())) == [(0, "some", 4, 6), (1, "none", 0, 0)]
