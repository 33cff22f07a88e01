import numpy as np
import pytest

from panelcast.models import publishing, registry
from panelcast.models.forecaster import Forecaster
from panelcast.models.registry import ModelRegistry
from panelcast.models.station_models import store_station_models
from panelcast.queries import stored_models, training
from panelcast.queries.inputs import materialize_feed_table
from panelcast.sources.tables import SCHEMAS, read_table, table_path
from tests.checks import (
    by_sql,
    expected_feed_table,
    assign_labels,
    majority_share,
    to_pandas_df,
)

TABLES = ("tree_models", "tree_nodes")


def test_publish_is_atomic_and_idempotent_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch
):
    registry_dir = str(tmp_path)
    original_append = publishing._append_missing
    for name in TABLES:
        read_table(spark, awkward_dir, name).write.parquet(
            table_path(registry_dir, name)
        )
    model = Forecaster.fit(materialize_feed_table(spark, awkward_dir))

    def fail_after_partial_write(nodes_df, *args):
        original_append(nodes_df.where("node_no < 2"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(publishing, "_append_missing", fail_after_partial_write)
        publishing.publish({"new": model}, registry_dir)
    visible_nodes_df = ModelRegistry.read(spark, registry_dir).nodes
    assert (
        visible_nodes_df.count() == read_table(spark, awkward_dir, "tree_nodes").count()
    )

    for _ in range(2):
        publishing.publish({"new": model}, registry_dir)
    for name, n_added in zip(TABLES, (1, model.classifier.numNodes)):
        before_df = read_table(spark, awkward_dir, name)
        after_df = read_table(spark, registry_dir, name)
        n_ids = after_df.select(after_df.columns[0]).distinct().count()
        assert before_df.exceptAll(after_df).isEmpty()
        assert after_df.count() == n_ids == before_df.count() + n_added


def test_publish_rejects_model_with_mismatched_features(spark, awkward_dir, tmp_path):
    model = Forecaster.fit(
        materialize_feed_table(spark, awkward_dir), features=["lag_pg"]
    )
    with pytest.raises(ValueError, match="features"):
        publishing.publish({"narrow": model}, str(tmp_path))


def test_published_models_score_every_row_from_stored_tables(spark, awkward_dir):
    scored_pdf = to_pandas_df(stored_models.publish_trained_model(spark, awkward_dir))
    assert (
        set(scored_pdf.stored_models) == {5 + 3} and scored_pdf.model_id.nunique() == 3
    )
    for _, group in scored_pdf.groupby("kind"):
        probs = np.stack(group.probability)
        assert sorted(group.obs_id) == sorted(expected_feed_table(awkward_dir).obs_id)
        assert list(group.label) == list(assign_labels(group.rh, group.cuts.iloc[0]))
        assert np.allclose(probs.sum(axis=1), 1)
        assert list(group.prediction) == list(probs.argmax(axis=1))
        assert (group.label == group.prediction).mean() >= majority_share(
            group.label
        ) + 0.05
    tree_pdf = scored_pdf[scored_pdf.kind == "tree"]
    for probs, labels in tree_pdf.label.astype(int).groupby(
        tree_pdf.probability.map(tuple)
    ):
        assert np.allclose(
            probs, np.bincount(labels, minlength=len(probs)) / len(labels)
        )


def test_station_and_pooled_probabilities_match_leaf_train_frequencies(
    spark, any_dir, monkeypatch
):
    monkeypatch.setattr(registry, "ROWS_PER_BLOCK", 400)
    pdf = to_pandas_df(training.score_with_station_models(spark, any_dir))
    splits_pdf = by_sql("keyed_split", any_dir).to_pandas()
    assert sorted(zip(pdf.obs_id, pdf.split)) == sorted(
        zip(splits_pdf.obs_id, splits_pdf.split)
    )

    train_label = pdf.label.where(pdf.split == "train")
    has_tree = train_label.groupby(pdf.stn).transform("count") >= 100
    assert (
        list(pdf.has_station_tree) == list(has_tree) == list(pdf.station_leaf.notna())
    )
    station_probs = train_label.groupby([pdf.stn, pdf.station_leaf]).transform("mean")
    pooled_probs = train_label.groupby(pdf.pooled_leaf).transform("mean")
    assert np.allclose(pdf.station_probability, station_probs, equal_nan=True)
    assert np.allclose(pdf.pooled_probability, pooled_probs)
    assert (
        list(pdf.prediction) == list(station_probs.fillna(pooled_probs) > 0.5)
        and 0 < has_tree.mean() < 1
    )
    test_pdf = pdf[pdf.split == "test"]
    assert (test_pdf.label == test_pdf.prediction).mean() >= majority_share(
        test_pdf.label
    ) + 0.05


def test_station_models_follow_registry_schema(spark, awkward_dir, tmp_path):
    store_station_models(materialize_feed_table(spark, awkward_dir), str(tmp_path))
    models_df, nodes_df = (
        spark.read.parquet(table_path(tmp_path, name)) for name in TABLES
    )
    assert (
        ", ".join(map(" ".join, models_df.dtypes))
        == f"{SCHEMAS['tree_models']}, stn bigint"
    )
    assert ", ".join(map(" ".join, nodes_df.dtypes)) == SCHEMAS["tree_nodes"]
    assert nodes_df.count() == nodes_df.select("node_id").distinct().count()
    assert nodes_df.where("node_no = 0").count() == models_df.count() == 4


def test_empty_input_returns_no_station_forecasts(spark, empty_dir):
    assert training.score_with_station_models(spark, empty_dir).collect() == []
