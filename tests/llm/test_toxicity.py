"""Test toxicity scoring, using nonsense words in place of real insults."""

import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries
from panelcast.llm.toxicity import ToxicityModel, score_toxicity
from panelcast.runtime import create_small_dataframe
from tests.checks import to_records, to_pandas_df
from tests.llm.made_up import (
    corpus,
    make_documents,
    generate_prose,
    to_multiset,
    with_clashing_columns,
)

INSULTS = ("grobnak", "zwixel", "quorf")


def labels(spark, pairs):
    rows = ({"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in pairs)
    return create_small_dataframe(spark, rows, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def training(spark):
    """Return documents and labels; every fourth document has a single toxic sentence."""
    rng = random.Random(1)
    toxic_sentences = [
        f"Such a {rng.choice(INSULTS)}!" * (doc_id % 4 == 0) for doc_id in range(400)
    ]
    texts = [
        f"{generate_prose(rng, rng.randint(9, 90))} Such a day. {sentence} {generate_prose(rng, 45)}"
        for sentence in toxic_sentences
    ]
    return corpus(spark, make_documents(texts)), labels(
        spark, enumerate(int(bool(sentence)) for sentence in toxic_sentences)
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


def run_toxicity_scoring(spark, model, *texts):
    return to_records(
        score_toxicity(corpus(spark, make_documents(texts)), model).orderBy("doc_id")
    )


def test_locates_toxic_sentence_from_document_level_labels(spark, model):
    rng = random.Random(2)
    clean_prefix = f"{generate_prose(rng, 200_000, 'bb')}\n"
    clean_row, toxic_row = run_toxicity_scoring(
        spark,
        model,
        clean_prefix,
        f"{clean_prefix}Mo ZWIXEL ta! {generate_prose(rng, 50)}",
    )
    assert (
        clean_row["offending"] == []
        and clean_row["score"] < 0.5
        and toxic_row["score"] > 0.9
    )
    (sentence,) = toxic_row["offending"]
    assert (sentence["start"], sentence["text"]) == (
        len(clean_prefix.encode()),
        "Mo ZWIXEL ta",
    )


def test_combines_sentence_scores_with_noisy_or(spark, model):
    texts = ["", "A quorf.", "A quorf. A quorf? A quorf"]
    p_clean_empty, p_clean_single, p_clean_triple = (
        1 - row["score"] for row in run_toxicity_scoring(spark, model, *texts)
    )
    assert p_clean_triple / p_clean_empty == pytest.approx(
        (p_clean_single / p_clean_empty) ** 3, rel=1e-3, abs=1e-15
    )


def test_downsampled_training_is_independent_of_partitioning(spark, training):
    docs, labels_df = training
    single_partition_model, multi_partition_model = (
        ToxicityModel.fit(docs.repartition(n), labels_df, max_rows_per_class=60)
        for n in (1, 5)
    )
    assert np.array_equal(
        single_partition_model.stems, multi_partition_model.stems
    ) and np.array_equal(single_partition_model.weights, multi_partition_model.weights)
    assert all(
        row["score"] > 0.7
        for row in run_toxicity_scoring(spark, single_partition_model, *INSULTS)
    )


@pytest.mark.parametrize("max_rows_per_class", [400, 4_000])
def test_downsampling_clean_documents_does_not_inflate_scores(
    spark, max_rows_per_class
):
    """Expect a score of 0.2, since 20% of the documents containing "quorf" are toxic."""
    train_df = spark.range(4_000).selectExpr(
        "id AS doc_id",
        "if(id < 1000, 'A quorf.', 'A day.') AS text",
        "id < 200 AS toxic",
    )
    (row,) = run_toxicity_scoring(
        spark, ToxicityModel.fit(train_df, train_df, max_rows_per_class), "A quorf."
    )
    assert row["score"] == pytest.approx(0.2, abs=0.04)


def test_false_negative_cost_increases_score_of_ambiguous_text(spark):
    train_df = spark.range(2_000).selectExpr(
        "id AS doc_id",
        "if(id < 400, 'A quorf.', 'A day.') AS text",
        "id < 200 AS toxic",
    )
    ambiguous_row, clean_row = run_toxicity_scoring(
        spark, ToxicityModel.fit(train_df, train_df, miss_cost=4), "A quorf.", "A day."
    )
    assert (
        ambiguous_row["score"] == pytest.approx(0.8, abs=0.02)
        and clean_row["score"] < 0.01
    )
    with pytest.raises(ValueError, match="cost"):
        ToxicityModel.fit(train_df, train_df, miss_cost=0)


def test_generalises_to_unseen_word_forms_from_few_examples(spark):
    rng = random.Random(3)
    toxic_sentences = ["Zwixeler zwixelt, zwixelo!", "Zwixela zwixelik zwixelum!"]
    texts = [
        f"{generate_prose(rng, 60)} {sentence}"
        for sentence in [*toxic_sentences, *[""] * 30]
    ]
    labels_df = labels(
        spark,
        ((doc_id, int(doc_id < len(toxic_sentences))) for doc_id in range(len(texts))),
    )
    model = ToxicityModel.fit(corpus(spark, make_documents(texts)), labels_df)
    unseen_row, clean_row = run_toxicity_scoring(
        spark, model, "Zwixelb zwixelc zwixeld.", generate_prose(rng, 60)
    )
    assert unseen_row["score"] > 0.7 and clean_row["score"] < 0.3


def test_handles_edge_case_rows_and_labels(spark, training, odd_docs, odd_rows):
    docs, labels_df = (
        df.withColumn("doc_id", F.col("doc_id") + 100) for df in training
    )
    edge_case_labels = [
        (None, 1),
        (1, 1),
        (2, 0),
        (4, None),
        (6, 0),
        (6, 0),
        (10, 0),
        (99, 1),
        (100, 0),
    ]
    model = ToxicityModel.fit(
        with_clashing_columns(docs).union(odd_docs),
        labels_df.union(labels(spark, edge_case_labels)).withColumn(
            "text", F.lit("quorf")
        ),
    )
    actual = to_records(score_toxicity(odd_docs, model))
    assert to_multiset(actual, "doc_id") == to_multiset(odd_rows, "doc_id")
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert (
        0 < scores[1] == scores[2] == min(scores.values())
        and max(scores.values()) < 0.7
    )
    assert scores[7] == scores[8]


def test_scores_are_near_zero_without_toxic_training_examples(spark, training, no_docs):
    docs, labels_df = training
    for training_dfs in ((docs, labels_df.where("toxic = 0")), (no_docs, labels_df)):
        model = ToxicityModel.fit(*training_dfs)
        assert run_toxicity_scoring(spark, model, "A quorf.")[0]["score"] < 0.001
    assert to_records(score_toxicity(no_docs, model)) == []


def test_toxicity_job_predicts_held_out_rows_without_label_leakage(
    spark, data_dir, sample_rows, tmp_path
):
    predictions = to_pandas_df(queries.toxicity_scores(spark, data_dir)).sort_values(
        "doc_id"
    )
    assert list(predictions.doc_id) == sorted(doc["doc_id"] for doc in sample_rows)
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (
        list(predictions.predicted) == list(predictions.score >= 0.7)
        and predictions.score.between(0, 1).all()
    )

    ground_truth = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    held_out = predictions[predictions.held_out].merge(ground_truth)
    assert held_out[held_out.toxic == 1].predicted.mean() >= 0.7
    assert held_out[held_out.toxic == 0].predicted.mean() <= 0.03

    ground_truth.loc[ground_truth.doc_id.isin(held_out.doc_id), "toxic"] ^= 1
    ground_truth.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    relabelled = to_pandas_df(
        queries.toxicity_scores(spark, str(tmp_path))
    ).sort_values("doc_id")
    assert list(relabelled.score) == list(predictions.score)
