import random
import zlib

import numpy as np
import pandas as pd
import pytest

from panelcast.llm import language, queries
from panelcast.llm.language import (
    LanguageModel,
    WordBags,
    identify_languages,
    filter_by_language_score,
)
from tests.checks import to_records, to_pandas_df
from tests.llm.made_up import (
    SYLLABLES,
    corpus,
    make_document,
    make_documents,
    generate_prose,
    to_multiset,
)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        make_document(0, generate_prose(rng, 300, lang), lang)
        for lang in [*SYLLABLES] * 10
    ]
    return LanguageModel.fit(corpus(spark, rows))


def make_mixed_language_text(seed, **n_words):
    rng = random.Random(seed)
    return " ".join(generate_prose(rng, count, lang) for lang, count in n_words.items())


def run_language_identification(spark, model, *texts):
    return to_records(
        identify_languages(corpus(spark, make_documents(texts)), model).orderBy(
            "doc_id"
        )
    )


def test_estimates_language_proportions_from_full_text(spark, model):
    mixtures = [{"aa": 200}, {"bb": 140, "aa": 60}, {"aa": 50, "bb": 100, "cc": 150}]
    mixtures.append({"aa": 100_000, "cc": 300_000})
    actual = run_language_identification(
        spark, model, *(make_mixed_language_text(2, **mixture) for mixture in mixtures)
    )
    for row, mixture in zip(actual, mixtures):
        shares = {
            lang: n_words / sum(mixture.values()) for lang, n_words in mixture.items()
        }
        assert {
            component["lang"]: component["share"] for component in row["mixture"]
        } == pytest.approx(shares, abs=0.03)
        assert row["lang"] == row["mixture"][0]["lang"] == max(mixture, key=mixture.get)
        assert row["score"] == pytest.approx(max(shares.values()), abs=0.03)


def test_single_foreign_word_does_not_add_language_to_mixture(spark, model):
    (row,) = run_language_identification(
        spark, model, make_mixed_language_text(3, aa=2_000, bb=1)
    )
    assert row["mixture"] == [{"lang": "aa", "share": 1.0}]


def test_expectation_maximisation_matches_grid_search():
    rng = np.random.default_rng(4)
    log_probs = np.where(rng.random(300) < 0.3, [[0], [-3]], [[-4], [0]]).astype(
        np.float32
    )
    counts = rng.integers(1, 5, 300).astype(np.float32)
    bags = WordBags(log_probs, counts, np.array([0, 300]))
    shares, log_likelihood = language.estimate_mixture(bags, np.ones((2, 1), bool))

    grid = np.linspace(0, 1, 1_001)
    grid_log_likelihoods = (
        np.log(np.column_stack([grid, 1 - grid]) @ np.exp(log_probs)) @ counts
    )
    assert shares[0, 0] == pytest.approx(grid[grid_log_likelihoods.argmax()], abs=0.002)
    assert log_likelihood[0] == pytest.approx(grid_log_likelihoods.max(), abs=0.01)


def test_filter_drops_texts_without_dominant_known_language(spark, model):
    texts = [
        make_mixed_language_text(5, aa=80),
        make_mixed_language_text(5, bb=60, cc=30),
        make_mixed_language_text(5, aa=50, bb=50, cc=50),
    ]
    texts += ["1234 -- 56", "αβγ δεζ ηθι κλμ", "", None]
    filtered_df = filter_by_language_score(corpus(spark, make_documents(texts)), model)
    assert to_multiset(to_records(filtered_df)) == to_multiset(
        make_documents(texts[:2])
    )


def test_handles_edge_case_rows(odd_docs, odd_rows):
    model = LanguageModel.fit(odd_docs)
    assert model.languages == ("aa", "bb", "cc")
    actual = to_records(identify_languages(odd_docs, model))
    assert to_multiset(actual, "doc_id") == to_multiset(odd_rows, "doc_id")
    assert all(0 <= row["score"] <= 1 for row in actual)
    expected = {
        (1, "und"),
        (2, "und"),
        (3, "und"),
        (4, "aa"),
        (5, "bb"),
        (9, "aa"),
        (9, "cc"),
    }
    assert (
        expected | {(None, "aa"), (None, "und")}
        <= to_multiset(actual, "doc_id", "lang").keys()
    )

    filtered_rows = to_records(filter_by_language_score(odd_docs, model))
    assert (
        to_multiset(filtered_rows) <= to_multiset(to_records(odd_docs))
        and to_multiset(filtered_rows, "doc_id")[6,] == 2
    )


def test_handles_empty_training_data_and_empty_input(spark, model, no_docs):
    empty_model = LanguageModel.fit(no_docs)
    assert [
        (row["lang"], row["score"])
        for row in run_language_identification(spark, empty_model, "tari")
    ] == [("und", 0)]
    assert (
        filter_by_language_score(
            corpus(spark, make_documents(["tari", "12"])), empty_model
        ).count()
        == 1
    )
    assert to_records(identify_languages(no_docs, model)) == []


def test_language_id_job_predicts_held_out_rows_without_label_leakage(
    spark, data_dir, sample_rows, tmp_path
):
    docs = pd.DataFrame(sample_rows).sort_values("doc_id", ignore_index=True)
    predictions = to_pandas_df(queries.language_id(spark, data_dir)).sort_values(
        "doc_id", ignore_index=True
    )
    assert (
        list(predictions.doc_id) == list(docs.doc_id)
        and predictions.score.between(0, 1).all()
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in docs.doc_id
    ]
    assert (predictions.lang_pred == docs.lang)[predictions.held_out].mean() >= 0.95

    docs.loc[predictions.held_out, "lang"] = "xx"
    docs.to_parquet(tmp_path / "documents.parquet")
    relabelled = to_pandas_df(queries.language_id(spark, str(tmp_path))).sort_values(
        "doc_id"
    )
    assert list(relabelled.lang_pred) == list(predictions.lang_pred)
