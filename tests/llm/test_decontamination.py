"""Tests for benchmark decontamination. The benchmark questions defined here are synthetic."""

import random
import re

import pyarrow.parquet as pq
import pytest

from panelcast.llm import decontamination, queries
from panelcast.llm.decontamination import find_benchmark_matches, drop_contaminated
from panelcast.runtime import create_small_dataframe
from tests.checks import get_executed_plan, to_records
from tests.llm.made_up import (
    corpus,
    make_document,
    make_documents,
    generate_prose,
    to_multiset,
    with_clashing_columns,
    words,
)

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the lake. If {5} rests after "
    "{7} {4} on the way, how much farther than {6} has {8} walked?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format(
    "Ada", "Bram", 12, 7, "miles", "Ada", "Bram", 12, "she"
)
SHORT_BENCHMARK_ITEM = "which gas do green plants take from the air"
PHRASE = "which of the following statements is not true"
INSTRUCTION = (
    "give your answer as a whole number and show all your working in the box below"
)


def make_benchmark_df(spark, *items):
    rows = ({"item_id": item_id, "text": text} for item_id, text in items)
    return create_small_dataframe(spark, rows, "item_id bigint, text string")


def matches(spark, texts, *items):
    matches_df = find_benchmark_matches(
        corpus(spark, make_documents(texts)),
        make_benchmark_df(spark, *enumerate(items)),
    )
    return [row["matches"] for row in to_records(matches_df.orderBy("doc_id"))]


def test_matches_items_verbatim_and_with_substituted_values(spark):
    rng = random.Random(1)
    variant = QUESTION_TEMPLATE.format(
        "Chen", "Dara", "3.5", "forty", "km", "Chen", "Dara", "3.5", "he"
    )
    texts = [
        BENCHMARK_ITEM,
        variant,
        BENCHMARK_ITEM.upper(),
        BENCHMARK_ITEM.lower().replace(" ", " |\n"),
    ]
    texts = [
        f"{generate_prose(rng, 30)} {text} {generate_prose(rng, 30)}" for text in texts
    ]
    full_match = {"coverage": 1.0, "n_words": len(BENCHMARK_ITEM.split()), "item_id": 0}
    expected = [[full_match | {"n_changed": n_changed}] for n_changed in (0, 11, 0, 0)]
    assert matches(spark, texts, BENCHMARK_ITEM, SHORT_BENCHMARK_ITEM) == expected


def test_matches_substituted_values_longer_than_originals(spark):
    def make_question(name_a, name_b, amount):
        return QUESTION_TEMPLATE.format(
            name_a, name_b, amount, 9, "km", name_a, name_b, amount, "he"
        )

    texts = [
        make_question("Mary Jane", "Li Wei", 3),
        make_question("Chen", "Dara", "twenty-five"),
    ]
    assert list(map(len, matches(spark, texts, BENCHMARK_ITEM))) == [1, 1]


def test_title_case_text_is_not_treated_as_proper_names(spark):
    ((match,),) = matches(
        spark,
        [f"{generate_prose(random.Random(1), 30)} {BENCHMARK_ITEM.title()}"],
        BENCHMARK_ITEM,
    )
    assert (match["coverage"], match["n_changed"]) == (1, 0)


def test_amounts_match_regardless_of_format(spark):
    question = (
        "{0} buys pens for {1} and a book for {2} at {3}. How much does {0} pay in all?"
    )
    item = question.format("Ada", "$5", "$20.50", "9")
    texts = [
        question.format("Chen", "1/2 euro", price, "10:45")
        for price in ("30€", "30 yen")
    ]
    (match,), mixed_currency_matches = matches(spark, texts, item)
    assert (match["coverage"], match["n_changed"]) == (
        1,
        7,
    ) and mixed_currency_matches == []


def test_repeated_phrase_in_item_counts_once(spark):
    item = f"{PHRASE} {PHRASE}"
    assert list(map(len, matches(spark, [PHRASE, item], item))) == [0, 1]


def test_common_ngrams_extend_matches_and_alone_match_only_first_item(
    spark, monkeypatch
):
    rng = random.Random(3)
    item_tokens = [words(rng, rng.randint(10, 20)) for _ in range(40)]
    items = [" ".join([PHRASE, *tokens]) for tokens in item_tokens[:20]]
    items += [" ".join([*tokens, INSTRUCTION]) for tokens in item_tokens[20:]]
    text_with_gap = " ".join([PHRASE, "zz", *item_tokens[5][2:10]])
    texts = [
        PHRASE,
        items[3],
        text_with_gap,
        " ".join([PHRASE, *item_tokens[7][:4]]),
        INSTRUCTION,
        items[31],
    ]
    actual = matches(spark, texts, *items)
    item_ids = [[match["item_id"] for match in doc_matches] for doc_matches in actual]
    assert item_ids == [[], [3], [5], [], [20], [31, 20]]

    monkeypatch.setattr(decontamination, "COMMON_ITEMS", len(items))
    exhaustive = matches(spark, texts, *items)
    assert actual[:4] == exhaustive[:4] and list(map(len, exhaustive[4:])) == [20, 20]
    assert all(
        match in all_matches
        for doc_matches, all_matches in zip(actual, exhaustive)
        for match in doc_matches
    )


def test_common_ngram_hit_count_is_independent_of_benchmark_size(spark, monkeypatch):
    rng = random.Random(4)
    hit_counts = []
    original_hits = decontamination._hits

    def record_hit_count(*args):
        hits_df = original_hits(*args)
        hit_counts.append(hits_df.count())
        return hits_df

    monkeypatch.setattr(decontamination, "_hits", record_hit_count)
    for n_items in (20, 400):
        items = [
            f"{PHRASE} x{'y' * n} {generate_prose(rng, 20)}" for n in range(n_items)
        ]
        items += [
            f"{generate_prose(rng, 20)} x{'y' * n} {INSTRUCTION}"
            for n in range(n_items)
        ]
        assert all(matches(spark, [f"{PHRASE}? {INSTRUCTION}"] * 50, *items))
    assert hit_counts[0] == hit_counts[1]


def test_inconsistent_slot_values_do_not_match(spark):
    texts = [
        QUESTION_TEMPLATE.format("Chen", "Dara", 3, 40, "km", "Emil", "Dara", 3, "he"),
        QUESTION_TEMPLATE.format("Chen", "Chen", 3, 40, "km", "Chen", "Chen", 3, "he"),
        QUESTION_TEMPLATE.format("Chen", "Dara", 3, 40, "km", "Chen", "Dara", 2, "he"),
    ]
    assert matches(spark, texts, BENCHMARK_ITEM) == [[], [], []]


def test_match_requires_thirteen_words_or_entire_short_item(spark):
    tokens = BENCHMARK_ITEM.split()
    texts = [
        " ".join(tokens[4:17]),
        " ".join(tokens[4:16]),
        SHORT_BENCHMARK_ITEM,
        SHORT_BENCHMARK_ITEM.removesuffix("air"),
    ]
    actual = matches(spark, texts, BENCHMARK_ITEM, SHORT_BENCHMARK_ITEM)
    assert [[match["item_id"] for match in doc_matches] for doc_matches in actual] == [
        [0],
        [],
        [1],
        [],
    ]


def test_numeric_item_matches_only_itself(spark):
    numeric_item, other_numbers = (
        " ".join(map(str, range(start, start + 20))) for start in (1, 100)
    )
    assert list(
        map(len, matches(spark, [numeric_item, other_numbers], numeric_item))
    ) == [1, 0]


def test_matches_item_at_end_of_long_text_and_when_repeated(spark):
    texts = [
        f"{generate_prose(random.Random(2), 200_000)} {BENCHMARK_ITEM}",
        f"{BENCHMARK_ITEM} " * 300,
    ]
    assert [
        doc_matches[0]["coverage"]
        for doc_matches in matches(spark, texts, BENCHMARK_ITEM)
    ] == [1, 1]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs, odd_rows):
    contaminated_rows = [
        make_document(20, BENCHMARK_ITEM),
        make_document(20, BENCHMARK_ITEM),
        make_document(None, BENCHMARK_ITEM),
        make_document(9, BENCHMARK_ITEM),
    ]
    docs = odd_docs.union(with_clashing_columns(corpus(spark, contaminated_rows)))
    benchmark_df = make_benchmark_df(
        spark,
        (None, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
        (1, None),
        (2, ""),
        (3, "too short"),
    )
    benchmark_df = with_clashing_columns(benchmark_df)

    actual = [
        row | {"n": len(row["matches"])}
        for row in to_records(find_benchmark_matches(docs, benchmark_df))
    ]
    expected = [
        row | {"n": int(row in contaminated_rows)}
        for row in odd_rows + contaminated_rows
    ]
    assert to_multiset(actual, "doc_id", "n") == to_multiset(expected, "doc_id", "n")
    assert to_multiset(
        to_records(drop_contaminated(docs, benchmark_df))
    ) == to_multiset(to_records(odd_docs))


def test_empty_inputs_produce_no_matches(spark, no_docs):
    assert matches(spark, [BENCHMARK_ITEM]) == [[]]
    assert (
        to_records(
            drop_contaminated(no_docs, make_benchmark_df(spark, (0, BENCHMARK_ITEM)))
        )
        == []
    )


def test_physical_plans_contain_no_python_operators(spark, data_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        decontamination, "stored", lambda df: plans.append(get_executed_plan(df)) or df
    )
    plans.append(get_executed_plan(queries.benchmark_decontamination(spark, data_dir)))
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|ExistingRDD", "".join(plans)
    )


def test_rejects_window_longer_than_min_match_length(no_docs):
    with pytest.raises(ValueError, match="window"):
        find_benchmark_matches(no_docs, no_docs, window=14)


def test_job_flags_documents_with_benchmark_ngram_overlap(spark, data_dir, sample_rows):
    def extract_ngrams(text, n_words):
        tokens = re.findall(r"\w+", text.lower())
        return set(zip(*(tokens[i:] for i in range(n_words))))

    def find_overlapping_ids(n_words):
        benchmark_ngrams = set().union(
            *(extract_ngrams(text, n_words) for text in items)
        )
        return {
            doc["doc_id"]
            for doc in sample_rows
            if extract_ngrams(doc["text"], n_words) & benchmark_ngrams
        }

    items = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    actual = to_records(queries.benchmark_decontamination(spark, data_dir))
    flagged_ids = {row["doc_id"] for row in actual if row["contaminated"]}
    assert len(actual) == len(sample_rows) and set() < find_overlapping_ids(
        13
    ) <= flagged_ids <= find_overlapping_ids(8)
