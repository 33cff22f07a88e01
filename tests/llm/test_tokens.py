"""Test token ids, length histograms and sequence packing against per-document tokenization."""

import os
import random
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from math import ceil

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from panelcast.llm import queries
from panelcast.llm.batches import Texts
from panelcast.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from panelcast.llm.token_counts import (
    length_histogram,
    length_quantiles,
    token_count,
    truncated_totals,
)
from panelcast.llm.tokenizing import DEFAULT_TOKENIZER, Encoder
from panelcast.runtime import session_settings
from tests.checks import to_records
from tests.llm.made_up import corpus, make_documents, generate_prose, to_multiset

FRAGMENTS = [
    *"aZ1'.é中😀 \n\t\r\0\x1c\x85\xa0\u2003\u3000",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)


@cache
def tokenizer_and_encoder(name=DEFAULT_TOKENIZER):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Tokenizer.from_file(path), Encoder(path)


def get_token_ids(text):
    return tokenizer_and_encoder()[0].encode(text or "", add_special_tokens=False).ids


def assert_packed_without_gaps(chunks, capacity):
    """Assert that each sequence is contiguous and within capacity; return the sequence count."""
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk["sequence_id"]].append((chunk["offset"], chunk["length"]))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
@HYPOTHESIS_SETTINGS
@given(texts=st.lists(TEXTS, min_size=1, max_size=6))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = tokenizer_and_encoder(name)
    ids, offsets = encoder.encode(Texts.of(pa.array([text.encode() for text in texts])))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_histogram_gives_exact_totals_and_quantiles_for_edge_case_rows(
    odd_docs, odd_rows
):
    lengths = sorted(len(get_token_ids(row["text"])) for row in odd_rows)
    histogram = length_histogram(odd_docs)

    limits = [*range(300), lengths[-1], 10**9]
    totals = truncated_totals(histogram, limits).select(
        "length", "docs_longer", "truncated_tokens"
    )
    assert sorted(totals.collect()) == [
        (limit, sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))
        for limit in limits
    ]
    quantiles = length_quantiles(histogram, [percent / 100 for percent in range(101)])
    assert sorted(quantiles.select("share", "length").collect()) == [
        (percent / 100, lengths[max(ceil(percent * len(lengths) / 100), 1) - 1])
        for percent in range(101)
    ]


def test_invalid_utf8_counts_as_replacement_character(spark):
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    expected = len(get_token_ids("a\ufffdb"))
    assert (
        invalid_utf8_df.select(token_count(invalid_utf8_df.text)).first()[0] == expected
    )
    assert pack_documents(invalid_utf8_df).first().doc_tokens == expected + 1


def test_empty_histogram_has_zero_totals_and_no_quantiles(no_docs):
    histogram = length_histogram(no_docs)
    assert truncated_totals(histogram, [8]).collect() == [(8, 0, 0, 0, 0, 0)]
    assert length_quantiles(histogram).collect() == []


def test_token_counts_job_reports_every_length(
    spark, data_dir, sample_rows, tiny_groups
):
    lengths = np.array([len(get_token_ids(doc["text"])) for doc in sample_rows])
    report = queries.token_counts(spark, data_dir).collect()
    assert sorted(row.length for row in report if row.kind == "length") == sorted(
        set(lengths)
    )
    assert {row.kind for row in report} == {"length", "limit", "quantile"}
    for row in report:
        assert (row.total_docs, row.total_tokens) == (len(lengths), lengths.sum())
        assert row.n_docs == (lengths == row.length).sum()
        assert row.truncated_tokens == np.minimum(lengths, row.length).sum()


@HYPOTHESIS_SETTINGS
@given(capacity=st.integers(1, 40), lengths=st.lists(st.integers(1, 40), max_size=60))
def test_segment_tree_finds_best_fit_sequence(capacity, lengths):
    packer, remaining_capacities = BestFitPacker(capacity), []
    for length in (min(length, capacity) for length in lengths):
        best_fit = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        sequence_id, offset = packer.place(length)
        remaining_capacities += [capacity] * (sequence_id == len(remaining_capacities))
        assert remaining_capacities[sequence_id] == best_fit == capacity - offset
        remaining_capacities[sequence_id] -= length


def test_splits_only_oversized_documents_and_packs_longest_chunks_first(spark):
    docs = corpus(
        spark, make_documents(" a" * (n_tokens - 1) for n_tokens in (2, 5, 4, 23, 7, 1))
    )
    packed_df = pack_documents(docs, capacity=10).orderBy("sequence_id", "offset")
    assert packed_df.select("sequence_id", "doc_id", "start", "length").collect() == [
        (0, 3, 0, 10),
        (1, 3, 10, 10),
        (2, 4, 0, 7),
        (2, 3, 20, 3),
        (3, 1, 0, 5),
        (3, 2, 0, 4),
        (3, 5, 0, 1),
        (4, 0, 0, 2),
    ]


def test_edge_case_rows_round_trip_through_padded_sequences(
    odd_docs, odd_rows, no_docs
):
    packed_df = pack_documents(odd_docs, capacity=96, pool_documents=5)
    chunks = to_records(packed_df)
    sequences = {
        row["sequence_id"]: row
        for row in to_records(assemble_sequences(packed_df, 96, 7))
    }
    assert len(sequences) == assert_packed_without_gaps(chunks, 96)
    for sequence in sequences.values():
        n_tokens = sequence["n_tokens"]
        padding = 0 if n_tokens.bit_count() == 1 else 96 - n_tokens
        assert sequence["input_ids"][n_tokens:] == [7] * padding

    for chunk in chunks:
        input_ids = sequences[chunk["sequence_id"]]["input_ids"]
        chunk["ids"] = tuple(input_ids[chunk["offset"] :][: chunk["length"]])
    expected = [
        {"doc_id": row["doc_id"], "start": start, "ids": tuple(ids[start : start + 96])}
        for row in odd_rows
        for ids in [[*get_token_ids(row["text"]), 0]]
        for start in range(0, len(ids), 96)
    ]
    assert to_multiset(chunks, "doc_id", "start", "ids") == to_multiset(expected)
    assert to_records(assemble_sequences(pack_documents(no_docs))) == []


def test_packing_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs = corpus(
        spark,
        make_documents(generate_prose(rng, rng.randint(1, 40)) for _ in range(200)),
    )
    single_partition_result, multi_partition_result = (
        pack_documents(docs.repartition(n), pool_documents=50) for n in (1, 7)
    )
    assert to_multiset(to_records(single_partition_result)) == to_multiset(
        to_records(multi_partition_result)
    )


@pytest.mark.parametrize("end_id", [65_535, 65_536])
def test_token_ids_are_not_truncated_to_uint16(spark, end_id):
    (chunk,) = to_records(
        pack_documents(corpus(spark, make_documents([" gazed"])), end_id=end_id)
    )
    assert np.frombuffer(chunk["ids"], "<u4").tolist() == [
        *get_token_ids(" gazed"),
        end_id,
    ]


def test_long_documents_do_not_cause_partition_skew(spark):
    docs = corpus(spark, make_documents([" a" * 20_001] * 3))
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        packed_df = pack_documents(docs, capacity=8)
        chunks = to_records(packed_df.selectExpr("*", "spark_partition_id() AS task"))
    assert assert_packed_without_gaps(chunks, 8) == 3 * 2_500 + 1
    assert max(to_multiset(chunks, "task").values()) < len(chunks) / 5


def test_sequence_packing_job_packs_each_token_once_with_little_padding(
    spark, data_dir, sample_rows
):
    chunks = to_records(queries.sequence_packing(spark, data_dir))
    token_ids_by_doc = {
        doc["doc_id"]: np.array([*get_token_ids(doc["text"]), 0], "<u4")
        for doc in sample_rows
    }
    packed_counts = dict.fromkeys(token_ids_by_doc, 0)
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        token_ids = token_ids_by_doc[chunk["doc_id"]]
        assert (chunk["start"], chunk["doc_tokens"]) == (
            packed_counts[chunk["doc_id"]],
            len(token_ids),
        )
        assert chunk["ids_crc32"] == zlib.crc32(
            token_ids[chunk["start"] :][: chunk["length"]]
        )
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert sum(packed_counts.values()) >= 0.99 * 1_024 * assert_packed_without_gaps(
        chunks, 1_024
    )
