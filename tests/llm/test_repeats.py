import hashlib
import random
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.repeats import remove_duplicate_spans, find_duplicate_spans
from panelcast.llm.suffix_sort import radix_sort
from tests.checks import to_records
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.made_up import (
    corpus,
    make_document,
    make_documents,
    generate_prose,
    to_multiset,
)


def cuts(spans_df):
    return [
        ([(span["start"], span["length"]) for span in row["spans"]], row["kept"])
        for row in to_records(spans_df.orderBy("doc_id"))
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(
    data=st.lists(st.sampled_from(b"\0\0\0\0\0a\xff"), min_size=30),
    depth=st.integers(1, 20),
)
def test_radix_sort_orders_each_bucket_only_up_to_depth(data, depth):
    n_suffixes = len(data) - depth + 1
    bucket_bounds = np.array([0, 4, n_suffixes])
    order, group_bounds = radix_sort(
        np.array(data, np.uint8), np.arange(n_suffixes), bucket_bounds, depth
    )

    def sort_key(start):
        return start >= 4, data[start : start + depth]

    expected = [
        set(group)
        for _, group in groupby(sorted(range(n_suffixes), key=sort_key), sort_key)
    ]
    assert [set(order[start:end]) for start, end in pairwise(group_bounds)] == expected


@pytest.mark.parametrize(
    ("window", "bucket_runs"), [(1, 50), (9, 3), (100, 2), (100, 2_048)]
)
def test_overlapping_and_periodic_duplicates_match_brute_force(
    spark, window, bucket_runs
):
    rng = random.Random(window)
    fragments = [
        generate_prose(rng, rng.randint(5, 40), lang) for lang in ("aa", "bb", "cc") * 3
    ]
    fragments += ["=" * 150, "ab" * 90, "x" * 99, "y" * 100, "z" * 101]
    texts = [
        "".join(
            fragment[rng.choice([0, 0, 7]) :] + generate_prose(rng, 1)
            for fragment in rng.choices(fragments, k=3)
        )
        for _ in range(60)
    ]
    docs = corpus(spark, make_documents(texts)[::-1]).repartition(4)
    assert cuts(find_duplicate_spans(docs, window, bucket_runs)) == list(
        remove_repeated_spans(texts, window)
    )


def test_finds_duplicate_span_at_end_of_long_text(spark):
    text = generate_prose(random.Random(1), 400_000)
    spans_df = find_duplicate_spans(
        corpus(spark, make_documents([f"{text}<{text[5:105]}>{text[200:299]}"]))
    )
    assert cuts(spans_df.select("doc_id", "spans", "kept"))[0][0] == [
        (len(text) + 1, 100)
    ]


def test_span_removal_keeps_valid_utf8_and_drops_emptied_documents(spark):
    texts = ["abcdé", "xabcdèy", " abcd\n", "   ", None]
    deduplicated_rows = to_records(
        remove_duplicate_spans(corpus(spark, make_documents(texts)), window=4).orderBy(
            "doc_id"
        )
    )
    assert deduplicated_rows == [
        make_document(0, "abcdé"),
        make_document(1, "xy"),
        make_document(3, "   "),
        make_document(4, None),
    ]


def test_handles_edge_case_rows(odd_docs, odd_rows):
    distinct_docs = {(row["doc_id"], row["text"]) for row in odd_rows}
    sorted_docs = sorted(
        distinct_docs, key=lambda doc: 2**63 if doc[0] is None else doc[0]
    )
    expected_by_doc = dict(
        zip(sorted_docs, remove_repeated_spans(text for _, text in sorted_docs))
    )
    expected = [
        row | {"kept": expected_by_doc[row["doc_id"], row["text"]][1]}
        for row in odd_rows
    ]
    actual = to_records(find_duplicate_spans(odd_docs))
    assert to_multiset(actual, "doc_id", "kept") == to_multiset(
        expected, "doc_id", "kept"
    )

    periodic_doc_overrides = {"text": "ta", "n_chars": 2}
    updated_rows = [
        row | periodic_doc_overrides if row["doc_id"] == 11 else row
        for row in to_records(odd_docs)
    ]
    assert to_multiset(to_records(remove_duplicate_spans(odd_docs))) == to_multiset(
        row for row in updated_rows if row["doc_id"] != 8
    )


def test_handles_empty_input_and_rejects_zero_window(no_docs):
    assert to_records(remove_duplicate_spans(no_docs)) == []
    with pytest.raises(ValueError, match="window"):
        find_duplicate_spans(no_docs, window=0)


def test_suffix_dedup_job_matches_brute_force(spark, data_dir, sample_rows):
    docs = sorted(sample_rows, key=lambda doc: doc["doc_id"])
    expected = [
        {
            "doc_id": doc["doc_id"],
            "n_bytes": len(doc["text"].encode()),
            "n_removed": sum(length for _, length in spans),
            "n_spans": len(spans),
            "kept_sha256": hashlib.sha256(retained_bytes).hexdigest(),
        }
        for doc, (spans, retained_bytes) in zip(
            docs, remove_repeated_spans(doc["text"] for doc in docs)
        )
    ]
    assert (
        to_records(queries.suffix_dedup(spark, data_dir).orderBy("doc_id")) == expected
    )
    assert any(0 < row["n_removed"] < row["n_bytes"] for row in expected)
