import random
import re
from math import ceil

import pytest

from panelcast.llm import queries
from panelcast.llm.license_notices import BASE_PHRASES, NOTICES
from panelcast.llm.licenses import MIN_COVERAGE, scan_licenses
from tests.checks import to_records
from tests.llm.made_up import corpus, make_documents, generate_prose, to_multiset, words


def split_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def phrase_matches_at(tokens, start, phrase):
    return start >= 0 and tokens[start : start + len(phrase)] == phrase


def find_base_phrase_matches(tokens):
    return sorted(
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(tokens))
        if phrase_matches_at(tokens, start, phrase.split())
    )


def find_notice_matches(tokens):
    """Yield matches by brute force, checking every notice at every start offset."""
    for label, notices in NOTICES.items():
        for notice in notices:
            notice_tokens = split_words(notice)
            required_phrases = [
                (len(split_words(notice[: match.start()])), split_words(match[0]))
                for match in re.finditer(r"\[.*?\]", notice)
            ]
            for start in range(-len(notice_tokens), len(tokens)):
                n_matching = sum(
                    phrase_matches_at(tokens, start + offset, [token])
                    for offset, token in enumerate(notice_tokens)
                )
                if n_matching >= ceil(MIN_COVERAGE * len(notice_tokens)) and all(
                    any(
                        phrase_matches_at(tokens, start + offset + shift, phrase)
                        for shift in range(-2, 3)
                    )
                    for offset, phrase in required_phrases
                ):
                    yield max(start, 0), label, n_matching / len(notice_tokens)


def run_license_scan(spark, texts, **options):
    return to_records(
        scan_licenses(corpus(spark, make_documents(texts)), **options).orderBy("doc_id")
    )


def test_distinguishes_similar_licenses_and_ignores_mentions(spark):
    cases = {
        "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
        "Licensed under the Apache License, Version 1.1.": [],
        "/* RELEASED under\n * the MIT license */": ["mit"],
        "We compared the MIT License with others.": [],
        "It is licensed under the GNU General Public License, version 3.": [
            "gpl",
            "gpl-3.0",
        ],
        "It is licensed under the GNU Lesser General Public License.": ["gpl", "lgpl"],
        "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc"],
        "All rights": [],
        "reserved for acc by": [],
    }
    assert [row["labels"] for row in run_license_scan(spark, cases)] == list(
        cases.values()
    )


def test_indexed_search_matches_brute_force(spark):
    rng = random.Random(2)
    texts = []
    for notice in [notice for notices in NOTICES.values() for notice in notices] * 3:
        noisy_tokens = [
            word if rng.random() > 0.12 else "xx" for word in split_words(notice)
        ]
        padding = words(rng, rng.randint(0, 3))
        texts.append(" ".join(padding + noisy_tokens[rng.randint(0, 1) :] + padding))
    actual = [
        to_multiset(row["notices"], "start", "label", "score")
        for row in run_license_scan(spark, texts)
    ]
    expected = [sorted(find_notice_matches(split_words(text))) for text in texts]
    assert [sorted(matches.elements()) for matches in actual] == expected
    assert 40 < sum(map(bool, expected)) < len(texts) - 20


def test_finds_notice_at_end_of_long_text(spark):
    (row,) = run_license_scan(
        spark,
        [generate_prose(random.Random(3), 400_000) + " Released under the MIT License"],
    )
    assert row["notices"] == [
        {"start": 400_000, "length": 5, "label": "mit", "score": 1.0}
    ]


def test_supports_custom_notices(spark):
    custom_notices = {"house": ["shared [with partners only] until further notice"]}
    texts = [
        "Shared with partners only, until new notice",
        "Shared with all until further notice",
    ]
    assert [
        row["labels"] for row in run_license_scan(spark, texts, notices=custom_notices)
    ] == [["house"], []]


def test_returns_one_result_per_edge_case_row(odd_docs, odd_rows, no_docs):
    expected = [
        row | {"n_words": len(split_words(row["text"])), "score": 0} for row in odd_rows
    ]
    columns = "doc_id", "n_words", "score"
    assert to_multiset(to_records(scan_licenses(odd_docs)), *columns) == to_multiset(
        expected, *columns
    )
    assert to_records(scan_licenses(no_docs)) == []


def test_rejects_out_of_range_min_coverage(no_docs):
    with pytest.raises(ValueError, match="coverage"):
        scan_licenses(no_docs, min_coverage=0)


def test_license_scan_job_counts_all_base_phrases(spark, data_dir, sample_rows):
    results_by_id = {
        row["doc_id"]: row for row in to_records(queries.license_scan(spark, data_dir))
    }
    assert len(results_by_id) == len(sample_rows)
    for doc in sample_rows:
        row, tokens = results_by_id[doc["doc_id"]], split_words(doc["text"])
        matches = find_base_phrase_matches(tokens)
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(tokens), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and bool(row["labels"]) == (
            row["score"] > 0
        )
    assert {"mit", "apache-2.0", "gpl,gpl-3.0"} <= {
        row["labels"] for row in results_by_id.values()
    }
