import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm import queries, simhash
from panelcast.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_edges,
    simhash_components,
)
from panelcast.runtime import create_small_dataframe
from tests.checks import to_records
from tests.llm import brute_force
from tests.llm.made_up import (
    corpus,
    make_document,
    make_documents,
    generate_prose,
    to_multiset,
)


def to_unsigned(value):
    return value % 2**64


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(spark, shingle_words):
    texts = [
        None,
        " ",
        "one",
        "One\x0bTWO",
        "a b c d",
        "É\x1cé\xa0x \x85 y z",
        "a b " * 40_000,
    ]
    fingerprint_col = simhash.fingerprint(F.col("text"), shingle_words)
    actual = corpus(spark, make_documents(texts)).select(fingerprint_col).collect()
    expected = [brute_force.fingerprint(text, shingle_words) for text in texts]
    assert [to_unsigned(row[0]) for row in actual] == expected


@pytest.mark.parametrize(
    ("max_distance", "block_rows"), [(3, 2_048), (3, 7), (1, 50), (6, 50)]
)
def test_indexed_search_matches_brute_force_connected_components(
    spark, max_distance, block_rows
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    boundary_neighbours = [
        flip_random_bits(centre, max_distance + i % 2)
        for i, centre in enumerate(centres)
    ]
    dense_cluster = [
        flip_random_bits(centres[0], rng.randint(1, max_distance + 2))
        for _ in range(200)
    ]
    fingerprints = sorted({*centres, *boundary_neighbours, *dense_cluster})

    signed_rows = ({"node": (value + 2**63) % 2**64 - 2**63} for value in fingerprints)
    edges_df = find_near_duplicate_edges(
        create_small_dataframe(spark, signed_rows, "node bigint"),
        max_distance,
        block_rows,
    )
    actual = [
        [fingerprints.index(to_unsigned(node)) for node in edge]
        for edge in edges_df.collect()
    ]
    expected = brute_force.find_near_duplicate_pairs(fingerprints, max_distance)
    assert brute_force.component_ids(fingerprints, actual) == brute_force.component_ids(
        fingerprints, expected
    )


def test_keeps_smallest_id_among_exact_and_near_duplicates(spark, tiny_groups):
    rng = random.Random(1)
    text = generate_prose(rng, 5_000)
    originals = [
        make_document(7, text + " So"),
        *(make_document(doc_id, generate_prose(rng, 50)) for doc_id in range(100, 200)),
    ]
    duplicates = [make_document(doc_id, text) for doc_id in range(8, 70)] + [
        make_document(70, text.upper())
    ]
    deduplicated_df = drop_near_duplicates(corpus(spark, duplicates + originals))
    assert to_multiset(to_records(deduplicated_df)) == to_multiset(originals)


def test_handles_edge_case_rows(odd_docs, odd_rows):
    actual = to_records(simhash_components(odd_docs))
    actual = [row | {"fingerprint": to_unsigned(row["fingerprint"])} for row in actual]
    assert to_multiset(actual) == to_multiset(brute_force.simhash_groups(odd_rows))

    deduplicated_rows = to_records(drop_near_duplicates(odd_docs))
    assert to_multiset(deduplicated_rows) <= to_multiset(to_records(odd_docs))
    expected_ids = [1, 4, 5, 6, 7, 9, 9, 10, 11, 12, -(2**63), 2**62, None]
    assert to_multiset(deduplicated_rows, "doc_id") == to_multiset(
        {"doc_id": doc_id} for doc_id in expected_ids
    )


def test_handles_empty_input_and_rejects_invalid_parameters(no_docs):
    assert to_records(drop_near_duplicates(no_docs)) == []
    with pytest.raises(ValueError, match="distance"):
        simhash_components(no_docs, max_distance=8)
    with pytest.raises(ValueError, match="shingle"):
        simhash_components(no_docs, shingle_words=0)


def test_simhash_dedup_job_matches_brute_force(spark, data_dir, sample_rows):
    expected = brute_force.simhash_groups(sample_rows)
    expected = [row | {"fingerprint": f"{row['fingerprint']:016x}"} for row in expected]
    assert to_multiset(
        to_records(queries.simhash_dedup(spark, data_dir))
    ) == to_multiset(expected)
    assert any(row["doc_id"] != row["component_id"] for row in expected)
