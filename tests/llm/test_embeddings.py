from math import inf, nan, sqrt

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelcast.llm import embeddings, queries
from panelcast.llm.embeddings import LshSearch, embedding_components
from panelcast.runtime import session_settings, create_small_dataframe
from tests.checks import to_records
from tests.llm.brute_force import component_ids
from tests.llm.made_up import to_multiset, with_clashing_columns


def make_embeddings_df(spark, rows):
    records = (dict(zip(("vec_id", "embedding", "label"), row)) for row in rows)
    return create_small_dataframe(
        spark, records, "vec_id bigint, embedding array<double>, label int"
    )


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_pairs_with_cosine(cosine, n_pairs, rng):
    base = normalize_rows(rng.standard_normal((n_pairs, 64)))
    orthogonal = rng.standard_normal((n_pairs, 64))
    orthogonal = normalize_rows(
        orthogonal - base * (orthogonal * base).sum(1, keepdims=True)
    )
    return base, cosine * base + sqrt(1 - cosine**2) * orthogonal


def brute_force_deduplicate(ids, matrix, labels):
    adjacency = (
        normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.93
    ) & np.equal.outer(labels, labels)
    root_ids = component_ids(ids, np.argwhere(adjacency))
    return [
        {
            "vec_id": vec_id,
            "n_links": degree,
            "component_id": root_id,
            "kept": vec_id == root_id,
        }
        for vec_id, degree, root_id in zip(ids, adjacency.sum(1) - 1, root_ids)
    ]


@pytest.mark.parametrize("recall", [0.9, 0.999])
def test_collision_threshold_meets_recall_with_few_false_positives(recall):
    search = LshSearch(recall=recall)
    collision_counts = search.collisions(
        *make_pairs_with_cosine(0.93, 3_000, np.random.default_rng(1))
    )
    is_candidate = collision_counts >= search.min_collisions
    assert is_candidate.diagonal().mean() >= recall and is_candidate.mean() < 0.005


def test_partitioning_label_into_cells_preserves_recall_without_false_positives(spark):
    rng = np.random.default_rng(2)
    matrix = np.concatenate(
        [
            *make_pairs_with_cosine(0.9301, 500, rng),
            *make_pairs_with_cosine(0.9299, 100, rng),
        ]
    )
    df = make_embeddings_df(spark, ((n, vector, 0) for n, vector in enumerate(matrix)))
    actual = (
        embedding_components(df, LshSearch(cell_rows=256)).orderBy("vec_id").collect()
    )
    assert sum(row[1:3] == (1, row.vec_id % 500) for row in actual[:1_000]) >= 990
    assert all(row.n_links == 0 and row.kept for row in actual[1_000:])


def test_tiling_near_duplicate_cluster_counts_each_edge_once(spark):
    rng = np.random.default_rng(3)
    cluster = rng.standard_normal(16) + 0.05 * rng.standard_normal((200, 16))
    matrix = np.concatenate(
        [cluster, cluster[:1].repeat(100, 0), rng.standard_normal((100, 16))]
    )
    ids = rng.permutation(400).tolist()
    labels = [int(n % 10 == 9) for n in range(400)]
    df = make_embeddings_df(spark, zip(ids, matrix, labels))
    result_df = embedding_components(df, LshSearch(cell_rows=64))
    assert to_multiset(to_records(result_df)) == to_multiset(
        brute_force_deduplicate(ids, matrix, labels)
    )


def test_tiles_of_skewed_cell_are_distributed_across_partitions(spark):
    skewed_df = spark.range(400).selectExpr(
        "id AS node", "1L AS n_rows", "0 AS label", "array(1D, id / 1e9) AS embedding"
    )
    shuffle_join_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, shuffle_join_conf):
        edges_df = embeddings._find_edges_in_cells(skewed_df, LshSearch(cell_rows=50))
        partition_counts = [
            n
            for _, n in edges_df.groupBy(F.spark_partition_id())
            .sum("n_links")
            .collect()
        ]
    assert (
        sum(partition_counts) == 400 * 399
        and max(partition_counts) < sum(partition_counts) / 3
    )


def test_handles_edge_case_embeddings(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [inf, 1.0]] * 2
    isolated_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    isolated_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
    ]
    isolated_rows += [
        (23, [1.0, 0.0, 0.0], 1),
        (24, [1.0] * 5_000, 1),
        (None, None, None),
    ]
    connected_rows = [(31, [1.0, 0.0], 1), (31, [1.0, 0.0], 1), (None, [2.0, 0.1], 1)]
    connected_rows += [(30, [1e300, 1e299], 1), (32, [1e-300, 0.0], 1)]

    result_df = embedding_components(
        with_clashing_columns(make_embeddings_df(spark, isolated_rows + connected_rows))
    )
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in isolated_rows]
    expected += [(vec_id, 4, 30, vec_id == 30) for vec_id, *_ in connected_rows]
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        expected, key=repr
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert to_records(embedding_components(make_embeddings_df(spark, []))) == []
    for options in (
        {"min_cosine": 1},
        {"recall": 1},
        {"n_projections": 0},
        {"cell_rows": 10**6},
    ):
        with pytest.raises(ValueError):
            LshSearch(**options)


def test_embedding_dedup_matches_brute_force(spark, data_dir, tmp_path):
    originals = pq.read_table(f"{data_dir}/embeddings.parquet").to_pandas()
    perturbed = originals.embedding.map(lambda vector: vector + np.roll(vector, 1) / 4)
    near_duplicates = originals.assign(
        vec_id=-1 - originals.vec_id, embedding=perturbed
    )[::7]
    table = pd.concat([originals, near_duplicates], ignore_index=True)
    table.to_parquet(tmp_path / "embeddings.parquet")

    matrix = np.stack(table.embedding).astype(float)
    expected = brute_force_deduplicate(list(table.vec_id), matrix, list(table.label))
    assert to_multiset(
        to_records(queries.embedding_dedup(spark, str(tmp_path)))
    ) == to_multiset(expected)
    assert any(row["n_links"] for row in expected)
