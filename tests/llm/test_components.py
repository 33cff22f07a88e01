import random
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.llm.components import find_local_roots, with_component_ids
from panelcast.runtime import create_small_dataframe
from tests.llm.brute_force import component_ids

NODES = st.integers(0, 29)


@settings(deadline=None, database=None, derandomize=True)
@given(edges=st.lists(st.tuples(NODES, NODES), max_size=40))
def test_find_local_roots_returns_min_node_per_component(edges):
    left, right = np.array(edges, np.int64).reshape(-1, 2).T
    assert find_local_roots(30, left, right).tolist() == component_ids(range(30), edges)


def test_assigns_min_component_id_to_chain_star_and_isolated_nodes(spark):
    rng = random.Random(1)
    ids = rng.sample(range(10_000), 700)
    chain = rng.sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((650, node) for node in range(400, 650)),
        (660, 660),
    ] * 2
    node_rows = (
        {"node": node, "first_id": first_id} for node, first_id in enumerate(ids)
    )
    edge_rows = ({"node": node, "other": neighbor} for node, neighbor in edges)
    result_df = with_component_ids(
        create_small_dataframe(spark, node_rows, "node bigint, first_id bigint"),
        create_small_dataframe(spark, edge_rows, "node bigint, other bigint"),
    )
    assert [row.component_id for row in sorted(result_df.collect())] == component_ids(
        ids, edges
    )
