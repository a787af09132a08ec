"""Tests for the graph algorithms, using both broadcast and shuffle joins."""

from itertools import pairwise
from random import Random

import numpy as np
import pytest

from tests.building import make_df, collect_sorted
from tests.comparing import run_sql
from wakeline.operators.graphs import connected_components, page_rank, shortest_paths
from wakeline.queries import sql
from wakeline.queries.traffic import port_importance


@pytest.fixture(params=["broadcast", "shuffled"])
def either_way(request):
    if request.param == "shuffled":
        request.getfixturevalue("nothing_is_small")


def stationary_distribution(edges, damping):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[nodes.index(source), nodes.index(target)] += weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def test_connected_components_on_chain_and_star_graphs(spark, either_way):
    chain = Random(1).sample(range(-500, 500), 150)
    spokes = range(1_000, 1_100)
    edges = [
        *pairwise(chain),
        *((2**60 + 1, spoke) for spoke in spokes),
        (chain[1], chain[0]),
        (900, 900),
    ]
    result = connected_components(make_df(spark, edges, "source bigint, target bigint"))
    expected = dict.fromkeys(chain, min(chain)) | dict.fromkeys(
        [2**60 + 1, *spokes], 1_000
    )
    assert collect_sorted(result) == sorted(expected.items())


def test_page_rank_handles_dangling_node(spark, either_way):
    edges = [(1, 2, 3), (1, 3, 1), (2, 1, 1), (4, 1, 2)]
    edges_df = make_df(spark, edges, "source bigint, target bigint, weight bigint")
    scores = dict(page_rank(edges_df).collect())
    assert scores == pytest.approx(stationary_distribution(edges, 0.85), abs=1e-10)


def test_shortest_paths_prefer_fewer_hops_at_equal_cost(spark, either_way):
    edges = [
        (1, 2, 5),
        (2, 3, 5),
        (1, 3, 10),
        (3, 4, 1),
        (1, 4, 99),
        (4, 3, 2),
        (7, 8, 1),
    ]
    edges_df = make_df(spark, edges, "source bigint, target bigint, cost bigint")
    assert collect_sorted(shortest_paths(edges_df)) == [
        (1, 2, 5, 1),
        (1, 3, 10, 1),
        (1, 4, 11, 2),
        (2, 3, 5, 1),
        (2, 4, 6, 2),
        (3, 4, 1, 1),
        (4, 3, 2, 1),
        (7, 8, 1, 1),
    ]


def test_port_importance_matches_stationary_distribution(spark, folder):
    passages = run_sql(
        sql.build_standalone_statement("SELECT from_port, to_port FROM passages"),
        folder,
    )
    origins, destinations = passages.to_pydict().values()
    scores = stationary_distribution(
        [(a, b, 1) for a, b in zip(origins, destinations)], 0.85
    )
    assert collect_sorted(port_importance(spark, folder)) == [
        (
            port,
            origins.count(port),
            destinations.count(port),
            pytest.approx(score, abs=1e-10),
        )
        for port, score in scores.items()
    ]
