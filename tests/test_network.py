"""Tests for the graph jobs, checked against brute-force reference results."""

import math
import random
from itertools import combinations, pairwise
from unittest.mock import Mock

import pytest
from girowatch.graph import network
from girowatch.graph.components import find_linked_groups, find_rings
from girowatch.graph.rank import compute_pagerank
from girowatch.graph.similarity import find_similar_payers
from tests import brute_force
from tests.support import (
    assert_rows,
    timestamp_at,
    create_transfers_df,
    assign_log_offsets,
    rows,
    select,
    make_transfer,
    write_bank_tables,
)

EDGES_SQL = "SELECT debtor, credit FROM described WHERE debtor <> credit"
VERDICTS_JOIN_SQL = "LEFT JOIN verdicts USING (log_offset, log_partition)"


def make_transfer_chain(names, amount: float = 20000.0, start: float = 0) -> list[dict]:
    """Build a transfer from each client to the next, at one-minute intervals."""
    return [
        make_transfer(*edge, amount, start + 60 * step)
        for step, edge in enumerate(pairwise(names))
    ]


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory) -> str:
    """Write a graph with connected cycles, a path between cycles, a hub, and edge-case names, amounts and labels."""
    records = (
        make_transfer_chain("abca")
        + make_transfer_chain("cdefd", start=120)
        + make_transfer_chain("fghih")
        + make_transfer_chain(["😀", "￮", "", "😀"], math.inf)
    )
    records += (
        make_transfer_chain("xyx", math.nan)
        + make_transfer_chain("zz")
        + make_transfer_chain("bc") * 2
    )
    records += make_transfer_chain("epq", 1000.0, 900) + make_transfer_chain(
        "qr", 999.99, 2000
    )
    records += [
        make_transfer(f"payer {index}", "Hub", 16000.0) for index in range(12)
    ] + make_transfer_chain(["Hub", "e"], 5.0)
    labels = [
        (0, True, 1),
        (0, None, 2),
        (1, True, 1),
        (1, False, 2),
        (11, True, 1),
        (30, False, 1),
        (30, True, 1),
    ]
    reviews = [
        {
            "log_offset": offset,
            "log_partition": 0,
            "is_fraud": is_fraud,
            "reviewed_at": timestamp_at(second),
        }
        for offset, is_fraud, second in labels
    ]
    return write_bank_tables(
        tmp_path_factory.mktemp("tangled"),
        transfer_log=assign_log_offsets(records),
        transfer_reviews=reviews,
    )


@pytest.fixture(params=["sample", "tangled"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_long_chain_forms_one_connected_component(spark):
    names = random.Random(1).sample([f"client {index:03}" for index in range(200)], 200)
    components = find_linked_groups(
        spark.createDataFrame(list(pairwise(names)), "src string, dst string")
    )
    assert_rows(components, [(name, "client 000", 200) for name in names])


def test_long_cycle_is_found_in_far_fewer_iterations_than_nodes(spark, monkeypatch):
    store_spy = Mock(wraps=network.store)
    monkeypatch.setattr(network, "store", store_spy)
    monkeypatch.setattr(network, "_SMALL_STATE_ROWS", 0)
    names = [f"client {index:03}" for index in range(300)]
    rings = find_rings(
        spark.createDataFrame(
            list(pairwise([*names, names[0]])), "src string, dst string"
        )
    )
    assert_rows(rings, [(name, "client 000", 300) for name in names])
    assert store_spy.call_count < 30


def test_relay_nodes_for_high_degree_payer_preserve_pagerank(spark):
    payments = [
        ("Employer", f"worker {index}", 100.0 + index) for index in range(9)
    ] + [("worker 1", "Shop", 5.0)]
    ranks = compute_pagerank(
        create_transfers_df(spark, [make_transfer(*payment) for payment in payments]),
        payees_per_relay=2,
    )
    assert dict(rows(ranks)) == pytest.approx(
        brute_force.page_rank(payments), rel=0.001
    )


def test_node_ids_are_unique_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(network, "HASH_BITS", 2)
    edges = list(pairwise("abcdefghijklmnop"))
    graph = network.assign_node_ids(
        spark.createDataFrame(edges, "src string, dst string")
    )
    names_by_id = {node_id: name for name, node_id in rows(graph.clients)}
    assert (
        sorted(
            (names_by_id[src], names_by_id[dst])
            for src, dst in rows(graph.edges.select("src", "dst"))
        )
        == edges
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_payers_match_brute_force_jaccard(spark, threshold):
    rng = random.Random(4)
    payees = {
        f"payer {n:02}": {"Shop", *rng.sample("abcdefghijklmn", rng.randint(4, 9))}
        for n in range(50)
    }
    payees["twin"] = payees["payer 00"]
    similarity = {
        (a, b): len(payees[a] & payees[b]) / len(payees[a] | payees[b])
        for a, b in combinations(payees, 2)
    }
    transfers = create_transfers_df(
        spark,
        [
            make_transfer(payer, payee)
            for payer, payee_set in payees.items()
            for payee in payee_set
        ],
    )
    expected = [
        (*pair, value) for pair, value in similarity.items() if value >= threshold
    ]
    assert_rows(find_similar_payers(transfers, threshold).drop("shared"), expected)
