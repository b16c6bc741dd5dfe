"""Test graph algorithms against brute-force references and graphs with known structure."""

import random
from collections import Counter

import pytest

from gatebook.analyses.network import VisitNetwork
from gatebook.operators.graph.components import connected_components
from gatebook.schema import RAW_RECORD_SCHEMA
from gatebook.sources.tables import visit_log
from tests.builders import make_df
from tests.comparison import (
    assert_same_rows,
    find_connected_components,
    grouped,
    collect_rows,
)


def make_network(spark, bookings):
    rows = [
        {"last_name": visitor, "visitee_last_name": visitee}
        for visitor, visitee in bookings
    ]
    return VisitNetwork(make_df(spark, RAW_RECORD_SCHEMA, rows))


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(2000)]
    edges += [(5000, leaf) for leaf in range(5001, 8000)]
    edges += [tuple(rng.sample(range(-900, 0), 2)) for _ in range(400)]
    duplicates_and_self_loop = [*edges[:9], (9999, 9999)]
    components_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges + duplicates_and_self_loop)
    )
    nodes_by_component = grouped(
        collect_rows(components_df.select("component", "node"))
    )
    assert set(
        map(frozenset, nodes_by_component.values())
    ) == find_connected_components(edges)


@pytest.fixture(scope="module")
def bookings():
    rng = random.Random(6)
    return [
        (f"G{rng.randrange(60)}", f"H{int(rng.expovariate(0.4))}") for _ in range(120)
    ]


@pytest.fixture(scope="module")
def random_network(spark, bookings):
    return make_network(spark, bookings)


@pytest.mark.parametrize("iterations", [0, 1, 5])
def test_influence_matches_reference_pagerank(random_network, bookings, iterations):
    edge_weights = Counter(bookings) + Counter(booking[::-1] for booking in bookings)
    weighted_degree = Counter(person for booking in bookings for person in booking)
    scores = dict.fromkeys(weighted_degree, 1 / len(weighted_degree))
    for _ in range(iterations):
        previous_scores = scores
        scores = dict.fromkeys(weighted_degree, 0.3 / len(weighted_degree))
        for (src, dst), weight in edge_weights.items():
            scores[dst] += 0.7 * previous_scores[src] * weight / weighted_degree[src]
    result = random_network.influence(iterations, damping=0.7)
    assert_same_rows(result.select("last_name", "score"), scores.items())


def test_degrees_from_uses_shortest_path_in_ring(spark):
    ring_edges = [
        (f"G{n}", f"H{(n + step) % 15}") for n in range(15) for step in (0, 1)
    ]
    degrees_df = make_network(
        spark, [*ring_edges, ("STRANGER", "ELSEWHERE")]
    ).degrees_from("H0")
    expected = [(f"G{n}", min(n + 1, 15 - n)) for n in range(15)]
    assert_same_rows(
        degrees_df.select("last_name", "degree"), [*expected, ("STRANGER", None)]
    )


@pytest.mark.usefixtures("as_at_scale")
def test_communities_recover_planted_departments_despite_hub_node(spark):
    rng, bookings = random.Random(8), []
    for department in "ABCDEF":
        for guest in range(40):
            hosts = [f"{department}-host{rng.randrange(5)}" for _ in range(6)]
            bookings += [
                (f"{department}-guest{guest}", host) for host in [*hosts, "T-desk"]
            ]
    bookings += [(f"T-tourist{n}", "T-desk") for n in range(700)]
    members = make_network(spark, bookings).communities().collect()

    departments = grouped((row.lead_last_name, row.last_name[0]) for row in members)
    assert sorted(map(set, departments.values()), key=min) == [
        {letter} for letter in "ABCDEFT"
    ]
    for row in members:
        assert (row.visitors, row.visitees) == (
            (700, 1) if row.last_name[0] == "T" else (40, 5)
        )
        if "guest" in row.last_name:
            assert row.inside_share == pytest.approx(6 / 7)


def test_communities_do_not_depend_on_partitioning(
    spark, bookings, random_network, configure
):
    expected = collect_rows(random_network.communities())
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert_same_rows(make_network(spark, bookings[::-1]).communities(), expected)


def test_communities_split_giant_component_with_high_modularity(spark, data_root):
    log_df = visit_log(spark, str(data_root / "sf0.01"))
    members = collect_rows(VisitNetwork(log_df).communities())
    community_by_node = {row[:4]: row[4:6] for row in members}
    assert len(community_by_node) == len(members)

    name_cols = (
        "first_name",
        "middle_initial",
        "last_name",
        "visitee_first_name",
        "visitee_last_name",
    )
    edges = [
        (
            community_by_node["visitor", *row[:3]],
            community_by_node["visitee", row[3], None, row[4]],
        )
        for row in collect_rows(
            log_df.dropna(subset=["last_name", "visitee_last_name"]).select(*name_cols)
        )
    ]
    out_degree = Counter(src for src, _ in edges)
    in_degree = Counter(dst for _, dst in edges)
    internal_share = sum(src == dst for src, dst in edges) / len(edges)
    expected_share = (
        sum(out_degree[name] * in_degree[name] for name in out_degree) / len(edges) ** 2
    )
    assert internal_share - expected_share > 0.79
    assert max(in_degree.values()) < 0.2 * len(edges)
