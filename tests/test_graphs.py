"""Tests comparing the iterative graph algorithms with pure Python reference implementations."""

import random
from collections import defaultdict

import pytest

from hitloom.operators.graphs import (
    NO_PARENT,
    connected_components,
    page_rank,
    trace_to_roots,
)
from hitloom.queries import shared_sql, traffic
from tests.building import SITE_URL
from tests.comparing import connect, rows_of, fetch_sql_rows

parametrize_sites = pytest.mark.parametrize(
    "site_name", ["small_site", "awkward_site", "empty_site"]
)


def find_connected_components(edges: list[tuple]) -> list[set]:
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    return list(
        {id(component): component for component in component_by_node.values()}.values()
    )


def compute_pagerank(edges: list[tuple], iterations: int) -> dict[str, float]:
    nodes = {node for source, target, _ in edges for node in (source, target)}
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(
            scores[node] for node in nodes - {source for source, _, _ in edges}
        )
        incoming = defaultdict(float)
        for source, target, probability in edges:
            incoming[target] += scores[source] * probability
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (incoming[node] + dangling_mass / len(nodes))
            for node in nodes
        }
    return scores


def test_connected_components_handles_long_chains_and_hubs_in_small_chunks(
    frame, configure, no_broadcasts
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    rng = random.Random(2)
    nodes = [f"n{i}" for i in rng.sample(range(1000), 1000)]
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((nodes[400], node) for node in nodes[401:700]),
    ]
    edges += [tuple(rng.choices(nodes[700:], k=2)) for _ in range(150)] + [
        ("loop", "loop"),
        ("", "é"),
        ("", "é"),
    ]

    nodes_by_component = defaultdict(set)
    for node, component in rows_of(
        connected_components(frame("a string, b string", edges), batches_per_chunk=1)
    ):
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, find_connected_components(edges))
    )


def test_node_ids_differing_only_after_nul_byte_remain_distinct(frame):
    components_df = connected_components(
        frame("a string, b string", [("x\0one", "p"), ("x\0two", "q")])
    )
    assert rows_of(components_df, "count(*)", "count(DISTINCT component)") == [(4, 2)]


@parametrize_sites
def test_visitor_groups(spark, request, site_name):
    site = request.getfixturevalue(site_name)
    client_user_pairs = fetch_sql_rows(
        site, "SELECT DISTINCT client, userid FROM stored_requests"
    )
    expected = []
    for group in find_connected_components(
        [
            (client, client if userid == "-" else (userid,))
            for client, userid in client_user_pairs
        ]
    ):
        clients = [member for member in group if isinstance(member, str)]
        expected += [
            (client, min(clients), len(clients), len(group) - len(clients))
            for client in clients
        ]
    assert rows_of(traffic.visitor_groups(spark, site)) == sorted(expected)


def test_page_rank_handles_dangling_nodes_self_loops_and_nodes_without_inlinks(frame):
    edges = [
        ("", "a", 0.25),
        ("", "end", 0.75),
        ("a", "a", 0.5),
        ("a", "", 0.5),
        ("start", "a", 1.0),
    ]
    scores_df = page_rank(
        frame("source string, target string, probability double", edges), iterations=3
    )
    assert dict(rows_of(scores_df)) == pytest.approx(
        compute_pagerank(edges, 3), rel=1e-12
    )


@parametrize_sites
def test_path_rank(spark, request, site_name):
    site = request.getfixturevalue(site_name)
    edges = fetch_sql_rows(
        site,
        f"SELECT from_path, to_path, probability FROM ({traffic.PATH_TRANSITIONS_SQL})",
    )
    assert dict(rows_of(traffic.path_rank(spark, site))) == pytest.approx(
        compute_pagerank(edges, 20), rel=1e-10
    )


def test_trace_to_roots_follows_chains_across_chunks(frame, no_broadcasts):
    rng = random.Random(4)
    parents = [
        NO_PARENT,
        *range(199),
        *(rng.choice([NO_PARENT, 7, 7, rng.randrange(i)]) for i in range(200, 400)),
    ]
    expected = []
    for position, parent in enumerate(parents):
        root, depth = (
            (2**60 - position, -1) if parent == NO_PARENT else expected[parent][1:]
        )
        expected.append((position, root, depth + 1))
    rows = [
        (2**60 - position, position, parent) for position, parent in enumerate(parents)
    ]
    traced_df = trace_to_roots(
        frame("seq long, position long, parent long", rows), chunk_size=16
    )
    assert rows_of(traced_df, "position", "root_seq", "depth") == expected


@parametrize_sites
def test_referer_chains(spark, request, site_name):
    site = request.getfixturevalue(site_name)
    steps = connect(site).sql(
        f"SELECT client, client_session_no, seq, request, referer FROM {shared_sql.session_steps('stored_requests')}"
        " ORDER BY step_no"
    )
    last_visit, expected = {}, []
    for client, session, seq, target, referer in steps.fetchall():
        parent = last_visit.get((client, session, referer))
        expected.append(
            (seq, parent[0], parent[2], parent[3] + 1)
            if parent
            else (seq, None, seq, 0)
        )
        last_visit[client, session, SITE_URL + target] = expected[-1]
    assert rows_of(traffic.referer_chains(spark, site)) == sorted(expected)
