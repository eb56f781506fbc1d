"""Test graph algorithms against in-memory reference implementations."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest

from eventlens.definitions import load_sql_definition
from eventlens.operators.graph import (
    find_connected_components,
    find_nearest_sources,
    page_rank,
)
from eventlens.plans import risk, urls
from tests.support import make_df, collect_sorted, run_sql

MEMBERSHIP_SCHEMA = "member BIGINT, hub STRING"


@pytest.fixture(params=["awkward_data", "sample_data"])
def data(request):
    return request.getfixturevalue(request.param)


def search(memberships, sources):
    """Map each reachable member to ``(hops, nearest source)`` using BFS, breaking ties by lowest source ID."""
    hubs_by_member = defaultdict(set)
    members_by_hub = defaultdict(set)
    for member, hub in memberships:
        hubs_by_member[member].add(hub)
        members_by_hub[hub].add(member)
    visited = {source: (0, source) for source in sources}
    queue = sorted(visited)
    for member in queue:
        hops, source = visited[member]
        for hub in hubs_by_member[member]:
            unvisited = members_by_hub.pop(hub, set()) - visited.keys()
            visited |= dict.fromkeys(unvisited, (hops + 1, source))
            queue += unvisited
    return visited


def reference_components(memberships):
    rows, unvisited = [], {member for member, _ in memberships}
    while unvisited:
        component = search(memberships, [min(unvisited)]).keys()
        hubs = {hub for member, hub in memberships if member in component}
        rows += [
            (member, min(unvisited), len(component), len(hubs)) for member in component
        ]
        unvisited -= component
    return sorted(rows)


def reference_pagerank(nodes, links):
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for origin, target, weight in links:
        weights[node_index[origin], node_index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damped_transitions.T,
                np.full(len(nodes), 0.15 / len(nodes)),
            ),
        )
    )


def make_chain_memberships(members):
    return [
        (member, f"{a}-{b}") for a, b in zip(members, members[1:]) for member in (a, b)
    ]


def addresses(data, event_type):
    predicate = (
        f"event_type = '{event_type}' AND user_id IS NOT NULL AND ip IS NOT NULL"
    )
    return run_sql(data, f"SELECT user_id, ip FROM login_events WHERE {predicate}")


def test_connected_components_of_chain_star_and_isolated_member(spark):
    memberships = (
        make_chain_memberships(range(300))
        + [(-member, "gateway") for member in range(1, 200)] * 2
        + [(999, "a"), (999, "b")]
    )

    assert collect_sorted(
        find_connected_components(make_df(spark, memberships, MEMBERSHIP_SCHEMA))
    ) == reference_components(memberships)


def test_attack_rings_match_reference(spark, data):
    assert collect_sorted(risk.login_attack_rings(spark, data)) == reference_components(
        addresses(data, "fail")
    )


def test_nearest_source_breaks_ties_by_lowest_id(spark):
    rng = random.Random(2)
    memberships = make_chain_memberships(range(100, 111)) + [
        (rng.randrange(40), str(rng.randrange(40))) for _ in range(70)
    ]
    sources = [110, 100, 100, 3, 20, 555]

    result_df = find_nearest_sources(
        make_df(spark, memberships, MEMBERSHIP_SCHEMA),
        make_df(spark, list(zip(sources)), "member BIGINT"),
    )

    assert collect_sorted(result_df) == sorted(
        (member, *rest) for member, rest in search(memberships, sources).items()
    )
    assert (105, 5, 100) in collect_sorted(result_df)


def test_nearest_sources_with_deep_chain_and_high_degree_hub(spark, capsys):
    gateway_df = spark.range(1, 200_000).selectExpr(
        "-id AS member", "explode(array('gateway', 'own' || id)) AS hub"
    )
    memberships_df = make_df(
        spark, [*make_chain_memberships(range(16)), (0, "gateway")], MEMBERSHIP_SCHEMA
    ).union(gateway_df)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(scratch_dir.glob("*unvisited*/*"))

    result_df = find_nearest_sources(
        memberships_df, make_df(spark, [(0,)], "member BIGINT")
    )

    assert collect_sorted(result_df.groupBy("hops").count()) == [
        (hops, 200_000 if hops == 1 else 1) for hops in range(16)
    ]
    result_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    (last_hop_path,) = set(scratch_dir.glob("*unvisited*/*")) - existing_paths
    assert spark.read.parquet(str(last_hop_path)).count() == 0


def test_blacklist_neighbour_hops_match_reference(spark, data):
    blacklisted_users = [
        row[0] for row in run_sql(data, load_sql_definition("stream_blacklist_table"))
    ]
    expected = search(addresses(data, "success"), blacklisted_users)

    result_df = risk.blacklist_neighbour_hops(spark, data)

    assert collect_sorted(result_df) == sorted(
        (user, *rest) for user, rest in expected.items()
    )


@pytest.mark.parametrize(
    "links",
    [[], [("a", "b", 1), ("b", "a", 1), ("c", "a", 3), ("c", "d", 1)]],
    ids=["no links", "trap and dead end"],
)
def test_page_rank_handles_dangling_nodes_and_cycles(spark, links):
    nodes_df = make_df(spark, list(zip("abcde")), "node STRING")

    scores_df = page_rank(
        nodes_df,
        make_df(spark, links, "origin STRING, target STRING, weight BIGINT"),
        0.85,
        1e-6,
    )

    assert dict(collect_sorted(scores_df)) == pytest.approx(
        reference_pagerank("abcde", links), abs=1e-5
    )


def test_page_navigation_rank_matches_reference(spark, data):
    visits_sql = """(FROM web_requests WHERE method = 'GET' AND ip IS NOT NULL AND ts IS NOT NULL
        AND NOT starts_with(url, '/static/'))"""
    pages = [row[0] for row in run_sql(data, f"SELECT DISTINCT url FROM {visits_sql}")]
    transitions = run_sql(
        data,
        f"""SELECT url, target, count(*)
        FROM (SELECT url, lead(url) OVER w AS target, lead(ts) OVER w - ts AS gap FROM {visits_sql}
              WINDOW w AS (PARTITION BY ip ORDER BY ts, seq))
        WHERE url <> target AND gap < 1800 GROUP BY ALL""",
    )

    scores = dict(collect_sorted(urls.page_navigation_rank(spark, data)))

    assert scores == pytest.approx(reference_pagerank(pages, transitions), abs=1e-9)
    assert sum(scores.values()) == pytest.approx(1, abs=1e-12)
