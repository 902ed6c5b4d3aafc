from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from tests.builders import (
    DEFAULT_MMSI,
    make_cleaned_df,
    make_df,
    report,
    reference_great_circle_km,
    make_tracks_df,
    values,
)
from tests.comparison import connect_duckdb
from wakeline.operators.graphs import connected_components, nearest_sources, page_rank
from wakeline.operators.identity import identity_conflicts, identity_groups
from wakeline.operators.proximity import anchorage_clusters, find_encounters
from wakeline.queries.places import harbour_rank
from wakeline.queries.statements import build_statement
from wakeline.sources.dataset import read_table

EDGES_SCHEMA = "src long, dst long"


def compute_hop_counts(source: int, edges: list[tuple[int, int]]) -> dict[int, int]:
    hops, queue = {source: 0}, [source]
    for node in queue:
        for neighbour in {b for a, b in edges if a == node} | {
            a for a, b in edges if b == node
        }:
            if neighbour not in hops:
                hops[neighbour] = hops[node] + 1
                queue.append(neighbour)
    return hops


@pytest.mark.parametrize("chunk_edges", [5, 1_000_000])
def test_connected_components_handles_chains_stars_and_isolated_nodes(
    spark, chunk_edges
):
    rng = Random(1)
    chain_edges = list(pairwise(rng.sample(range(-50, 50), 100)))
    star_edges = [(500, leaf) for leaf in range(400, 480)]
    random_edges = [
        (rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(60)
    ]
    edges = [*chain_edges, *star_edges, *star_edges, *random_edges, (999, 999)]
    reachable = {
        node: compute_hop_counts(node, edges)
        for node in {endpoint for edge in edges for endpoint in edge}
    }
    components = connected_components(make_df(spark, edges, EDGES_SCHEMA), chunk_edges)
    assert values(components, "node", "component", "component_size") == sorted(
        (n, min(r), len(r)) for n, r in reachable.items()
    )


def test_nearest_sources_match_bfs_from_each_source(spark):
    rng = Random(2)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(70)]
    sources = [3, 17, 17, 40, 999]
    candidates = sorted(
        (node, hops, source)
        for source in sources
        for node, hops in compute_hop_counts(source, edges).items()
    )
    expected = sorted(
        {candidate[0]: candidate for candidate in reversed(candidates)}.values()
    )
    actual = nearest_sources(
        make_df(spark, edges, EDGES_SCHEMA),
        make_df(spark, [(node,) for node in sources], "node long"),
    )
    assert values(actual, "node", "hop_count", "source") == expected


def solve_page_rank(
    node_count: int, weights: dict[tuple[int, int], int], damping: float = 0.85
) -> np.ndarray:
    transitions = np.zeros((node_count, node_count))
    for edge, weight in weights.items():
        transitions[edge] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(node_count) - damping * transitions.T,
        np.full(node_count, (1 - damping) / node_count),
    )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_harbour_rank_matches_page_rank_of_harbour_flows(request, spark, data):
    data_dir = request.getfixturevalue(data)
    harbours = harbour_rank(spark, data_dir).orderBy("harbour_id").toPandas()
    index_by_id = {harbour_id: i for i, harbour_id in enumerate(harbours.harbour_id)}
    flows = connect_duckdb(data_dir).sql(build_statement("harbour_flows")).fetchall()
    weights = {
        (index_by_id[origin], index_by_id[destination]): passages
        for origin, destination, passages, *_ in flows
    }
    assert len(harbours) == read_table(spark, data_dir, "harbours").count()
    assert list(harbours.score) == pytest.approx(
        solve_page_rank(len(harbours), weights), rel=1e-9
    )
    assert list(harbours.arrival_count) == [
        sum(flow[2] for flow in flows if flow[1] == destination)
        for destination in index_by_id
    ]


@pytest.mark.parametrize(("chunk_edges", "damping"), [(1_000_000, 0.85), (12, 0.2)])
def test_page_rank_converges_to_fixed_point(spark, chunk_edges, damping):
    rng, node_count = Random(3), 12
    weights = {
        (rng.randrange(8), rng.randrange(10)): rng.randint(1, 9) for _ in range(25)
    }
    expected = solve_page_rank(node_count, weights, damping)
    edges = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        f"{EDGES_SCHEMA}, weight long",
    )
    scores = page_rank(
        spark.range(node_count).toDF("node"), edges, damping, chunk_edges=chunk_edges
    )
    assert values(scores, "score", by="node") == pytest.approx(expected, rel=1e-9)


@pytest.mark.parametrize("crowd", [3, 256])
def test_encounters_match_brute_force_at_pole_and_across_antimeridian(spark, crowd):
    rng, positions = Random(4), []
    for _ in range(40):
        positions += [
            (90 - rng.uniform(0, 0.008), rng.uniform(-180, 180)),
            (
                60 + rng.uniform(0, 0.01),
                (rng.uniform(179.99, 180.01) + 180) % 360 - 180,
            ),
            (rng.uniform(-0.005, 0.005), rng.uniform(0.001, 0.02)),
        ]
    positions = [
        (round(lat, 6), round(lon, 6)) for lat, lon in positions + positions[:3]
    ]
    tracks = make_tracks_df(
        spark,
        [
            report(mmsi=DEFAULT_MMSI + i, lat=lat, lon=lon)
            for i, (lat, lon) in enumerate(positions)
        ],
    )
    pairs = combinations(enumerate(positions), 2)
    expected = [
        (DEFAULT_MMSI + i, DEFAULT_MMSI + j, 1)
        for (i, a), (j, b) in pairs
        if reference_great_circle_km(*a, *b) <= 0.5
    ]
    assert (
        values(find_encounters(tracks, crowd=crowd), "mmsi_a", "mmsi_b", "slot_count")
        == expected
    )


def test_anchorage_cluster_spans_antimeridian(spark):
    positions = [(1.005, 179.995), (1.015, 180.0), (1.035, -179.995)] * 2 + [
        (1.025, -179.995)
    ]
    reports = [
        report(s, mmsi=DEFAULT_MMSI + i, lat=lat, lon=lon)
        for i, (lat, lon) in enumerate(positions)
        for s in (0, 600)
    ]
    clusters = anchorage_clusters(make_tracks_df(spark, reports))
    assert values(clusters, *clusters.columns) == [
        (100, 17999, 2, 100, 17999, 2),
        (101, -18000, 2, 100, 17999, 2),
        (103, -18000, 2, 103, -18000, 1),
    ]


def test_identity_groups_link_transitively_and_ignore_placeholders(spark):
    identifiers = [("IMO1111111", "A"), ("IMO1111111", "B"), ("IMO2222222", " b")]
    identifiers += [("IMO0000000", "IMO1111111"), ("IMO0000000", None)]
    reports = [
        report(mmsi=DEFAULT_MMSI + i, imo=imo, callsign=callsign)
        for i, (imo, callsign) in enumerate(identifiers)
    ]
    groups = identity_groups(make_cleaned_df(spark, reports))
    assert values(groups, "group_id", "group_size", by="mmsi") == [
        *[(DEFAULT_MMSI, 3)] * 3,
        (DEFAULT_MMSI + 3, 1),
        (DEFAULT_MMSI + 4, 1),
    ]


def test_identity_conflicts_flag_shared_mmsi_but_not_isolated_position_outliers(
    any_spark,
):
    longitudes = {
        DEFAULT_MMSI: [20.0, 60.0] * 2,
        DEFAULT_MMSI + 1: [20.0, 20.0, 20.92, 20.92] * 2,
        DEFAULT_MMSI + 2: [20.0, 60.0, -30.0, 100.0],
        DEFAULT_MMSI + 3: [20.0, 20.0, 60.0, 20.0],
        DEFAULT_MMSI
        + 4: [-50.0, 20.0, 60.0, 20.0, -30.0, -30.0, 20.0, 100.0, 100.0, 20.0],
    }
    reports = [
        report(600 * n, mmsi=mmsi, lon=lon)
        for mmsi, lons in longitudes.items()
        for n, lon in enumerate(lons)
    ]
    conflicts = identity_conflicts(make_cleaned_df(any_spark, reports * 2))
    assert values(conflicts, "mmsi", "conflict_jumps") == [
        (DEFAULT_MMSI, 3),
        (DEFAULT_MMSI + 1, 3),
        (DEFAULT_MMSI + 2, 3),
    ]
    assert values(conflicts, "mean_jump_km")[0] == pytest.approx(100, abs=1)
