"""Compare spatial and graph operators with brute-force reference implementations."""

import math
import random
from collections import defaultdict

import pytest

from tallyline.functions.geo import SPHERE_RADIUS
from tallyline.operators.areas import reverse_geocode
from tallyline.operators.graph import find_ancestors, connected_components
from tallyline.operators.linkage import cluster_by_distance
from tallyline.operators.neighbours import nearest_neighbours
from tests.support import assert_rows, make_df, collect_rows

POINT_SCHEMA = "id bigint, latitude double, longitude double"
BOX_SCHEMA = "area_id bigint, west double, south double, east double, north double"


def make_edge_case_points():
    """Return points covering mixed cluster densities, duplicates, the antimeridian and a pole."""
    rng = random.Random(2)

    def make_cluster(size, latitude, longitude, spread):
        offsets = [[rng.uniform(-1, 1) * spread for _ in "ab"] for _ in range(size)]
        return [
            (latitude + dlat, (longitude + dlon + 180) % 360 - 180)
            for dlat, dlon in offsets
        ]

    points = (
        make_cluster(120, 10, 20, 1.2)
        + make_cluster(60, 10.1, 20.1, 0.01)
        + make_cluster(30, 10.1, 20.1, 1e-6)
    )
    points += make_cluster(40, -30, 180, 0.5) + [(10.3, 20.3)] * 25 + [(50.0, 50.0)]
    points += [(rng.uniform(89.7, 90), rng.uniform(-180, 180)) for _ in range(20)]
    rng.shuffle(points)
    return [(point_id, *point) for point_id, point in enumerate(points)]


def distance(a, b):
    dlat = math.radians(b[1] - a[1])
    dlon = math.radians(b[2] - a[2])
    cos_lat_product = math.cos(math.radians(a[1])) * math.cos(math.radians(b[1]))
    haversine = math.sin(dlat / 2) ** 2 + cos_lat_product * math.sin(dlon / 2) ** 2
    return 2 * SPHERE_RADIUS * math.asin(math.sqrt(haversine))


def collect_groups(node_labels):
    nodes_by_label = defaultdict(set)
    for node, label in node_labels:
        nodes_by_label[label].add(node)
    return {frozenset(group) for group in nodes_by_label.values()}


def reference_connected_components(edges):
    components = set()
    for edge in edges:
        overlapping = {component for component in components if component & set(edge)}
        components = (components - overlapping) | {frozenset(edge).union(*overlapping)}
    return components


def test_nearest_neighbours(spark, at_any_scale):
    points = make_edge_case_points()
    expected = []
    for point in points:
        neighbours = sorted(
            (distance(point, other), other[0]) for other in points if other != point
        )
        expected += [
            (point[0], rank, other_id, dist)
            for rank, (dist, other_id) in enumerate(neighbours[:3], 1)
            if dist <= 25_000
        ]
    assert_rows(
        nearest_neighbours(make_df(spark, POINT_SCHEMA, points), "id", 3, 25_000),
        expected,
    )


@pytest.mark.parametrize("witnesses", [1, 16])
def test_distance_clusters_are_independent_of_witness_count(spark, witnesses):
    points = make_edge_case_points()
    edges = [
        (a[0], b[0])
        for a in points
        for b in points
        if a <= b and distance(a, b) <= 25_000
    ]
    clustered_df = cluster_by_distance(
        make_df(spark, POINT_SCHEMA, points), 25_000, witnesses
    )
    assert collect_groups(
        collect_rows(clustered_df.select("id", "cluster"))
    ) == reference_connected_components(edges)


def test_spatial_operators_handle_empty_input(spark):
    empty_df = make_df(spark, POINT_SCHEMA, [])
    assert nearest_neighbours(empty_df, "id", 3, 25_000).isEmpty()
    assert cluster_by_distance(empty_df, 25_000).isEmpty()
    unmatched_df = reverse_geocode(
        make_df(spark, POINT_SCHEMA, [(1, 2.0, 3.0)]), make_df(spark, BOX_SCHEMA, [])
    )
    assert collect_rows(unmatched_df.select("id", "area_id")) == [(1, None)]


def test_reverse_geocode_selects_smallest_containing_box(spark, at_any_scale):
    rng = random.Random(3)
    squares = [
        (rng.uniform(18, 21), rng.uniform(8, 11), 3 ** -rng.uniform(0, 4))
        for _ in range(80)
    ]
    boxes = [(west, south, west + side, south + side) for west, south, side in squares]
    boxes += boxes[:10] + [
        (179.8, -31.0, -179.8, -29.0),
        (170.0, -40.0, 169.0, -29.9),
        (20.3, 10.3, 20.3, 10.3),
        (-999.0, 89.8, 999.0, 999.0),
        (49.0, 51.0, 51.0, 49.0),
        (49.0, 49.0, None, 51.0),
        (49.0, 49.0, math.inf, 51.0),
        (49.0, 49.0, 51.0, math.nan),
    ]
    points = make_edge_case_points() + [
        (900, None, 20.0),
        (901, 95.0, 0.0),
        (902, -31.0, 180.0),
    ]

    def find_smallest_box_id(latitude, longitude):
        matches = []
        for area_id, (west, south, east, north) in enumerate(boxes[:-3]):
            crosses_antimeridian = west > east
            in_lon_range = (
                west <= longitude or longitude <= east
                if crosses_antimeridian
                else west <= longitude <= east
            )
            if (
                latitude is not None
                and latitude <= 90
                and south <= latitude <= north
                and in_lon_range
            ):
                matches.append(
                    (
                        (north - south) * (east - west + 360 * crosses_antimeridian),
                        area_id,
                    )
                )
        return min(matches, default=(None, None))[1]

    gazetteer_df = make_df(
        spark, BOX_SCHEMA, [(area_id, *box) for area_id, box in enumerate(boxes)]
    )
    geocoded_df = reverse_geocode(
        make_df(spark, POINT_SCHEMA, points), gazetteer_df
    ).select("id", "area_id")
    assert_rows(
        geocoded_df,
        [(point_id, find_smallest_box_id(*point)) for point_id, *point in points],
    )


def test_connected_components_of_chain_star_and_cycle(spark, at_any_scale):
    edges = [(n, n + 1) for n in range(40)] + [(999, n) for n in range(100, 130)]
    edges += [(200, 201), (201, 202), (202, 200), (200, 201), (2**62 + 1, 2**62 + 2)]
    node_labels = collect_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    )
    assert collect_groups(node_labels) == reference_connected_components(edges)
    assert len(node_labels) == len({node for edge in edges for node in edge})


def test_find_ancestors_stops_at_cycles_and_unknown_parents(spark):
    parents = {n: n + 1 for n in range(11)} | {
        11: 777,
        20: 21,
        21: 22,
        22: 21,
        30: 30,
        40: None,
    }
    expected = []
    for start in (0, 9, 20, 30, 40):
        node, seen = start, set()
        while node in parents and node not in seen:
            seen.add(node)
            node = parents[node]
        expected += [(start, ancestor) for ancestor in seen]
    start_nodes_df = make_df(spark, "node bigint", {(start,) for start, _ in expected})
    assert_rows(
        find_ancestors(
            start_nodes_df, make_df(spark, "n bigint, p bigint", parents.items())
        ),
        expected,
    )
