"""Test spatial searches against brute-force all-pairs results on edge-case station networks."""

import math
import random
from collections import Counter

import pytest

from isohyet.plans.spatial import station_thinning
from isohyet.plans.sql import prepend_shared_ctes
from isohyet.spatial import nearest
from isohyet.spatial.closest import closest_pairs
from isohyet.spatial.groups import station_site_groups
from isohyet.spatial.radius import station_pairs_within_radius
from isohyet.spatial.thinning import thin_stations
from tests.builders import make_df, collect_sorted_rows, make_sites_df
from tests.comparison import run_sql


def haversine_distance_mm(position_a, position_b):
    (lat1, lon1), (lat2, lon2) = map(math.radians, position_a), map(
        math.radians, position_b
    )
    haversine = math.sin((lat2 - lat1) / 2) ** 2
    haversine += math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return round(2 * 6_371_000_000 * math.asin(math.sqrt(min(haversine, 1))))


def assign_station_ids(positions, rng=None):
    positions = list(positions)
    if rng:
        rng.shuffle(positions)
    return {f"XXT{index:08d}": position for index, position in enumerate(positions)}


@pytest.fixture(scope="module")
def network():
    """Return scattered, clustered, colocated, equidistant, polar and date-line station positions."""
    rng = random.Random(5)
    uniform, gauss = rng.uniform, rng.gauss
    positions = [(uniform(-90, 90), uniform(-180, 180)) for _ in range(80)]
    positions += [(gauss(48, 0.01), gauss(11, 0.02)) for _ in range(300)]
    positions += [(48.0, 11.0)] * 40
    positions += [
        (row * 0.008, column * 0.008) for row in range(-3, 4) for column in range(-3, 4)
    ]
    positions += [(min(90, gauss(90, 0.03)), uniform(-180, 180)) for _ in range(40)]
    positions += [(gauss(-17, 0.02), (gauss(0, 0.05) % 360) - 180) for _ in range(40)]
    return assign_station_ids(positions, rng)


@pytest.fixture(scope="module")
def apart(network):
    return {
        a: {b: haversine_distance_mm(network[a], network[b]) for b in network if b != a}
        for a in network
    }


@pytest.mark.parametrize("radius_m", [0, 900, 3_000_000, 25_000_000])
def test_pairs_within_radius(spark, network, apart, radius_m):
    result_df = station_pairs_within_radius(make_sites_df(spark, network), radius_m)
    expected = [
        (a, b)
        for a in apart
        for b in apart[a]
        if a < b and apart[a][b] <= radius_m * 1000
    ]
    assert collect_sorted_rows(result_df, "station_a", "station_b") == expected


@pytest.mark.parametrize(
    ("top", "exclude_colocated"), [(1, True), (400, True), (30, False)]
)
def test_closest_pairs(spark, network, apart, top, exclude_colocated):
    result_df = closest_pairs(
        make_sites_df(spark, network), top, None, exclude_colocated
    )
    pairs = sorted((apart[a][b], a, b) for a in apart for b in apart[a] if a < b)
    expected = [
        (a, b) for distance, a, b in pairs if distance or not exclude_colocated
    ][:top]
    assert [
        row[1:]
        for row in collect_sorted_rows(result_df, "place", "station_a", "station_b")
    ] == expected


def test_nearest_stations(spark, network, apart):
    result_df = nearest.nearest_stations(make_sites_df(spark, network), k=5)
    expected = [
        (a, rank, b)
        for a in network
        for rank, b in enumerate(sorted(apart[a], key=apart[a].get)[:5], start=1)
    ]
    assert (
        collect_sorted_rows(result_df, "station_id", "place", "neighbour_id")
        == expected
    )


def test_nearest_stations_returns_all_neighbours_when_fewer_than_k(spark):
    antipodes_df = make_sites_df(spark, {"A": (10, 20), "B": (-10, -160)})
    result_df = nearest.nearest_stations(antipodes_df, k=5)
    assert collect_sorted_rows(result_df, "station_id", "neighbour_id") == [
        ("A", "B"),
        ("B", "A"),
    ]


def test_subdividing_dense_cubes_preserves_nearest_neighbours(spark, monkeypatch):
    rng = random.Random(8)
    targets = assign_station_ids(
        (rng.gauss(48, 0.05), rng.gauss(11, 0.05)) for _ in range(400)
    )
    queries = assign_station_ids(
        (rng.gauss(47, 0.3), rng.gauss(12, 0.3)) for _ in range(150)
    )
    subdivide_calls = []
    original_subdivide = nearest._smaller_cubes
    monkeypatch.setattr(
        nearest,
        "_smaller_cubes",
        lambda *args: subdivide_calls.append(args) or original_subdivide(*args),
    )

    result_df = nearest.nearest_targets(
        make_sites_df(spark, queries),
        make_sites_df(spark, targets),
        k=3,
        crowded_targets=4,
    )

    def find_three_nearest(position):
        return sorted(
            targets,
            key=lambda target_id: haversine_distance_mm(position, targets[target_id]),
        )[:3]

    expected = [
        (*position, n + 1, target_id)
        for position in queries.values()
        for n, target_id in enumerate(find_three_nearest(position))
    ]
    assert collect_sorted_rows(result_df.drop("distance_m")) == sorted(expected)
    assert len(subdivide_calls) >= 2


def reference_connected_components(positions, max_distance_mm=1_000_000):
    component_by_site = {}
    for root in sorted(positions):
        frontier = [] if root in component_by_site else [root]
        component_by_site.setdefault(root, root)
        while frontier:
            position = positions[frontier.pop()]
            for candidate in positions.keys() - component_by_site.keys():
                if (
                    haversine_distance_mm(position, positions[candidate])
                    <= max_distance_mm
                ):
                    component_by_site[candidate] = root
                    frontier.append(candidate)
    sizes = Counter(component_by_site.values())
    return sorted(
        (site, component, sizes[component])
        for site, component in component_by_site.items()
    )


def test_site_groups(spark, network):
    assert collect_sorted_rows(
        station_site_groups(make_sites_df(spark, network))
    ) == reference_connected_components(network)


def test_long_chain_forms_single_group_across_tiles(spark):
    date_line_positions = ((60.0, (340 + n * 0.017) % 360 - 180) for n in range(3000))
    chain = assign_station_ids(date_line_positions, random.Random(1))
    groups_df = station_site_groups(make_sites_df(spark, chain), first_tile_bits=3)
    assert collect_sorted_rows(groups_df.drop("station_id").distinct()) == [
        (min(chain), 3000)
    ]


def test_dense_cells_are_connected_via_boundary_points(spark):
    rng = random.Random(2)
    cluster_origins = [(rng.uniform(0, 0.09), rng.uniform(0, 0.09)) for _ in range(60)]
    positions = assign_station_ids(
        (latitude + rng.uniform(0, 0.002), longitude + rng.uniform(0, 0.002))
        for latitude, longitude in cluster_origins * 8
    )
    result_df = station_site_groups(make_sites_df(spark, positions), crowded_spots=0)
    assert collect_sorted_rows(result_df) == reference_connected_components(positions)


def reference_spatial_thinning(positions, years_by_site, spacing_mm):
    selected_sites, rows = [], []
    for site in sorted(positions, key=lambda site: (-years_by_site.get(site, 0), site)):
        nearby_sites = (
            selected
            for selected in selected_sites
            if haversine_distance_mm(positions[selected], positions[site]) <= spacing_mm
        )
        representative = next(nearby_sites, site)
        if representative == site:
            selected_sites.append(site)
        rows.append(
            (site, years_by_site.get(site, 0), representative == site, representative)
        )
    return sorted(rows)


@pytest.mark.parametrize(
    ("spacing_m", "sites_per_tile"), [(900, 1000), (900, 40), (300_000, 15)]
)
def test_thinning(spark, network, spacing_m, sites_per_tile):
    rng = random.Random(4)
    years_by_site = {
        site: rng.randrange(1, 6) for site in network if rng.random() < 0.7
    }
    spans = [(site, 2001, 2000 + n) for site, n in years_by_site.items()]
    inventory_df = make_df(
        spark, spans, "station_id string, first_year int, last_year int"
    )
    thinned_df = thin_stations(
        make_sites_df(spark, network), inventory_df, spacing_m, sites_per_tile
    )
    assert collect_sorted_rows(thinned_df) == reference_spatial_thinning(
        network, years_by_site, spacing_m * 1000
    )


def test_thinning_resolves_dependency_chain_across_tiles(spark):
    chain = assign_station_ids((10.0, n * 0.9 - 150) for n in range(330))
    inventory_df = make_df(
        spark, [], "station_id string, first_year int, last_year int"
    )
    thinned_df = thin_stations(
        make_sites_df(spark, chain), inventory_df, 150_000, sites_per_tile=200
    )
    assert collect_sorted_rows(thinned_df) == reference_spatial_thinning(
        chain, {}, 150_000_000
    )


def test_thinning_report(spark, any_tables):
    ranking_sql = """
        SELECT station_id, s.latitude, s.longitude,
               greatest(max(last_year) - min(first_year) + 1, 0) AS years
        FROM sites s LEFT JOIN inventory USING (station_id) GROUP BY ALL
    """
    rows = run_sql(prepend_shared_ctes(ranking_sql), any_tables).to_pylist()
    positions = {row["station_id"]: (row["latitude"], row["longitude"]) for row in rows}
    years_by_site = {row["station_id"]: row["years"] for row in rows}
    expected = reference_spatial_thinning(positions, years_by_site, 10_000_000)
    assert collect_sorted_rows(station_thinning(spark, any_tables)) == expected
