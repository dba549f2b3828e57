"""Compare rain system detection with a brute-force pairwise search."""

import math
import random
from collections import defaultdict

import pytest

from tests.support import at, city, fact, create_df, values
from vanehouse.operators.components import connected_components
from vanehouse.operators.proximity import find_neighbouring_cells, with_cell
from vanehouse.operators.rain import find_rain_systems


def haversine_km(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, point) for point in (a, b))
    lon_term = math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    return (
        2 * 6371 * math.asin(math.sqrt(math.sin((lat_a - lat_b) / 2) ** 2 + lon_term))
    )


def random_coordinates(rng, count, latitude, longitude, max_offset):
    return [
        tuple(
            round(centre + rng.uniform(-max_offset, max_offset), 5)
            for centre in (latitude, longitude)
        )
        for _ in range(count)
    ]


def reference_components(nodes, is_adjacent):
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbours = {other for other in unvisited if is_adjacent(node, other)}
            unvisited -= neighbours
            component.extend(neighbours)
        yield sorted(component)


def test_systems_match_brute_force_in_dense_areas_near_pole_and_across_antimeridian(
    spark,
):
    rng = random.Random(2)
    points = (
        random_coordinates(rng, 120, 45, 1, 1.2)
        + random_coordinates(rng, 100, 45, 1, 0.02)
        + [(44.0, 0.0)] * 40
    )
    points += [(89.92, lon) for lon in (-170, -50, 70)] + [
        (5, 179.9),
        (5, -179.9),
        (5, -179.6),
    ]
    rainy_city_days = [
        (day, n) for n in range(len(points)) for day in range(4) if rng.random() < 0.4
    ]

    def is_adjacent(a, b):
        if a[0] == b[0]:
            return haversine_km(points[a[1]], points[b[1]]) <= 25
        return a[1] == b[1] and abs(a[0] - b[0]) == 1

    expected = [
        (
            n,
            at(24 * day).date(),
            at(24 * component[0][0]).date(),
            component[0][1],
            len(component),
        )
        for component in reference_components(rainy_city_days, is_adjacent)
        for day, n in component
    ]
    cities = [
        city(n, f"c{n}", str(lat), str(lon)) for n, (lat, lon) in enumerate(points)
    ]
    facts = [
        fact(row_id, n, 24 * day, precipitation=5)
        for row_id, (day, n) in enumerate(rainy_city_days)
    ]
    systems_df = find_rain_systems(
        create_df(spark, "facts", facts), create_df(spark, "cities", cities)
    )
    assert values(systems_df, *systems_df.drop("precipitation_sum").columns) == sorted(
        expected
    )


@pytest.mark.parametrize("points_per_box", [2, 1000])
def test_neighbouring_cells_match_brute_force_when_dense_cells_are_split(
    spark, points_per_box
):
    rng = random.Random(4)
    points = [
        p
        for n in range(8)
        for p in random_coordinates(rng, 25, 45 + 0.275 * n, 1, 0.03)
    ]
    points_df = spark.createDataFrame(points, "latitude double, longitude double")
    gridded_df = with_cell(points_df.selectExpr("*", "0 AS day"), 25.0)
    cell_by_point = {
        (row.latitude, row.longitude): row.cell for row in gridded_df.collect()
    }
    expected = {
        (cell_by_point[a], cell_by_point[b])
        for a in points
        for b in points
        if cell_by_point[a] < cell_by_point[b] and haversine_km(a, b) <= 25
    }
    neighbours_df = find_neighbouring_cells(gridded_df, "day", points_per_box)
    assert set(values(neighbours_df, "cell", "other_cell")) == expected


@pytest.mark.parametrize("links_per_batch", [3, 10_000])
def test_long_chains_and_large_stars_are_single_components(
    spark, settings, links_per_batch
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    chain = [(n, n + 1) for n in range(3000)]
    star = [(5000, n) for n in range(5001, 6000)]
    edges_df = spark.createDataFrame(
        [*chain, *star, (7, 6), (9000, 9000)], ["node", "neighbour"]
    )
    nodes_by_component = defaultdict(list)
    for node, component in values(connected_components(edges_df), "node", "component"):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(3001)),
        list(range(5000, 6000)),
        [9000],
    ]
