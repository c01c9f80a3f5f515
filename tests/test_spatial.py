import random
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id

from airstrata import schemas
from airstrata.analytics.coverage import cluster_into_sites, select_k_centre_places
from airstrata.analytics.maps import interpolate_sensor_days, detect_regional_events
from airstrata.functions.geo import GreatCircle, PlanarDegrees
from airstrata.operators import nearest
from airstrata.operators.components import connected_components
from airstrata.operators.nearest import NearestNeighbourSearch
from airstrata.quality.neighbours import find_nearest_neighbours
from tests.brute_force import components, great_circle_km
from tests.building import at, make_df, mart, make_mart_row, tuples

POINTS_SCHEMA = {"sensor_index": "bigint", **schemas.POSITION}
TARGETS_SCHEMA = {"target": "bigint", "lat": "double", "lon": "double", "day": "int"}


def generate_edge_case_positions(seed, count):
    """Generate (id, lat, lon) rows: a dense cluster, duplicates, both sides of the antimeridian, a pole and sparse areas."""
    rng = random.Random(seed)
    samplers = [
        lambda: (rng.gauss(48, 0.02), rng.gauss(11, 0.02)),
        lambda: (rng.gauss(48, 0.5), rng.gauss(11, 0.5)),
        lambda: (48.0, 11.0),
        lambda: (rng.gauss(0, 0.1), rng.choice([-1, 1]) * (180 - rng.random() / 10)),
        lambda: (90 - rng.random() / 10, rng.uniform(-180, 180)),
        lambda: (rng.uniform(-90, 90), rng.uniform(-180, 180)),
    ]
    return [
        (point_id, *rng.choice(samplers)())
        for point_id in rng.sample(range(10**4), count)
    ]


def test_planar_nearest_neighbour_matches_brute_force(spark):
    targets = [
        *generate_edge_case_positions(1, 600),
        (20001, -60.0, 1.0),
        (20000, -60.0, -1.0),
    ]
    points = [
        *generate_edge_case_positions(2, 200),
        (20000, -60.0, 0.0),
        (20001, 90.0, 180.0),
        (20002, -90.0, -180.0),
    ]
    search = NearestNeighbourSearch(
        make_df(spark, TARGETS_SCHEMA, targets),
        "target",
        PlanarDegrees(),
        cell_capacity=8,
    )
    expected = [
        (
            point,
            min(
                ((lat - latitude) ** 2 + (lon - longitude) ** 2, target)
                for target, lat, lon in targets
            )[1],
        )
        for point, latitude, longitude in sorted(points)
    ]
    assert (
        tuples(
            search.join(make_df(spark, POINTS_SCHEMA, points), "sensor_index"),
            "sensor_index",
            "target",
        )
        == expected
    )


@pytest.mark.usefixtures("many_partitions")
def test_skewed_cell_is_spread_across_partitions(spark, monkeypatch):
    rng = random.Random(5)
    original_join = nearest._join_by_cell
    max_partition_shares = []
    targets = [
        (target_id, rng.uniform(-90, 90), rng.uniform(-180, 180))
        for target_id in range(200)
    ]
    points = [
        (point_id, *((48.0, 11.0) if point_id % 3 == 0 else rng.choice(targets)[1:]))
        for point_id in range(9000)
    ]

    def join_and_record_skew(*args):
        joined_df = original_join(*args)
        hot_cell_counts_df = joined_df.groupBy(spark_partition_id()).agg(
            count_if(col("latitude") == 48.0).alias("rows")
        )
        max_partition_shares.append(
            hot_cell_counts_df.agg(F.max("rows") / F.sum("rows")).first()[0]
        )
        return joined_df

    monkeypatch.setattr(nearest, "_join_by_cell", join_and_record_skew)
    search = NearestNeighbourSearch(
        make_df(spark, TARGETS_SCHEMA, targets), "target", PlanarDegrees()
    )
    result_df = search.join(make_df(spark, POINTS_SCHEMA, points), "sensor_index")
    distances = ((np.array(points)[:, None, 1:] - np.array(targets)[:, 1:]) ** 2).sum(
        axis=2
    )
    assert tuples(result_df, "sensor_index", "target") == list(
        enumerate(distances.argmin(axis=1))
    )
    assert max(max_partition_shares) < 0.5


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("within", [None, 30.0])
def test_great_circle_knn_per_group_matches_brute_force(spark, within):
    targets = [
        (*target, target[0] % 2) for target in generate_edge_case_positions(3, 400)
    ]
    points = generate_edge_case_positions(4, 100)
    search = NearestNeighbourSearch(
        make_df(spark, TARGETS_SCHEMA, targets),
        "target",
        GreatCircle(),
        3,
        within,
        ["day"],
        cell_capacity=16,
    )
    expected = []
    for point, *position in sorted(points):
        for day in (0, 1):
            ranked = sorted(
                (great_circle_km(*position, lat, lon), target)
                for target, lat, lon, target_day in targets
                if target_day == day
            )
            in_range = [
                target
                for distance, target in ranked[:3]
                if within is None or distance <= within
            ]
            expected += [
                (point, day, rank, target) for rank, target in enumerate(in_range, 1)
            ]
    result_df = search.join(make_df(spark, POINTS_SCHEMA, points), "sensor_index")
    assert tuples(result_df, "sensor_index", "day", "rank", "target") == expected


@pytest.mark.parametrize("reporting", [(1.0, 0.6, 0.1), (1.0,), ()])
def test_interpolation_matches_brute_force_at_any_reporting_rate(spark, reporting):
    rng = random.Random(9)
    sensors = generate_edge_case_positions(9, 300)
    places = generate_edge_case_positions(10, 60)
    rate_by_day = {
        date(2026, 7, day_of_month): rate
        for day_of_month, rate in enumerate(reporting, 1)
    }
    sensor_days = [
        (*sensor, day, 2, rng.randint(0, 900))
        for day in rate_by_day
        for sensor in sensors
        if rng.random() < rate_by_day[day]
    ]
    expected = []
    for place, *position in sorted(places):
        for day in rate_by_day:
            ranked = sorted(
                (great_circle_km(*position, *row[1:3]), row[0], row[5] / 2)
                for row in sensor_days
                if row[3] == day
            )
            if in_range := [row for row in ranked[:3] if row[0] <= 50]:
                distances, _, means = np.array(in_range).T
                estimate = np.average(means, weights=np.maximum(distances, 1) ** -2)
                expected.append((place, day, len(in_range), pytest.approx(estimate)))
    schema = "sensor_index long, lat double, lon double, utc_date date, mart_rows long, aqi_sum long"
    sensor_days = spark.createDataFrame(sensor_days, schema)
    result_df = interpolate_sensor_days(
        sensor_days,
        make_df(spark, {"place_id": "bigint", **schemas.POSITION}, places),
        3,
        50.0,
    )
    assert (
        tuples(result_df, "place_id", "utc_date", "sensors_used", "aqi_estimate")
        == expected
    )


def test_colocated_sensors_are_each_others_neighbours(spark):
    positions_df = make_df(
        spark,
        POINTS_SCHEMA,
        [*((sensor, 5.0, 5.0) for sensor in range(1, 7)), (7, 6.0, 5.0)],
    )
    neighbours = defaultdict(list)
    for sensor, _, neighbour in tuples(
        find_nearest_neighbours(positions_df, 3, 25.0),
        "sensor_index",
        "neighbour_rank",
        "neighbour_index",
    ):
        neighbours[sensor].append(neighbour)
    assert neighbours == {
        1: [2, 3, 4],
        2: [1, 3, 4],
        3: [1, 2, 4],
        4: [1, 2, 3],
        5: [1, 2, 3],
        6: [1, 2, 3],
    }


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(900)] + [
        (1000, node) for node in range(1001, 1200)
    ]
    edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)] + [
        (1, 0),
        (7, 7),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in tuples(
        connected_components(make_df(spark, {"a": "bigint", "b": "bigint"}, edges))
    ):
        nodes_by_component[component].add(node)
    assert set(map(frozenset, nodes_by_component.values())) == components(
        {node for edge in edges for node in edge}, edges
    )


def test_site_clusters_match_connected_components_of_nearby_pairs(spark):
    rng = random.Random(6)
    antimeridian_chain = [(0.0, 179.995 + step * 0.0008) for step in range(12)]
    dense_cluster = [
        (rng.gauss(48, 0.00005), rng.gauss(11, 0.00005)) for _ in range(200)
    ]
    sparse_cluster = [(rng.gauss(48, 0.004), rng.gauss(11, 0.004)) for _ in range(120)]
    positions = [
        *((lat, (lon + 180) % 360 - 180) for lat, lon in antimeridian_chain),
        *dense_cluster,
        *sparse_cluster,
        *[(-5.0, 5.0)] * 3,
        (89.0, 0.0),
    ]
    sensors = dict(zip(rng.sample(range(10**4), len(positions)), positions))
    edges = [
        (a, b)
        for a, b in combinations(sensors, 2)
        if great_circle_km(*sensors[a], *sensors[b]) <= 0.1
    ]
    expected = sorted(
        (sensor, min(site), len(site))
        for site in components(sensors, edges)
        for sensor in site
    )
    locations_df = make_df(
        spark,
        POINTS_SCHEMA,
        [(sensor, *position) for sensor, position in sensors.items()],
    )
    assert tuples(cluster_into_sites(locations_df)) == expected


@pytest.mark.parametrize("shortlist", [4, 1000])
def test_k_centre_selection_matches_brute_force(spark, shortlist):
    places = sorted(generate_edge_case_positions(7, 300))
    sensors = generate_edge_case_positions(8, 12)
    ids, lat, lon = map(np.array, zip(*places))
    min_distances = np.min(
        [great_circle_km(lat, lon, *position) for _, *position in sensors], axis=0
    )
    expected = []
    for pick_no in range(1, 11):
        farthest_idx = int(np.argmax(min_distances))
        expected.append(
            (pick_no, ids[farthest_idx], pytest.approx(min_distances[farthest_idx]))
        )
        min_distances = np.minimum(
            min_distances,
            great_circle_km(lat, lon, lat[farthest_idx], lon[farthest_idx]),
        )
    selected_df = select_k_centre_places(
        make_df(spark, schemas.PLACES, places),
        make_df(spark, POINTS_SCHEMA, sensors),
        10,
        shortlist,
    )
    assert tuples(selected_df, "pick_no", "place_id", "gap_km") == expected


def test_k_centre_selection_stops_when_candidates_are_exhausted(spark):
    places_df = make_df(
        spark, schemas.PLACES, [(9, 1.0, 1.0, "Twin"), (8, 1.0, 1.0, None)]
    )
    assert tuples(
        select_k_centre_places(places_df, make_df(spark, POINTS_SCHEMA, [])),
        "pick_no",
        "place_id",
        "city",
        "gap_km",
    ) == [
        (1, 8, None, float("inf")),
        (2, 9, "Twin", 0.0),
    ]


def test_regional_event_connects_diagonal_cells_but_not_across_gap_or_antimeridian(
    spark,
):
    # Columns: sensor, window, latitude, longitude, AQI.
    rows = [
        *(
            (1, 0, 0.5, 0.5, 300),
            (2, 0, 0.6, 0.6, 10),
            (3, 1, -0.5, 1.5, 101),
            (1, 2, 0.5, 0.5, 120),
        ),
        *(
            (1, 3, 0.5, 0.5, 100),
            (1, 4, 0.5, 0.5, 150),
            (4, 0, 9.0, 179.9, 200),
            (5, 0, 9.0, -179.9, 200),
        ),
    ]
    mart_df = mart(
        spark,
        [
            make_mart_row(*row[:2], latitude=row[2], longitude=row[3], aqi=row[4])
            for row in rows
        ],
    )
    assert tuples(detect_regional_events(mart_df)) == [
        (at(0), 0, 0, at(90), 3, 2, 3, 300),
        (at(0), 9, -180, at(30), 1, 1, 1, 200),
        (at(0), 9, 179, at(30), 1, 1, 1, 200),
        (at(120), 0, 0, at(150), 1, 1, 1, 150),
    ]
