"""Compare radius joins with brute-force results, using cell limits low enough to subdivide dense cells."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql.functions import col, expr

from ingestlib.operators import spatial
from ingestlib.operators.spatial import top_k_within_radius, sum_within_radius
from ingestlib.workspace import create_small_df
from tests.compare import rows

CENTRES = [(52.5, 13.4)] * 3 + [(-16.8, 180.0), (89.999, 0.0)]
PROBES_SCHEMA = "probe bigint, latitude double, longitude double, radius double, by_distance boolean"
POINTS_SCHEMA = "point bigint, latitude double, longitude double, stars bigint"


def generate_locations(rng: random.Random, count: int) -> list[tuple]:
    """Generate locations near a city, the antimeridian and the pole, plus duplicate and invalid coordinates."""
    locations = []
    for latitude, longitude in rng.choices(CENTRES, k=count):
        locations.append(
            (
                min(latitude + rng.gauss(0, 0.01), 90),
                (longitude + rng.gauss(0, 0.01) + 180) % 360 - 180,
            )
        )
    return [
        *locations,
        *[(52.5, 13.4)] * (count // 10),
        (None, 13.4),
        (91.0, 0.0),
        (math.nan, 0.0),
    ]


def haversine_m(origin: tuple, destination: tuple) -> float:
    if not all(
        coords[0] is not None and abs(coords[0]) <= 90
        for coords in (origin, destination)
    ):
        return math.inf
    lat1, lon1, lat2, lon2 = map(math.radians, (*origin, *destination))
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term), 1))
    )


@pytest.fixture(scope="module")
def world() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(1)
    radii = [0.0, 300.0, 2000.0, 3e7, -1.0]
    probes = [
        (index, *coords, rng.choice(radii), index % 2 == 0)
        for index, coords in enumerate(generate_locations(rng, 60))
    ]
    return probes, [
        (index, *coords, rng.randrange(4))
        for index, coords in enumerate(generate_locations(rng, 400))
    ]


@pytest.mark.parametrize("points_per_cell", [8, 10_000])
def test_top_k_within_radius_matches_brute_force(spark, world, points_per_cell):
    probes, points = world
    expected = []
    for probe, *probe_coords, radius, by_distance in probes:
        candidates = [
            (haversine_m(probe_coords, coords), stars, point)
            for point, *coords, stars in points
            if stars != probe % 4
        ]
        ranked = sorted(
            (distance if by_distance else -stars, point)
            for distance, stars, point in candidates
            if distance <= radius
        )
        expected += [
            (probe, rank, point) for rank, (_, point) in enumerate(ranked[:5], 1)
        ]
    result_df = top_k_within_radius(
        create_small_df(spark, probes, PROBES_SCHEMA),
        create_small_df(spark, points, POINTS_SCHEMA),
        probe_id="probe",
        point_id="point",
        radius_m=col("radius"),
        most=5,
        priority=-col("stars"),
        by_distance=col("by_distance"),
        kind="stars",
        accepts=expr("stars <> probe % 4"),
        points_per_cell=points_per_cell,
    )
    pole_point_ids = {point for point, latitude, *_ in points if latitude == 90}

    def mask_pole_ties(ranking: list[tuple]) -> list[tuple]:
        return [
            (probe, rank, "pole" if point in pole_point_ids else point)
            for probe, rank, point in ranking
        ]

    assert mask_pole_ties(rows(result_df, "probe", "rank", "point")) == mask_pole_ties(
        expected
    )


@pytest.mark.parametrize("points_per_cell", [8, 10_000])
def test_sum_within_radius_matches_brute_force(spark, world, points_per_cell):
    probes, points = world
    expected = []
    for probe, *probe_coords, radius, _ in probes:
        if nearby_stars := [
            stars
            for _, *coords, stars in points
            if haversine_m(probe_coords, coords) <= radius
        ]:
            expected.append(
                (
                    probe,
                    len(nearby_stars),
                    sum(nearby_stars),
                    sum(stars > probe % 4 for stars in nearby_stars),
                )
            )
    result_df = sum_within_radius(
        create_small_df(spark, probes, PROBES_SCHEMA).withColumn(
            "own_stars", expr("probe % 4")
        ),
        create_small_df(spark, points, POINTS_SCHEMA),
        probe_id="probe",
        radius_m=col("radius"),
        sums={"points": "1L", "all_stars": "stars"},
        above=("stars", "own_stars"),
        points_per_cell=points_per_cell,
    )
    assert rows(result_df, "probe", "points", "all_stars", "count_above") == expected


def town(spark, num_points: int, seed: int):
    """Generate points in 80 categories, uniformly distributed over an area about 4 km across."""
    coord_exprs = (
        f"52.5 + 0.036 * rand({seed}) AS latitude",
        f"13.4 + 0.06 * rand({seed + 99}) AS longitude",
    )
    return spark.range(num_points).selectExpr(
        "id AS point", *coord_exprs, "id % 80 AS kind", "xxhash64(id) AS stars"
    )


@pytest.fixture
def pairs_formed(monkeypatch) -> list[int]:
    """Record the row count of each join between probes and cell contents."""
    counts, original_pairs = [], spatial._pairs

    def record_pair_count(*args):
        counts.append(original_pairs(*args).count())
        return original_pairs(*args)

    monkeypatch.setattr(spatial, "_pairs", record_pair_count)
    return counts


def test_candidate_pairs_stay_bounded_as_density_grows(spark, pairs_formed):
    probes_df = town(spark, 20, 7).selectExpr("point AS probe", "latitude", "longitude")
    ranking_options = {
        "most": 60,
        "priority": col("stars"),
        "by_distance": expr("probe % 2 = 0"),
    }
    for num_points in (2000, 8000):
        filters = {"kind": "kind", "accepts": expr("kind <> probe"), "radius_m": 5000}
        top_k_within_radius(
            probes_df,
            town(spark, num_points, 1),
            probe_id="probe",
            point_id="point",
            **ranking_options,
            **filters,
        )
    assert max(pairs_formed) < 20 * 400


def test_sum_within_radius_joins_only_points_near_boundary(spark, pairs_formed):
    probes_df = town(spark, 20, 7).selectExpr("point AS probe", "latitude", "longitude")
    result_df = sum_within_radius(
        probes_df,
        town(spark, 100_000, 1),
        probe_id="probe",
        radius_m=1500,
        sums={"points": "1L"},
    )
    assert sum(pairs_formed) < rows(result_df, "sum(points)")[0][0] / 20
