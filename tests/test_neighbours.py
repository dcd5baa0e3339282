"""Test spherical nearest-neighbour search against brute-force results and known distances."""

from math import pi

import numpy as np
from pytest import approx

from tests.support.rows import jan, make_place_stats_row

KM_PER_DEGREE = 6371 * pi / 180


def make_place_rows(*locations: tuple) -> list[dict]:
    """Build one place row per (country, latitude, longitude) tuple, using its index as the state."""
    return [
        make_place_stats_row(
            jan(1), 0, country=country, state=f"{n:03}", latitude=lat, longitude=lon
        )
        for n, (country, lat, lon) in enumerate(locations)
    ]


def extract_classifications(rows: list[tuple]) -> list[tuple]:
    return [row[4:] for row in sorted(rows, key=lambda row: row[1])]


def test_matches_brute_force_for_dense_clusters_and_isolated_points(answer):
    rng = np.random.default_rng(0)
    clusters = [rng.normal((45, 9), stddev, (80, 2)) for stddev in (1e-5, 0.01, 3)]
    coordinates = (
        np.vstack([*clusters, rng.uniform((-90, -180), (90, 180), (60, 2))])
        .astype("float32")
        .astype(float)
    )
    countries = rng.choice(["RA", "NA", "QN", "Atlantis"], len(coordinates))
    lat, lon = np.radians(coordinates).T[:, :, None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    distances_km = 2 * 6371 * np.arcsin(np.sqrt(haversine))
    distances_km[np.eye(len(distances_km), dtype=bool) | (countries == "Atlantis")] = (
        np.inf
    )

    actual = extract_classifications(
        answer(
            "place_neighbour_check",
            place_stats=make_place_rows(
                *zip(countries.tolist(), *coordinates.T.tolist())
            ),
        )
    )
    expected = [
        (min(countries[row <= row.min() + 1e-6]), approx(row.min(), abs=1e-9))
        for row in distances_km
    ]
    assert [row[:2] for row in actual] == expected


def test_handles_coincident_points_poles_ties_and_antimeridian(answer):
    expected = {
        ("NA", 90.0, 10.0): ("RA", 0, "differs"),
        ("RA", 90.0, -70.0): ("NA", 0, "differs"),
        ("Atlantis", 90.0, 5.0): ("NA", 0, "uncoded"),
        ("QN", 0.0, 179.5): ("QN", approx(KM_PER_DEGREE), "agrees"),
        ("QN", -0.0, -179.5): ("QN", approx(KM_PER_DEGREE), "agrees"),
        ("TL", 0.0, 19.0): ("NA", approx(KM_PER_DEGREE), "differs"),
        ("NA", 0.0, 20.0): ("RA", approx(KM_PER_DEGREE), "differs"),
        ("RA", 0.0, 21.0): ("NA", approx(KM_PER_DEGREE), "differs"),
        ("RA", 1e-30, 1e-30): ("TL", 0, "differs"),
        ("TL", 2e-30, 1e-30): ("RA", 0, "differs"),
    }
    rows = (
        make_place_rows(
            *expected, ("RA", 0.0, 0.0), ("RA", 91.0, 0.0), ("RA", None, 1.0)
        )
        * 2
    )
    assert extract_classifications(
        answer("place_neighbour_check", place_stats=rows)
    ) == list(expected.values())


def test_only_place_with_country_code_has_no_neighbour_and_is_found_from_antipode(
    answer,
):
    actual = extract_classifications(
        answer(
            "place_neighbour_check",
            place_stats=make_place_rows(("RA", 10.0, 20.0), ("null", -10.0, -160.0)),
        )
    )
    assert actual == [
        (None, None, "alone"),
        ("RA", approx(180 * KM_PER_DEGREE, abs=1e-6), "uncoded"),
    ]
    assert answer("place_neighbour_check") == []
