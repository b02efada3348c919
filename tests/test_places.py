"""Near places against the distance of every pair, poles and date line included."""

import random
from math import acos, cos, radians, sin

from tessera.operators.places import near_pairs


def plain_km(a, b):
    (lat1, lon1), (lat2, lon2) = ([radians(x) for x in p] for p in (a, b))
    return 6371 * acos(max(-1, min(1, sin(lat1) * sin(lat2) + cos(lat1) * cos(lat2) * cos(lon2 - lon1))))


def test_near_pairs_equal_all_distances(spark):
    pick = random.Random(6)
    centres = [(89.9, 0), (-90, 10), (0, 180), (45, -179.9), (51.5, 0), (0, 0)]
    made = [(lat + pick.gauss(0, 1), lon + pick.gauss(0, 2 if abs(lat) < 80 else 90)) for lat, lon in centres for _ in range(40)]
    rows = [(i, max(-90.0, min(90.0, lat)), (lon + 180) % 360 - 180) for i, (lat, lon) in enumerate(made)]
    rows += [(900, 0.0, 180.0), (901, 0.0, -180.0)]
    odd = [(902, None, 1.0), (903, 91.0, 0.0), (904, 0.0, 200.0), (905, float("nan"), 0.0)]
    got = {(a, b) for a, b, _ in near_pairs(spark.createDataFrame(rows + odd, "id long, lat double, lon double"), 100).collect()}
    assert got == {(a, b) for a, *p in rows for b, *q in rows if a != b and plain_km(p, q) <= 100}
    assert (900, 901) in got
