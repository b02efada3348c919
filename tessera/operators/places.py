"""Places on the globe that lie near each other.

Latitude and longitude become points in space and these fall into cubes as
wide as the distance asked for.  Near points lie in the same or in adjoining
cubes, at the poles and across the date line as well as anywhere else, so one
equi-join on the cube finds all candidates.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km along the surface between places in degrees, exact for near ones too."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    share = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(share, F.lit(1.0))))


def near_pairs(places: DataFrame, km: float, key: str = "id", lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Ordered pairs of different places at most ``km`` apart: ``<key>, near, km``.

    Places without a latitude from -90 to 90 and a longitude from -180 to 180 take no part.
    """
    flat, turn = F.radians(lat), F.radians(lon)
    point = F.cos(flat) * F.cos(turn), F.cos(flat) * F.sin(turn), F.sin(flat)
    on_earth = places.where(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180))
    cubes = [F.floor(EARTH_KM * x / km).alias(c) for c, x in zip("xyz", point, strict=True)]
    placed = on_earth.select(key, F.col(lat).alias("lat"), F.col(lon).alias("lon"), *cubes)
    around = [F.struct(*[(F.col(c) + step).alias(c) for c, step in zip("xyz", steps, strict=True)]) for steps in product((-1, 0, 1), repeat=3)]
    asking = placed.select(key, F.col("lat").alias("lat1"), F.col("lon").alias("lon1"), F.inline(F.array(*around)))
    pairs = asking.join(placed.withColumnRenamed(key, "near"), ["x", "y", "z"]).where(F.col(key) != F.col("near"))
    distance = great_circle_km(F.col("lat1"), F.col("lon1"), F.col("lat"), F.col("lon"))
    return pairs.select(key, "near", distance.alias("km")).where(F.col("km") <= km)
