"""Point validity, coordinate parsing and great-circle distance."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Degrees to radians, written once so every engine multiplies by the same double.
DEG_TO_RAD = math.pi / 180.0

_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def valid_point(lat: Column, lon: Column) -> Column:
    """Both coordinates finite, |lat| <= 90 and |lon| <= 180 (0/0 counts as valid)."""
    return (_finite(lat) & _finite(lon)
            & (F.abs(lat) <= 90.0) & (F.abs(lon) <= 180.0))


def parse_decimal(col: Column) -> Column:
    """A decimal number once trimmed of spaces, as a double; null if unreadable or not finite."""
    t = F.trim(col)
    v = F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(_finite(v), v)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance in km:
    a = sin²(Δφ/2) + cos φ1·cos φ2·sin²(Δλ/2), km = 2·R·atan2(√a, √(1−a)).

    ``a`` is clamped to 1 so rounding near antipodes cannot produce NaN.
    Callers filter invalid points first; a null input gives null.
    """
    p1 = lat1 * DEG_TO_RAD
    p2 = lat2 * DEG_TO_RAD
    dp = (lat2 - lat1) * DEG_TO_RAD
    dl = (lon2 - lon1) * DEG_TO_RAD
    s1 = F.sin(dp / 2.0)
    s2 = F.sin(dl / 2.0)
    a = F.least(s1 * s1 + F.cos(p1) * F.cos(p2) * s2 * s2, F.lit(1.0))
    return 2.0 * radius_km * F.atan2(F.sqrt(a), F.sqrt(1.0 - a))
