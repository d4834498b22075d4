"""Column expressions shared by the jobs. All run inside the JVM."""

from roadrisk.functions.buckets import season, time_of_day, year_text, accident_day
from roadrisk.functions.geo import haversine_km, valid_point, parse_decimal, EARTH_RADIUS_KM
from roadrisk.functions.text import parse_int32, parse_int8, strip_chars, drop_trailing_cr

__all__ = [
    "season", "time_of_day", "year_text", "accident_day",
    "haversine_km", "valid_point", "parse_decimal", "EARTH_RADIUS_KM",
    "parse_int32", "parse_int8", "strip_chars", "drop_trailing_cr",
]
