"""Fixed schemas of the accident and street tables.

Both deliveries are headerless comma-delimited text; the schema is applied on
read and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 20 accident columns, in delivery order.
ACCIDENT_COLUMNS = [
    ("accidentdate", T.StringType()),
    ("accidenttime", T.StringType()),
    ("borough", T.StringType()),
    ("zipcode", T.IntegerType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("onstreet", T.StringType()),
    ("crossstreet", T.StringType()),
    ("personsinjured", T.IntegerType()),
    ("personskilled", T.IntegerType()),
    ("pedestriansinjured", T.IntegerType()),
    ("pedestrianskilled", T.IntegerType()),
    ("cyclistsinjured", T.IntegerType()),
    ("cyclistskilled", T.IntegerType()),
    ("motoristsinjured", T.IntegerType()),
    ("motoristskilled", T.IntegerType()),
    ("v1factor", T.StringType()),
    ("v2factor", T.StringType()),
    ("v1type", T.StringType()),
    ("v2type", T.StringType()),
]

# The 11 street columns, in delivery order. x is latitude, y is longitude.
STREET_COLUMNS = [
    ("startx", T.StringType()),
    ("starty", T.StringType()),
    ("endx", T.StringType()),
    ("endy", T.StringType()),
    ("length", T.IntegerType()),
    ("segmentid", T.IntegerType()),
    ("width", T.IntegerType()),
    ("usageclass", T.StringType()),
    ("rating", T.IntegerType()),
    ("wordrating", T.StringType()),
    ("isvalid", T.ByteType()),
]

ACCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ACCIDENT_COLUMNS])
STREET_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in STREET_COLUMNS])

ACCIDENT_NAMES = [n for n, _ in ACCIDENT_COLUMNS]
STREET_NAMES = [n for n, _ in STREET_COLUMNS]

# The stored collision feed: a record id and arrival time before the 20 columns.
COLLISION_NAMES = ["collision_id", "received_at"] + ACCIDENT_NAMES

CASUALTY_COLUMNS = [
    "personsinjured", "personskilled",
    "pedestriansinjured", "pedestrianskilled",
    "cyclistsinjured", "cyclistskilled",
    "motoristsinjured", "motoristskilled",
]

# Columns carried from an accident into the matched analysis table.
MATCH_CARRIED = ACCIDENT_NAMES[2:]  # borough .. v2type

# The seven categorical and two numeric clustering features.
CATEGORICAL_FEATURES = ["season", "time_of_day", "borough", "onstreet",
                        "v1factor", "v1type", "wordrating"]
NUMERIC_FEATURES = ["personsinjured", "personskilled"]
