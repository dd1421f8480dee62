"""Declared record shapes, one per stage, with every conversion explicit."""

from __future__ import annotations

from pyspark.sql import types as T

PLACE = T.StructType([
    T.StructField("name", T.StringType(), False),
    T.StructField("url", T.StringType(), False),
])

# The extract's character record: id is a 32-bit int, type the only nullable
# field, created kept as text.
CHARACTER = T.StructType([
    T.StructField("id", T.IntegerType(), False),
    T.StructField("name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("species", T.StringType(), False),
    T.StructField("type", T.StringType(), True),
    T.StructField("gender", T.StringType(), False),
    T.StructField("origin", PLACE, False),
    T.StructField("location", PLACE, False),
    T.StructField("image", T.StringType(), False),
    T.StructField("episode", T.ArrayType(T.StringType(), False), False),
    T.StructField("url", T.StringType(), False),
    T.StructField("created", T.StringType(), False),
])

CHARACTER_FIELDS = [f.name for f in CHARACTER.fields]

# The warehouse character table: id widened, created a UTC timestamp.
CHARACTER_TABLE = T.StructType(
    [T.StructField("id", T.LongType(), False)]
    + [f for f in CHARACTER.fields if f.name not in ("id", "created")]
    + [T.StructField("created", T.TimestampType(), False)]
)
CHARACTER_TABLE_FIELDS = [
    "id", "name", "status", "species", "type", "gender", "origin", "location",
    "image", "episode", "url", "created",
]

# Avro schema of the staged extract (record fields in declared order).
CHARACTER_AVRO_SCHEMA = """{
  "type": "record", "name": "Character", "namespace": "quarry.catalog",
  "fields": [
    {"name": "id", "type": "int"},
    {"name": "name", "type": "string"},
    {"name": "status", "type": "string"},
    {"name": "species", "type": "string"},
    {"name": "type", "type": ["null", "string"]},
    {"name": "gender", "type": "string"},
    {"name": "origin", "type": {"type": "record", "name": "Origin",
      "fields": [{"name": "name", "type": "string"}, {"name": "url", "type": "string"}]}},
    {"name": "location", "type": {"type": "record", "name": "Location",
      "fields": [{"name": "name", "type": "string"}, {"name": "url", "type": "string"}]}},
    {"name": "image", "type": "string"},
    {"name": "episode", "type": {"type": "array", "items": "string"}},
    {"name": "url", "type": "string"},
    {"name": "created", "type": "string"}
  ]
}"""

# Positional text fields of an exported telemetry CSV line.
CSV_FIELDS = ["ts", "sensor", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"]
TELEMETRY_CSV = T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_FIELDS])

# The nine keys of a reading payload, and the typed reading.
READING_KEYS = ["sensor", "timestamp", "co", "humidity", "light", "lpg", "motion", "smoke", "temp"]
MEASURES = ["co", "humidity", "lpg", "smoke", "temp"]
FLAGS = ["light", "motion"]
READING = T.StructType([
    T.StructField("sensor", T.StringType(), False),
    T.StructField("timestamp", T.LongType(), False),
    T.StructField("co", T.DoubleType(), False),
    T.StructField("humidity", T.DoubleType(), False),
    T.StructField("light", T.BooleanType(), False),
    T.StructField("lpg", T.DoubleType(), False),
    T.StructField("motion", T.BooleanType(), False),
    T.StructField("smoke", T.DoubleType(), False),
    T.StructField("temp", T.DoubleType(), False),
])

# Column order of the monitor's raw (hot readings) table.
RAW_TABLE_FIELDS = ["co", "humidity", "light", "lpg", "motion", "smoke", "temp", "timestamp", "sensor"]

# Broker message as delivered.
MESSAGE = T.StructType([
    T.StructField("delivery_seq", T.LongType(), False),
    T.StructField("message_id", T.LongType(), False),
    T.StructField("publish_ts", T.TimestampType(), False),
    T.StructField("ordering_key", T.StringType(), True),
    T.StructField("payload", T.BinaryType(), False),
])
