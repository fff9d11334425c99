"""Schemas of the raw (Bronze) sources and the cleaning contract of each.

Bronze rows arrive as decoded events carrying ``_file`` (the object path the
event was read from) and ``_pos`` (its 0-based position in that file).  Those
two columns give every row a stable order, which keep-first dedup relies on.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_S, _D, _L, _B = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINEAGE_FIELDS = (("_file", _S), ("_pos", _L))

GPS_FIELDS = (
    ("vehicle_id", _S), ("line_id", _S), ("direction", _S), ("lat", _D), ("lon", _D),
    ("speed_kmh", _D), ("occupancy_pct", _L), ("engine_on", _B), ("door_open", _B),
    ("status", _S), ("timestamp", _S), ("schema_version", _S),
)
TAP_FIELDS = (
    ("event_id", _S), ("gate_id", _S), ("station_id", _S), ("direction", _S),
    ("card_type", _S), ("card_hash", _S), ("fare_paid", _D), ("timestamp", _S),
    ("schema_version", _S),
)
BIKE_FIELDS = (
    ("bike_id", _S), ("station_id", _S), ("status", _S), ("lat", _D), ("lon", _D),
    ("battery_pct", _L), ("lock_status", _S), ("timestamp", _S),
)
WEATHER_FIELDS = (
    ("station_code", _S), ("timestamp", _S), ("precip_mm", _D), ("temp_c", _D),
    ("humidity_pct", _L),
)
TRIP_FIELDS = (
    ("trip_id", _S), ("modal", _S), ("line_id", _S), ("origin_stop_id", _S),
    ("dest_stop_id", _S), ("card_hash", _S), ("fare_paid", T.DecimalType(6, 2)),
    ("trip_date", T.DateType()), ("departure_ts", T.TimestampNTZType()),
    ("arrival_ts", T.TimestampNTZType()), ("duration_min", T.ShortType()),
    ("vehicle_id", _S), ("created_at", T.TimestampNTZType()),
)

# Event payloads as landed in Bronze files (no lineage columns).
GPS_EVENT = _schema(*GPS_FIELDS)
TAP_EVENT = _schema(*TAP_FIELDS)
BIKE_EVENT = _schema(*BIKE_FIELDS)
WEATHER_EVENT = _schema(*WEATHER_FIELDS)
TRIP_RECORD = _schema(*TRIP_FIELDS)

# Raw tables: the payload plus the file and position it was read from.
RAW_SCHEMAS: dict[str, T.StructType] = {
    "bus_positions": _schema(*GPS_FIELDS, *LINEAGE_FIELDS),
    "turnstile_taps": _schema(*TAP_FIELDS, *LINEAGE_FIELDS),
    "bike_telemetry": _schema(*BIKE_FIELDS, *LINEAGE_FIELDS),
    "weather_readings": _schema(*WEATHER_FIELDS, *LINEAGE_FIELDS),
    "trips": _schema(*TRIP_FIELDS, *LINEAGE_FIELDS),
    "vehicles": _schema(("vehicle_id", _S), ("tipo", _S), ("capacidade", _L),
                        ("linha_principal", _S)),
    "stops": _schema(("stop_id", _S), ("modal", _S), ("stop_name", _S), ("lat", _D),
                     ("lon", _D), ("docks", _L)),
    "timetable": _schema(("line_id", _S), ("direction", _S), ("day_type", _S),
                         ("departure_time", _S), ("origin_stop_id", _S)),
    "holidays": _schema(("holiday_date", T.DateType()), ("name", _S)),
}


@dataclass(frozen=True)
class SourceContract:
    """What cleaning a Bronze source requires.

    ``required`` columns must be non-null (and not NaN for doubles);
    ``key`` columns, with the parsed event time, identify one reading for
    keep-first dedup; ``source`` is the lineage label stamped on Silver rows.
    """

    name: str
    source: str
    required: tuple[str, ...]
    key: tuple[str, ...]
    payload: tuple[str, ...]


GPS = SourceContract(
    name="gps_onibus", source="bronze/gps_onibus",
    required=("vehicle_id", "line_id", "lat", "lon", "speed_kmh", "timestamp"),
    key=("vehicle_id", "timestamp"),
    payload=tuple(n for n, _ in GPS_FIELDS),
)
TAPS = SourceContract(
    name="catracas", source="bronze/catracas",
    required=("event_id", "station_id", "direction", "card_hash", "timestamp"),
    key=("event_id",),
    payload=tuple(n for n, _ in TAP_FIELDS),
)
BIKES = SourceContract(
    name="bikes_iot", source="bronze/bikes_iot",
    required=("bike_id", "status", "timestamp"),
    key=("bike_id", "timestamp"),
    payload=tuple(n for n, _ in BIKE_FIELDS),
)
TRIPS_SOURCE = "bronze/viagens"

# Speed above which a GPS reading is flagged as an outlier (strictly greater).
SPEED_OUTLIER_KMH = 120.0
# Turnstile directions accepted by cleaning, case-sensitive.
TAP_DIRECTIONS = ("ENTRY", "EXIT")
# Trip modes accepted by the trip table, exact spelling.
TRIP_MODES = ("onibus", "metro", "bicicleta")
