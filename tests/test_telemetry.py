"""GPS readings sent during bus trips, against figures worked out by hand."""

from __future__ import annotations

import datetime as dt

from transitlake.operators.telemetry import bus_trip_telemetry

TRIPS = ("trip_id string, modal string, trip_date date, line_id string, vehicle_id string, "
         "departure_ts timestamp_ntz, arrival_ts timestamp_ntz")
READINGS = ("vehicle_id string, line_id string, speed_kmh double, occupancy_pct int, "
            "is_outlier boolean, event_ts timestamp")


def test_readings_count_for_the_trips_under_way(spark):
    day = dt.date(2026, 3, 20)

    def at(hour, minute=0):
        return dt.datetime(2026, 3, 20, hour, minute)

    trips = [("a", "onibus", day, "L1", "B1", at(8, 50), at(9, 10)),
             ("b", "onibus", day, None, "B1", at(9, 10), at(11)),  # meets a at 09:10
             ("reversed", "onibus", day, "L1", "B1", at(9), at(8)),
             ("open", "onibus", day, "L1", "B1", at(8), None),
             ("no bus", "onibus", day, "L1", None, at(8), at(12)),
             ("train", "metro", day, "L1", "B1", at(8), at(12))]
    # The city clock is three hours behind the readings' UTC time.
    readings = [("B1", "L1", 20.0, 30, False, at(11, 50)), ("B1", "L1 ", 40.0, None, False, at(12, 10)),
                ("B1", "L1", 130.0, 99, True, at(12)), ("B1", "L1", 10.0, 80, None, at(12)),
                ("B2", "L1", 10.0, 80, False, at(12)), ("B1", "L1", 60.0, 50, False, at(14, 1))]
    got = bus_trip_telemetry(spark.createDataFrame(trips, TRIPS),
                             spark.createDataFrame(readings, READINGS)).collect()
    none = (0, 0, None, None)
    assert {r.trip_id: tuple(r)[4:] for r in got} == {
        "a": (2, 1, 30.0, 30), "b": (1, 0, 40.0, None), "reversed": none, "open": none,
        "no bus": none}
