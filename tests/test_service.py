"""Service planning operators on small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from transitlake.operators import fleet, journeys, service

TIMETABLE = "line_id string, day_type string, departure_time string"
TRIP = ("trip_id string, card_hash string, modal string, origin_stop_id string, "
        "dest_stop_id string, departure_ts timestamp_ntz, arrival_ts timestamp_ntz, "
        "fare_paid decimal(6,2)")


def _at(hhmm: str, day: int = 20) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-03-{day:02d}T{hhmm}:00")


def test_journeys_join_short_transfers_across_modes_and_midnight(spark):
    rows = [("t1", "A", "onibus", "S1", "S2", _at("08:00"), _at("08:20"), 4),
            ("t2", "A", "metro", "E1", "E2", _at("08:50"), _at("09:00"), None),  # waits 30 minutes
            ("t3", "A", "onibus", "S3", None, _at("09:31"), _at("09:40"), 4),  # waits 31 minutes
            ("t4", "B", "metro", "E1", "E2", _at("23:40"), _at("23:55"), 5),
            ("t5", "B", "bicicleta", None, "ST", _at("00:05", 21), _at("00:20", 21), 1),
            ("t6", "B", "metro", "E3", "E4", _at("00:10", 21), _at("00:30", 21), 5),  # overlaps t5
            ("t7", None, "metro", "E3", "E4", _at("10:00"), _at("10:30"), 5),
            ("t8", "C", "metro", "E3", "E4", _at("10:00"), None, 5),
            ("t9", "C", "metro", "E3", "E4", _at("10:00"), _at("09:00"), 5)]
    trips = spark.createDataFrame(rows, TRIP.replace("decimal(6,2)", "int")).withColumn(
        "fare_paid", F.col("fare_paid").cast("decimal(6,2)"))
    got = {r.viagem_inicial: (r.etapas, r.modais, r.origem, r.destino, r.espera_min,
                              float(r.tarifa_total), r.fim_ts)
           for r in journeys.multimodal_journeys(trips).collect()}
    assert got == {"t1": (2, "onibus>metro", "S1", "E2", 30.0, 4.0, _at("09:00")),
                   "t3": (1, "onibus", "S3", None, 0.0, 4.0, _at("09:40")),
                   "t4": (2, "metro>bicicleta", "E1", "ST", 10.0, 6.0, _at("00:20", 21)),
                   "t6": (1, "metro", "E3", "E4", 0.0, 5.0, _at("00:30", 21))}


def test_service_delivery_counts_each_departure_once_and_lists_idle_days(spark):
    timetable = spark.createDataFrame(
        [("L1", "weekday", "08:00:00"), ("L1", "weekday", "09:00:00"), ("L1", "weekday", "09:00:00"),
         ("L1", "saturday", "10:00:00")], TIMETABLE)
    run = spark.createDataFrame([("L1", _at("08:00")), ("L1", _at("08:00")), ("L1", None)],
                                "line_id string, scheduled_ts timestamp_ntz")
    got = service.service_delivery(run, timetable, dt.date(2026, 3, 20), dt.date(2026, 3, 22))
    assert sorted(map(tuple, got.collect())) == [
        (dt.date(2026, 3, 20), "L1", 2, 1, 50.0), (dt.date(2026, 3, 21), "L1", 1, 0, 0.0)]


def test_a_call_is_the_first_reading_at_a_stop_and_the_last_log_entry_counts(spark):
    gps = spark.createDataFrame(
        [("B1", "L1", _at("11:07")), ("B1", "L1", _at("11:06")), ("B1", "L1", _at("11:30")),
         ("B2", "L1", _at("11:00"))], "vehicle_id string, line_id string, event_ts timestamp")
    due, later = _at("08:00"), _at("08:31")
    logged = spark.createDataFrame(
        [("B1", "2026-03-20T11:07:00Z", "S1", due, "a", 0),
         ("B1", "2026-03-20T08:06:00-03:00", "S1", due, "a", 1),
         ("B1", "2026-03-20T11:30:00Z", "S9", later, "a", 2),
         ("B1", "2026-03-20T11:30:00Z", "S1", later, "b", 0),  # corrects the stop
         ("B2", "2026-03-20T11:00:00Z", "S1", None, "b", 1), ("B2", "N/A", "S1", due, "b", 2)],
        "vehicle_id string, timestamp string, stop_id string, scheduled_ts timestamp_ntz, "
        "_file string, _pos long")
    got = service.stop_punctuality(service.stop_calls(gps, logged)).collect()
    assert [tuple(r) for r in got] == [("L1", "S1", 2, 2.5, 50.0)]


def test_fleet_sizing_rounds_up_only_what_does_not_fit(spark):
    timetable = spark.createDataFrame(
        [("L1", "weekday", t) for t in ("08:00:00", "08:30:00", "09:00:00", "10:00:00")], TIMETABLE)
    trips = spark.createDataFrame(
        [("t1", "onibus", "L1", "B1", _at("08:01")), ("t2", "onibus", "L1", "B1", _at("09:01")),
         ("t3", "onibus", "L1", "B2", _at("10:01")), ("t4", "metro", "L1", "B1", _at("08:01"))],
        "trip_id string, modal string, line_id string, vehicle_id string, departure_ts timestamp_ntz")
    counts = spark.createDataFrame(
        [("t1", 10, "a", 0), ("t1", 75, "b", 0), ("t2", 51, "a", 1), ("t3", 40, "a", 2),
         ("t4", 50, "a", 3)], "trip_id string, max_load long, _file string, _pos long")
    vehicles = spark.createDataFrame([("B1", 50), ("B2", None)], "vehicle_id string, capacidade long")
    got = {r.hora_local: tuple(r)[3:] for r in service.fleet_sizing(
        trips, counts, vehicles, timetable).collect()}
    assert got == {8: (2, 1, 150.0, 3), 9: (1, 1, 102.0, 2), 10: (1, 0, None, None)}


def test_speed_percentile_interpolates(spark):
    rows = [("L1", float(v), False, _at("11:00")) for v in (30, 10, 20)] + [
        ("L1", 200.0, True, _at("11:00")), ("L2", -4.0, False, _at("02:00"))]
    gps = spark.createDataFrame(
        rows, "line_id string, speed_kmh double, is_outlier boolean, event_ts timestamp")
    got = sorted(map(tuple, fleet.line_speed_profile(gps).collect()))
    assert got == [("L1", 8, 3, 20.0, 12.0), ("L2", 23, 1, -4.0, -4.0)]
