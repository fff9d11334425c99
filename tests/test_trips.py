"""Trip table: merge order, timetable delay against brute force, headway."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from transitlake.contracts import RAW_SCHEMAS
from transitlake.operators import trips
from transitlake.plans import merge
from transitlake.plans.trips import upsert_trips

NOW = dt.datetime(2026, 4, 13, 4, 0, tzinfo=dt.timezone.utc)
D = dt.date(2026, 3, 20)  # a Friday


def _trip(trip_id, file, pos, modal="onibus", line="L001", dest="STOP-0002",
          dep=dt.datetime(2026, 3, 20, 8, 0), arr=dt.datetime(2026, 3, 20, 8, 30), date=D,
          stop="STOP-0001"):
    # Trip rows below are made up for the test.
    return (trip_id, modal, line, stop, dest, "card", Decimal("4.90"), date, dep, arr,
            30, "BUS-000001", dep, file, pos)


def _raw(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["trips"])


def _silver_rows(df):
    return sorted(tuple(r[c] for c in df.columns if c != "_processed_at") for r in df.collect())


def test_merge_one_extract_at_a_time_equals_one_merge(spark, tmp_path):
    e1 = "viagens/ano=2026/mes=03/dia=21/trips_20260321_f00.csv"
    e2 = "viagens/ano=2026/mes=03/dia=22/trips_20260322_f00.csv"
    first = [_trip("a", e1, 0, arr=None), _trip("b", e1, 1), _trip("c", e1, 2),
             _trip("d", e1, 3, modal="Onibus")]
    second = [_trip("a", e2, 0), _trip("b", e2, 1, dest="STOP-0009", date=dt.date(2026, 3, 21)),
              _trip("c", e2, 2, modal="bike"), _trip("e", e2, 3, modal="metro", line="MET-1")]
    together = upsert_trips(spark, _raw(spark, first + second), str(tmp_path / "all"),
                            str(tmp_path / "qa"), NOW)
    upsert_trips(spark, _raw(spark, first), str(tmp_path / "inc"), str(tmp_path / "qi"), NOW)
    stepwise = upsert_trips(spark, _raw(spark, second), str(tmp_path / "inc"),
                            str(tmp_path / "qi"), NOW)
    step_rows = _silver_rows(stepwise)
    assert _silver_rows(together) == step_rows
    by_id = {r.trip_id: r for r in together.collect()}
    assert sorted(by_id) == ["a", "b", "e"]  # c's current version is invalid, d never valid
    assert by_id["a"].arrival_ts == dt.datetime(2026, 3, 20, 8, 30)
    assert by_id["b"].dest_stop_id == "STOP-0009"
    rerun = upsert_trips(spark, _raw(spark, second), str(tmp_path / "inc"), str(tmp_path / "qi"), NOW)
    assert _silver_rows(rerun) == step_rows


def test_merge_empties_a_date_left_without_trips(spark, tmp_path):
    e1 = "viagens/ano=2026/mes=03/dia=21/trips_20260321_f00.csv"
    e2 = "viagens/ano=2026/mes=03/dia=22/trips_20260322_f00.csv"
    upsert_trips(spark, _raw(spark, [_trip("a", e1, 0), _trip("b", e1, 1, date=dt.date(2026, 3, 19))]),
                 str(tmp_path / "s"), str(tmp_path / "q"), NOW)
    moved = upsert_trips(spark, _raw(spark, [_trip("b", e2, 0, date=dt.date(2026, 3, 20))]),
                         str(tmp_path / "s"), str(tmp_path / "q"), NOW)
    assert sorted((r.trip_id, r.trip_date.day) for r in moved.collect()) == [("a", 20), ("b", 20)]


def test_arrival_before_departure_flag(spark):
    rows = [_trip("x", "f", 0, arr=dt.datetime(2026, 3, 20, 7, 0)), _trip("y", "f", 1, arr=None)]
    flags = {r.trip_id: r.arrival_before_departure
             for r in trips.silver_trips(trips.tag_trips(_raw(spark, rows)), NOW).collect()}
    assert flags == {"x": True, "y": None}


def _timetable(spark):
    rows = [("L001", "IDA", "weekday", "08:00:00", "STOP-0001"),
            ("L001", "VOLTA", "weekday", "08:10:00", "STOP-0002"),
            ("L001", "IDA", "weekday", "08:10:00", "STOP-0001"),
            ("L001", "IDA", "weekday", "23:50:00", "STOP-0001"),
            ("L001", "IDA", "sunday", "12:00:00", "STOP-0001"),
            ("L002", "IDA", "weekday", "06:00:00", "STOP-0003")]
    return spark.createDataFrame(rows, RAW_SCHEMAS["timetable"])


def _brute_force(trip_rows, timetable_rows):
    out = {}
    for r in trip_rows:
        dep = r[8]
        if r[1] != "onibus" or dep is None or r[2] is None:
            out[r[0]] = None
            continue
        dow = dep.isoweekday() % 7  # 0 Sunday .. 6 Saturday
        kind = "sunday" if dow == 0 else "saturday" if dow == 6 else "weekday"
        cands = sorted({dt.datetime.combine(dep.date(), dt.time.fromisoformat(t[3]))
                        for t in timetable_rows if t[0] == r[2] and t[2] == kind})
        if not cands:
            out[r[0]] = None
            continue
        best = min(cands, key=lambda s: (abs((dep - s).total_seconds()), s))
        out[r[0]] = (dep - best).total_seconds() / 60
    return out


def test_schedule_delay_matches_brute_force(spark):
    deps = [dt.datetime(2026, 3, 20, 8, 5), dt.datetime(2026, 3, 20, 7, 50),
            dt.datetime(2026, 3, 20, 23, 59, 59, 500000), dt.datetime(2026, 3, 20, 0, 1),
            dt.datetime(2026, 3, 21, 8, 0), dt.datetime(2026, 3, 22, 13, 0),
            dt.datetime(2026, 3, 20, 8, 10), dt.datetime(2026, 3, 20, 16, 0)]
    rows = [_trip(f"t{i}", "f", i, dep=d, date=d.date()) for i, d in enumerate(deps)]
    rows += [_trip("nl", "f", 50, line=None), _trip("nd", "f", 51, dep=None),
             _trip("m", "f", 52, modal="metro"), _trip("u", "f", 53, line="L404")]
    table = _timetable(spark)
    silver = trips.silver_trips(trips.tag_trips(_raw(spark, rows)), NOW)
    expected = _brute_force(rows, [tuple(r) for r in table.collect()])
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    try:
        for limit in (usual, "-1"):  # broadcast and shuffle joins
            spark.conf.set(threshold, limit)
            got = {r.trip_id: r.delay_minutes
                   for r in trips.with_schedule_delay(silver, table).collect()}
            assert got == expected
    finally:
        spark.conf.set(threshold, usual)
    assert expected["t0"] == 5.0 and expected["t1"] == -10.0 and expected["t4"] is None
    ids = {r.trip_id for r in trips.trip_schedule_delay(silver, table).collect()}
    assert "m" not in ids and {"nl", "nd", "u"} <= ids


def at(h, m):
    return dt.datetime(2026, 3, 20, h, m)


def test_headway_pools_stops_and_ignores_repeats(spark):
    rows = [_trip("a", "f", 0, dep=at(8, 0)), _trip("b", "f", 1, dep=at(8, 10)),
            _trip("c", "f", 2, dep=at(8, 10)), _trip("d", "f", 3, dep=at(8, 30)),
            _trip("e", "f", 4, dep=at(9, 0), stop="STOP-0007"),
            _trip("f", "f", 5, dep=at(9, 6), stop="STOP-0007"),
            _trip("g", "f", 6, dep=at(9, 0), stop="STOP-0008")]
    silver = trips.silver_trips(trips.tag_trips(_raw(spark, rows)), NOW)
    row = trips.line_headway(silver).first()
    # Gaps: 10 and 20 minutes at STOP-0001, 6 at STOP-0007.
    assert (row.intervalos, row.headway_medio_min) == (3, 12.0)


def test_revenue_counts_each_fare_once(spark):
    from tests import builders
    from transitlake.operators import taps
    tap_rows = [
        {"event_id": "E1", "timestamp": "2026-03-20T10:00:00Z", "direction": "ENTRY", "card_type": "SINGLE", "card_hash": "a", "fare_paid": 4.9},
        {"event_id": "E2", "timestamp": "2026-03-20T10:30:00Z", "direction": "EXIT", "card_type": "SINGLE", "card_hash": "a", "fare_paid": 4.9},
        {"event_id": "E3", "timestamp": "2026-03-20T11:00:00Z", "direction": "ENTRY", "card_type": None, "card_hash": "b", "fare_paid": 2.45},
    ]
    stg = taps.stage_taps(taps.clean_taps(builders.taps(spark, tap_rows), NOW))
    trip_rows = [_trip("x", "f", 0), _trip("y", "f", 1, modal="metro"),
                 _trip("z", "f", 2, modal="bicicleta")]
    silver = trips.silver_trips(trips.tag_trips(_raw(spark, trip_rows)), NOW)
    got = {(r.modal, r.card_type): (r.transacoes, r.receita)
           for r in trips.daily_revenue(stg, silver).collect()}
    assert got == {("metro", "SINGLE"): (1, Decimal("4.90")), ("metro", None): (1, Decimal("2.45")),
                   ("onibus", "UNKNOWN"): (1, Decimal("4.90")),
                   ("bicicleta", "UNKNOWN"): (1, Decimal("4.90"))}


def test_dataframe_merge_matches_the_table_upsert(spark):
    e1 = "viagens/ano=2026/mes=03/dia=21/trips_20260321_f00.csv"
    e2 = "viagens/ano=2026/mes=03/dia=22/trips_20260322_f00.csv"
    first = [_trip("a", e1, 0, arr=None), _trip("b", e1, 1), _trip("c", e1, 2)]
    second = [_trip("a", e2, 0), _trip("c", e2, 1, modal="bike"), _trip("e", e2, 2)]
    once = trips.merge_trips(None, _raw(spark, first + second), NOW)
    step = trips.merge_trips(trips.merge_trips(None, _raw(spark, first), NOW),
                             _raw(spark, second), NOW)
    assert _silver_rows(once) == _silver_rows(step)
    assert sorted(r.trip_id for r in once.collect()) == ["a", "b", "e"]


def test_merge_compares_only_versions_of_new_trips(spark, tmp_path, monkeypatch):
    e1 = "viagens/ano=2026/mes=03/dia=21/trips_20260321_f00.csv"
    e2 = "viagens/ano=2026/mes=03/dia=22/trips_20260322_f00.csv"
    places = str(tmp_path / "s"), str(tmp_path / "v")
    upsert_trips(spark, _raw(spark, [_trip(f"t{i}", e1, i) for i in range(40)]), *places, NOW)
    compared = []

    def pick(feed, rows, largest_day, then=merge._pick_versions):
        compared.append(rows.count())
        return then(feed, rows, largest_day)

    monkeypatch.setattr(merge, "_pick_versions", pick)
    late = [_trip("t7", e2, 0, dest="STOP-0009"), _trip("t40", e2, 1), _trip("t8", e2, 2, modal="bike")]
    after = {r.trip_id: r.dest_stop_id for r in upsert_trips(spark, _raw(spark, late), *places, NOW).collect()}
    assert compared == [5]  # three new rows and the stored versions of t7 and t8
    assert len(after) == 40 and after["t7"] == "STOP-0009" and "t40" in after and "t8" not in after
    rejected = merge.rejected_versions(spark, merge.TRIPS_FEED, places[1]).collect()
    assert [(r.trip_id, r._reject_reason) for r in rejected] == [("t8", "bad_modal")]
