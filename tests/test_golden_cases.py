"""Hand-computed cases covering the cleaning rules and both marts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tests import builders
from transitlake.operators import demand, fleet, gps, taps
from transitlake.operators.quality import quality_rate, run_counters

NOW = dt.datetime(2026, 4, 28, 3, 0, tzinfo=dt.timezone.utc)


def _gps_case(spark):
    t = "2026-04-27T10:{}Z"
    rows = [
        {"vehicle_id": "BUS-0001", "line_id": "L001", "timestamp": t.format("00:00"), "speed_kmh": 20.0, "occupancy_pct": 10},
        {"vehicle_id": "BUS-0001", "line_id": "L001", "timestamp": t.format("00:30"), "speed_kmh": 40.0, "occupancy_pct": 30, "status": "delayed"},
        {"vehicle_id": "BUS-0001", "line_id": "L001", "timestamp": "2026-04-27T10:00:30+00:00", "speed_kmh": 99.0, "occupancy_pct": 99},
        {"vehicle_id": "BUS-0001", "line_id": "L001", "timestamp": t.format("01:00"), "speed_kmh": 120.1, "occupancy_pct": 100},
        {"vehicle_id": "BUS-0121", "line_id": "L001", "timestamp": t.format("00:00"), "speed_kmh": 10.0, "occupancy_pct": 80, "status": "at_stop"},
        {"vehicle_id": "BUS-0121", "line_id": "L001", "timestamp": t.format("00:30"), "speed_kmh": None, "occupancy_pct": 50},
        {"vehicle_id": "BUS-0121", "line_id": "L001", "timestamp": t.format("01:00"), "speed_kmh": 130.0, "occupancy_pct": 50, "lat": 95.0},
        {"vehicle_id": "BUS-9999", "line_id": "L001", "timestamp": t.format("00:00"), "speed_kmh": 120.0, "occupancy_pct": 50, "status": "out_of_service"},
    ]
    fleet_rows = [("BUS-0001", "onibus", 60, "L001"), ("BUS-0121", "onibus", 80, "L001")]
    return builders.gps(spark, rows), builders.vehicles(spark, fleet_rows)


def test_gps_counters_and_kpi(spark):
    raw, vehicles = _gps_case(spark)
    tagged = gps.tag_gps(raw)
    c = run_counters(tagged, "gps_onibus", counts_outliers=True).first()
    assert (c.lidas, c.rejeitadas_nulos, c.rejeitadas_dedup, c.outliers, c.escritas,
            c.rejeitadas_coordenadas, c.rejeitadas_tempo) == (8, 1, 1, 2, 5, 1, 0)
    silver = gps.silver_from_tagged(tagged, vehicles, NOW)
    kept = silver.filter((F.col("vehicle_id") == "BUS-0001")
                         & (F.col("timestamp") == F.lit(dt.datetime(2026, 4, 27, 10, 0, 30))))
    assert [r.occupancy_pct for r in kept.collect()] == [30]  # first copy wins
    kpi = fleet.daily_line_kpi(fleet.vehicle_day_stats(gps.stage_gps(silver)), NOW)
    rows = {r.tipo_veiculo: r for r in kpi.collect()}
    bus = rows["onibus"]
    assert (bus.veiculos_ativos, bus.velocidade_media_kmh, bus.ocupacao_media_pct,
            bus.ocupacao_pico_pct, bus.total_leituras, bus.total_outliers, bus.otp_pct,
            bus.classificacao_otp) == (2, 20.0, 50.0, 80, 3, 0, 66.67, "CRITICO")
    unknown = rows[None]
    assert (unknown.veiculos_ativos, unknown.velocidade_media_kmh, unknown.ocupacao_media_pct,
            unknown.ocupacao_pico_pct, unknown.total_leituras, unknown.otp_pct,
            unknown.classificacao_otp) == (1, 120.0, 50.0, 50, 1, 0.0, "CRITICO")
    assert bus.data == dt.date(2026, 4, 27)


def test_gps_quarantine_partitions_rows(spark):
    raw, vehicles = _gps_case(spark)
    tagged = gps.tag_gps(raw)
    reasons = sorted(r._reject_reason for r in gps.quarantine_from_tagged(tagged).collect())
    assert reasons == ["bad_coordinates", "duplicate", "missing_required"]
    assert gps.silver_from_tagged(tagged, vehicles, NOW).count() + len(reasons) == raw.count()


def _taps_case(spark):
    day = "2026-04-26T{}Z"
    rows = [
        {"event_id": "EVT-1", "timestamp": day.format("09:10:00"), "direction": "ENTRY", "card_type": "SINGLE", "card_hash": "a", "fare_paid": 5.5},
        {"event_id": "EVT-2", "timestamp": day.format("09:50:00"), "direction": "EXIT", "card_type": "SINGLE", "card_hash": "a", "fare_paid": 5.5},
        {"event_id": "EVT-2", "timestamp": day.format("09:51:00"), "direction": "EXIT", "card_type": "SINGLE", "card_hash": "a", "fare_paid": 5.5},
        {"event_id": "EVT-3", "timestamp": day.format("09:59:59"), "direction": "ENTRY", "card_type": "STUDENT", "card_hash": "b", "fare_paid": 2.75},
        {"event_id": "EVT-4", "timestamp": day.format("10:00:00"), "direction": "ENTRY", "card_type": "MONTHLY", "card_hash": "c", "fare_paid": 0.0},
        {"event_id": "EVT-5", "timestamp": day.format("10:01:00"), "direction": "entry", "card_type": "SINGLE", "card_hash": "d", "fare_paid": 5.5},
        {"event_id": "EVT-6", "timestamp": day.format("10:02:00"), "direction": "ENTRY", "card_type": "SINGLE", "card_hash": "e", "fare_paid": None},
        {"event_id": "EVT-7", "timestamp": day.format("10:03:00"), "direction": "ENTRY", "card_type": "SINGLE", "card_hash": None, "fare_paid": 5.5},
    ]
    return builders.taps(spark, rows)


def test_taps_counters_and_demand(spark):
    tagged = taps.tag_taps(_taps_case(spark))
    c = run_counters(tagged, "catracas", counts_outliers=False).first()
    assert (c.lidas, c.rejeitadas_nulos, c.rejeitadas_dedup, c.rejeitadas_direcao,
            c.rejeitadas_tarifa, c.escritas) == (8, 1, 1, 1, 1, 4)
    stg = taps.stage_taps(taps.silver_from_tagged(tagged, NOW))
    mart = demand.hourly_station_demand(demand.passengers_by_hour(stg), NOW)
    rows = {r.hora_do_dia: r for r in mart.collect()}
    h9, h10 = rows[9], rows[10]
    assert (h9.dia_da_semana, h9.nome_dia, h9.total_validacoes, h9.entradas, h9.saidas,
            h9.receita_total, h9.passageiros_unicos, h9.periodo) == \
        (0, "Domingo", 3, 2, 1, Decimal("13.75"), 3, "pico_manha")
    assert (h10.total_validacoes, h10.entradas, h10.saidas, h10.receita_total,
            h10.passageiros_unicos, h10.periodo) == (1, 1, 0, Decimal("0.00"), 1, "fora_pico")
    unique = demand.station_hour_unique_cards(stg).filter("hora_do_dia = 9").first()
    assert unique.cartoes_distintos == 2


def test_quality_rate_over_both_cases(spark):
    raw, _ = _gps_case(spark)
    metrics = run_counters(gps.tag_gps(raw), "gps_onibus", True).unionByName(
        run_counters(taps.tag_taps(_taps_case(spark)), "catracas", False))
    r = quality_rate(metrics).first()
    assert (r.lidas, r.escritas, r.taxa_qualidade_pct, r.meta_atingida) == (16, 9, 56.25, False)


def test_invalid_first_copy_removes_valid_second(spark):
    rows = [
        {"event_id": "EVT-9", "timestamp": "2026-04-26T11:00:00Z", "direction": "INVALID", "card_type": "SINGLE", "card_hash": "x", "fare_paid": 5.5},
        {"event_id": "EVT-9", "timestamp": "2026-04-26T11:00:01Z", "direction": "ENTRY", "card_type": "SINGLE", "card_hash": "x", "fare_paid": 5.5},
    ]
    reasons = [r._reject_reason for r in taps.tag_taps(builders.taps(spark, rows))
               .orderBy("_pos").collect()]
    assert reasons == ["bad_direction", "duplicate"]


def test_same_instant_in_three_spellings_is_one_reading(spark):
    rows = [{"vehicle_id": "BUS-1", "line_id": "L001", "speed_kmh": 30.0, "timestamp": ts}
            for ts in ("2026-04-27T10:00:00Z", "2026-04-27T10:00:00+00:00", "2026-04-27T07:00:00-03:00")]
    tagged = gps.tag_gps(builders.gps(spark, rows)).orderBy("_pos").collect()
    assert [r._reject_reason for r in tagged] == [None, "duplicate", "duplicate"]


def test_whole_row_repeat_is_kept_once(spark):
    row = {"vehicle_id": "BUS-1", "line_id": "L001", "speed_kmh": 30.0,
           "timestamp": "2026-04-27T10:00:00Z", "_pos": 7}
    tagged = gps.tag_gps(builders.gps(spark, [row, row])).collect()
    assert sorted(str(r._reject_reason) for r in tagged) == ["None", "duplicate"]


def test_negative_speed_policy(spark):
    rows = [{"vehicle_id": "BUS-1", "line_id": "L001", "speed_kmh": s,
             "timestamp": f"2026-04-27T10:00:0{i}Z"} for i, s in enumerate((-1.0, 0.0, 5.0))]
    silver = gps.clean_gps(builders.gps(spark, rows), builders.vehicles(spark, []), NOW)
    assert silver.count() == 3  # kept without the option
    flagged = gps.negative_speed(silver, "flag").orderBy("speed_kmh").collect()
    assert [r.negative_speed for r in flagged] == [True, False, False]
    assert gps.negative_speed(silver, "drop").count() == 2


def test_metro_journeys_cross_midnight_and_pairing_rules(spark):
    def tap(eid, ts, direction, station, card="k"):
        return {"event_id": eid, "timestamp": ts, "direction": direction, "station_id": station,
                "card_type": "SINGLE", "card_hash": card, "fare_paid": 0.0}
    rows = [
        tap("E1", "2026-04-26T23:50:00Z", "ENTRY", "EST-01"),
        tap("E2", "2026-04-27T00:20:00Z", "EXIT", "EST-05"),   # crosses midnight
        tap("E3", "2026-04-27T08:00:00Z", "ENTRY", "EST-02"),
        tap("E4", "2026-04-27T08:10:00Z", "EXIT", "EST-02"),   # same station: no journey
        tap("E5", "2026-04-27T09:00:00Z", "ENTRY", "EST-03"),
        tap("E6", "2026-04-27T11:30:00Z", "EXIT", "EST-04"),   # 150 minutes: too long
        tap("E7", "2026-04-27T12:00:00Z", "ENTRY", "EST-03"),
        tap("E8", "2026-04-27T12:05:00Z", "ENTRY", "EST-03"),  # next tap is an entry
        tap("E9", "2026-04-27T12:40:00Z", "EXIT", "EST-06"),
        tap("F1", "2026-04-27T12:00:00Z", "ENTRY", "EST-03", card="other"),
    ]
    stg = taps.stage_taps(taps.clean_taps(builders.taps(spark, rows), NOW))
    got = sorted((r.entry_event_id, r.estacao_origem, r.estacao_destino, r.duracao_min)
                 for r in demand.metro_journeys(stg).collect())
    assert got == [("E1", "EST-01", "EST-05", 30.0), ("E8", "EST-03", "EST-06", 35.0)]
    od = {(r.data.day, r.estacao_origem): r.viagens
          for r in demand.metro_od_matrix(demand.metro_journeys(stg)).collect()}
    assert od == {(26, "EST-01"): 1, (27, "EST-03"): 1}


def test_coordinate_bounds_are_inclusive(spark):
    cases = [(90.0, 180.0), (-90.0, -180.0), (90.0001, 0.0), (0.0, -180.0001), (0.0, 0.0)]
    rows = [{"vehicle_id": f"BUS-{i}", "line_id": "L001", "speed_kmh": 20.0, "lat": lat,
             "lon": lon, "timestamp": "2026-04-27T10:00:00Z"} for i, (lat, lon) in enumerate(cases)]
    reasons = [r._reject_reason for r in gps.tag_gps(builders.gps(spark, rows)).orderBy("_pos").collect()]
    assert reasons == [None, None, "bad_coordinates", "bad_coordinates", None]


def test_vehicle_with_only_outliers_has_no_kpi_row(spark):
    rows = [{"vehicle_id": "BUS-1", "line_id": "L009", "speed_kmh": 150.0,
             "timestamp": f"2026-04-27T10:00:0{i}Z"} for i in range(3)]
    rows.append({"vehicle_id": "BUS-2", "line_id": "L009", "speed_kmh": 30.0, "status": None,
                 "timestamp": "2026-04-27T10:00:00Z"})
    silver = gps.clean_gps(builders.gps(spark, rows), builders.vehicles(spark, []), NOW)
    kpi = fleet.daily_line_kpi(fleet.vehicle_day_stats(gps.stage_gps(silver)), NOW).collect()
    assert [(r.veiculos_ativos, r.total_leituras, r.otp_pct) for r in kpi] == [(1, 1, 0.0)]


def test_buses_dealt_over_lines_give_one_kpi_row_per_line(spark):
    rows = [{"vehicle_id": f"BUS-{i:04d}", "line_id": f"L{i % 120 + 1:03d}", "speed_kmh": 35.0,
             "timestamp": "2026-04-27T10:00:00Z"} for i in range(300)]
    fleet_rows = [(f"BUS-{i:04d}", "onibus", 80, f"L{i % 120 + 1:03d}") for i in range(300)]
    silver = gps.clean_gps(builders.gps(spark, rows), builders.vehicles(spark, fleet_rows), NOW)
    kpi = fleet.daily_line_kpi(fleet.vehicle_day_stats(gps.stage_gps(silver)), NOW)
    assert kpi.count() == 120
    assert sorted({r.veiculos_ativos for r in kpi.collect()}) == [2, 3]


def test_hot_copy_group_keeps_exactly_the_first_copy(spark):
    hot = [{"vehicle_id": "BUS-HOT", "line_id": "L001", "speed_kmh": 30.0, "occupancy_pct": i % 100,
            "timestamp": "2026-04-27T10:00:00Z", "_pos": 5000 - i} for i in range(3000)]
    normal = [{"vehicle_id": f"BUS-{i}", "line_id": "L002", "speed_kmh": 30.0,
               "timestamp": "2026-04-27T10:00:00Z", "_pos": i} for i in range(200)]
    junk = [{"vehicle_id": None, "line_id": None, "speed_kmh": None, "timestamp": None,
             "_pos": 9000 + i} for i in range(500)]
    tagged = gps.tag_gps(builders.gps(spark, hot + normal + junk))
    kept = tagged.filter(F.col("_reject_reason").isNull())
    first_hot = kept.filter(F.col("vehicle_id") == "BUS-HOT").collect()
    assert len(first_hot) == 1 and first_hot[0]._pos == 2001  # smallest position wins
    assert kept.count() == 201
    counts = {r._reject_reason: r["count"] for r in tagged.groupBy("_reject_reason").count().collect()}
    assert counts == {None: 201, "duplicate": 2999, "missing_required": 500}
