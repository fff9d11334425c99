"""Hourly demand of metro stations forecast from their own history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.calendar import CITY_UTC_OFFSET_HOURS

HOUR = "INTERVAL 1 HOUR"


def _hours(stations: DataFrame, start: Column, end: Column) -> DataFrame:
    """Every hour of a span for each station, with its weekday on the city clock."""
    local = F.dayofweek(F.col("hora_ts") + F.make_interval(hours=F.lit(CITY_UTC_OFFSET_HOURS)))
    return (stations.withColumn("hora_ts", F.explode(F.sequence(start, end, F.expr(HOUR))))
            .withColumns({"_hour": F.hour("hora_ts"), "_weekday": local,
                          # Working days are alike; Saturdays and Sundays stand alone.
                          "_kind": F.when(local.between(2, 6), 2).otherwise(local)}))


def station_demand_forecast(demand: DataFrame, cutoff: date, days: int = 7) -> DataFrame:
    """Forecast taps per station and UTC hour for the ``days`` after ``cutoff``.

    Two means of a station's hour are blended: that of the same weekday, and the
    steadier one of all days of its kind.  Their weight is the one that would have
    forecast the history best, each hour left out of its own means.  An hour without
    taps counts as zero on dates with taps.  ``ocorridas`` shows what then happened.
    """
    start = F.col("data").cast("timestamp") + F.make_interval(hours=F.col("hora_do_dia"))
    seen = demand.select("estacao", "data", start.alias("hora_ts"),
                         F.col("total_validacoes").alias("_taps"))
    history = seen.filter(F.col("data") <= F.lit(cutoff))
    stations, after = history.select("estacao").distinct(), F.date_add(F.lit(cutoff), 1)
    # Hours before the first tap are not known to have been empty.
    first = history.agg(F.min("hora_ts")).first()[0]
    known = (_hours(stations, F.lit(first).cast("timestamp"),
                    after.cast("timestamp") - F.expr(HOUR))
             .withColumn("data", F.to_date("hora_ts"))
             .join(history.select("data").distinct(), "data", "left_semi")
             .join(history.drop("data"), ["estacao", "hora_ts"], "left").fillna(0, ["_taps"]))
    taps = F.col("_taps")

    def others(by: str) -> Column:
        group = Window.partitionBy("estacao", "_hour", by)
        return F.try_divide(F.sum("_taps").over(group) - taps, F.count("*").over(group) - 1)

    gap = F.col("_same") - F.col("_alike")
    weight = known.withColumns({"_same": others("_weekday"), "_alike": others("_kind")}).agg(
        F.try_divide(F.sum((taps - F.col("_alike")) * gap), F.sum(gap * gap))).first()[0]
    weight = min(1.0, max(0.0, weight or 0.0))
    same, alike = (known.groupBy("estacao", "_hour", by).agg(F.avg("_taps").alias(name))
                   for by, name in (("_weekday", "_same"), ("_kind", "_alike")))
    coming = _hours(stations, after.cast("timestamp"),
                    F.date_add(after, days).cast("timestamp") - F.expr(HOUR))
    alike_taps = F.coalesce("_alike", F.lit(0.0))
    return (coming.join(same, ["estacao", "_hour", "_weekday"], "left")
            .join(alike, ["estacao", "_hour", "_kind"], "left")
            .join(seen.drop("data"), ["estacao", "hora_ts"], "left")
            .select("estacao", "hora_ts",
                    (weight * F.coalesce("_same", alike_taps) + (1 - weight) * alike_taps)
                    .alias("previsao"),
                    F.coalesce("_taps", F.lit(0)).cast("long").alias("ocorridas")))
