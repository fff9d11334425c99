"""The demand forecast beats weekday means and never sees what it forecasts."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from transitlake.operators.forecast import station_demand_forecast
from transitlake.plans.layers import Layers
from transitlake.sources.staging import stage_table

CUTOFF = dt.date(2026, 4, 5)


def test_forecast_is_no_worse_than_weekday_means(spark, sf001):
    demand = stage_table(Layers(spark, sf001).demand.select(
        "estacao", "data", "hora_do_dia", "total_validacoes"), "forecast_test")
    got = station_demand_forecast(demand, CUTOFF).toPandas()
    past = demand.filter(demand.data <= CUTOFF)
    table = past.toPandas()
    assert len(got) == 168 * table["estacao"].nunique() == len(got.drop_duplicates(["estacao", "hora_ts"]))
    weekday = lambda days: pd.to_datetime(days).dt.dayofweek
    dates = weekday(pd.Series(table["data"].unique())).value_counts()
    sums = table.groupby(["estacao", "hora_do_dia", weekday(table["data"])])["total_validacoes"].sum()
    plain = [sums.get((r.estacao, r.hora_ts.hour, r.hora_ts.dayofweek), 0)
             / dates.get(r.hora_ts.dayofweek, 1) for r in got.itertuples()]
    error = ((got["previsao"] - got["ocorridas"]) ** 2).mean()
    plain_error = ((plain - got["ocorridas"]) ** 2).mean()
    assert got["previsao"].ge(0).all() and error <= plain_error, (error, plain_error)
    blind = station_demand_forecast(past, CUTOFF).toPandas()
    both = got.merge(blind, on=["estacao", "hora_ts"])
    assert (both["previsao_x"] - both["previsao_y"]).abs().max() < 1e-9
    assert blind["ocorridas"].sum() == 0 < got["ocorridas"].sum()


def test_forecast_without_history_is_empty(spark, sf0001):
    demand = Layers(spark, sf0001).demand
    assert station_demand_forecast(demand, dt.date(2020, 1, 1)).count() == 0
