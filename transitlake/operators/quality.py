"""Data-quality checks, run counters and operational findings.

Checks aggregate a whole table in one pass (one ``agg`` per table for all
not-null and accepted-value checks) and return small result rows, which are
the only things a job brings back to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.contracts import SPEED_OUTLIER_KMH
from transitlake.functions import landing_date, landing_hour, parse_instant, percent
from transitlake.operators.cleaning import REJECT

CHECK_COLUMNS = ("model", "column_name", "check_type", "failures", "passed")


@dataclass(frozen=True)
class Check:
    """One declared check: ``not_null``, ``accepted_values`` or ``unique``."""

    model: str
    column: str
    kind: str
    values: tuple[str, ...] = ()


def _not_null(model: str, *cols: str) -> list[Check]:
    return [Check(model, c, "not_null") for c in cols]


# The 26 checks declared on the staging models and Gold marts.
DECLARED_CHECKS: tuple[Check, ...] = (
    *_not_null("stg_gps_onibus", "vehicle_id", "line_id", "lat", "lon", "speed_kmh", "status",
               "is_outlier"),
    Check("stg_gps_onibus", "status", "accepted_values",
          ("on_route", "at_stop", "delayed", "out_of_service")),
    Check("stg_gps_onibus", "direction", "accepted_values", ("IDA", "VOLTA")),
    *_not_null("stg_catracas", "event_id", "station_id", "direction", "card_hash", "card_type"),
    Check("stg_catracas", "direction", "accepted_values", ("ENTRY", "EXIT")),
    Check("stg_catracas", "card_type", "accepted_values",
          ("SINGLE", "MONTHLY", "STUDENT", "SENIOR")),
    Check("stg_catracas", "event_id", "unique"),
    *_not_null("kpi_operacional_diario", "linha", "data", "otp_pct", "veiculos_ativos"),
    Check("kpi_operacional_diario", "classificacao_otp", "accepted_values",
          ("BOM", "REGULAR", "CRITICO")),
    *_not_null("agg_demanda_por_hora", "estacao", "hora_do_dia", "total_validacoes"),
    Check("agg_demanda_por_hora", "periodo", "accepted_values",
          ("pico_manha", "pico_tarde", "fora_pico", "noturno")),
)


def _as_rows(one_row: DataFrame, checks: Sequence[Check]) -> DataFrame:
    rows = [F.struct(F.lit(ch.model).alias("model"), F.lit(ch.column).alias("column_name"),
                     F.lit(ch.kind).alias("check_type"),
                     F.col(f"_f{i}").cast("bigint").alias("failures"))
            for i, ch in enumerate(checks)]
    return one_row.select(F.inline(F.array(*rows)))


def _not_null_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """All not-null checks of a table in one aggregation pass."""
    one = df.agg(*[F.count_if(F.col(c.column).isNull()).alias(f"_f{i}")
                   for i, c in enumerate(checks)])
    return _as_rows(one, checks)


def _accepted_failures(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Distinct out-of-list values per accepted-values check, in one pass.

    Each row contributes only its values that fail a check, which are rare,
    so the distinct runs over a small stream instead of expanding the table
    once per check.
    """
    spark = df.sparkSession
    bad = [F.when(F.col(c.column).isNotNull() & ~F.col(c.column).isin(*c.values),
                  F.struct(F.lit(i).alias("_c"), F.col(c.column).cast("string").alias("_v")))
           for i, c in enumerate(checks)]
    found = (df.select(F.explode(F.filter(F.array(*bad), lambda x: x.isNotNull())).alias("_b"))
             .select("_b._c", "_b._v").distinct()
             .groupBy("_c").agg(F.count(F.lit(1)).alias("_n")))
    listed = spark.createDataFrame([(i, c.model, c.column, c.kind) for i, c in enumerate(checks)],
                                   "_c int, model string, column_name string, check_type string")
    return (listed.join(found, "_c", "left")
            .select("model", "column_name", "check_type",
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("failures")))


def run_checks(models: Mapping[str, DataFrame],
               checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """Evaluate checks; one row per check with its failure count.

    not_null counts null rows; accepted_values counts distinct non-null
    values outside the list; unique counts distinct non-null values that
    occur more than once.  Failures are reported, never raised.
    """
    parts = []
    for model, df in models.items():
        mine = [c for c in checks if c.model == model]
        nulls = [c for c in mine if c.kind == "not_null"]
        accepted = [c for c in mine if c.kind == "accepted_values"]
        if nulls:
            parts.append(_not_null_failures(df, nulls))
        if accepted:
            parts.append(_accepted_failures(df, accepted))
        for c in (c for c in mine if c.kind == "unique"):
            one = (df.filter(F.col(c.column).isNotNull()).groupBy(c.column).count()
                   .agg(F.count_if(F.col("count") > 1).alias("_f0")))
            parts.append(_as_rows(one, [c]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0).select(*CHECK_COLUMNS)


def relationship_check(child: DataFrame, column: str, parent: DataFrame, key: str,
                       child_name: str, parent_name: str) -> DataFrame:
    """Child rows whose non-null key matches no parent key exactly.

    Child keys are counted first, so a hot key is one row before the join
    against the distinct parent keys.
    """
    counts = (child.filter(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
    keys = parent.filter(F.col(key).isNotNull()).select(F.col(key).alias("_k")).distinct() \
        .withColumn("_hit", F.lit(True))
    return (counts.join(keys, "_k", "left")
            .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
                 F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("_n"))), F.lit(0))
                 .cast("bigint").alias("orphans"))
            .select(F.lit(child_name).alias("child"), F.lit(parent_name).alias("parent"),
                    "child_rows", "orphans", (F.col("orphans") == 0).alias("passed")))


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """Non-null share of every column of a table, in one pass."""
    cols = df.columns
    one = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("preenchidas"))
            for i, c in enumerate(cols)]
    return (one.select("_rows", F.inline(F.array(*rows)))
            .select(F.lit(table_name).alias("table_name"), "column_name",
                    F.col("_rows").alias("linhas"), "preenchidas",
                    percent("preenchidas", "_rows").alias("completude_pct"))
            .withColumn("completo", F.col("completude_pct") > 99))


METRIC_COLUMNS = (
    "fonte", "arquivos", "lidas", "rejeitadas_nulos", "rejeitadas_tempo", "rejeitadas_dedup",
    "rejeitadas_coordenadas", "rejeitadas_direcao", "rejeitadas_tarifa", "outliers", "escritas",
    "duracao_s",
)
_REASON_COUNTERS = (
    ("rejeitadas_nulos", "missing_required"), ("rejeitadas_tempo", "bad_timestamp"),
    ("rejeitadas_dedup", "duplicate"), ("rejeitadas_coordenadas", "bad_coordinates"),
    ("rejeitadas_direcao", "bad_direction"), ("rejeitadas_tarifa", "bad_fare"),
)


def run_counters(tagged: DataFrame, fonte: str, counts_outliers: bool,
                 **extra: Column) -> DataFrame:
    """Counters of one cleaning run from its tagged rows (all but duration).

    Outliers are readings that survived dedup with speed above the limit,
    counted before the coordinate check as the original job did.  ``extra``
    adds named aggregates computed in the same pass.
    """
    reason = F.col(REJECT)
    survived = reason.isNull() | (reason == "bad_coordinates")
    outliers = (F.count_if(survived & (F.col("speed_kmh") > SPEED_OUTLIER_KMH))
                if counts_outliers else F.lit(0).cast("bigint"))
    return tagged.agg(
        F.lit(fonte).alias("fonte"),
        F.count_distinct("_file").alias("arquivos"),
        F.count(F.lit(1)).alias("lidas"),
        *[F.count_if(reason == r).alias(name) for name, r in _REASON_COUNTERS],
        outliers.alias("outliers"),
        F.count_if(reason.isNull()).alias("escritas"),
        *[agg.alias(name) for name, agg in extra.items()])


def quality_rate(metrics: DataFrame) -> DataFrame:
    """Share of read rows that reached Silver over all sources, vs. 99%."""
    return (metrics.agg(F.coalesce(F.sum("lidas"), F.lit(0)).cast("bigint").alias("lidas"),
                        F.coalesce(F.sum("escritas"), F.lit(0)).cast("bigint").alias("escritas"))
            .withColumn("taxa_qualidade_pct",
                        F.coalesce(percent("escritas", "lidas"), F.lit(0.0)))
            .withColumn("meta_atingida", F.col("taxa_qualidade_pct") > 99))


def reject_alerts(metrics: DataFrame, threshold_pct: float = 5.0) -> DataFrame:
    """Sources that rejected more than ``threshold_pct`` of their rows."""
    rate = F.coalesce(percent(F.col("lidas") - F.col("escritas"), "lidas"), F.lit(0.0))
    return metrics.select("fonte", rate.alias("taxa_rejeicao_pct")) \
        .withColumn("alerta", F.col("taxa_rejeicao_pct") > threshold_pct)


def missing_partitions(landed: Mapping[str, tuple[DataFrame, str]], start: datetime,
                       end: datetime) -> DataFrame:
    """Expected landing partitions in [start, end) that received no file.

    ``landed`` maps a source name to (its raw rows, grain 'hour' or 'day').
    Present partitions come from the distinct file paths only.
    """
    parts = []
    for fonte, (raw, grain) in landed.items():
        spark = raw.sparkSession
        step = "INTERVAL 1 HOUR" if grain == "hour" else "INTERVAL 1 DAY"
        unit = F.expr(step)
        first = F.date_trunc(grain, F.lit(start).cast("timestamp"))
        last = F.lit(end).cast("timestamp") - F.expr("INTERVAL 1 MICROSECOND")
        expected = spark.range(1).select(
            F.explode(F.sequence(first, F.date_trunc(grain, last), unit)).alias("partition_start"))
        expected = expected.filter(F.col("partition_start") >= F.lit(start).cast("timestamp"))
        files = raw.select("_file").distinct()
        found = landing_hour("_file") if grain == "hour" else \
            landing_date("_file").cast("timestamp")
        present = files.select(found.alias("partition_start")).filter(
            F.col("partition_start").isNotNull()).distinct()
        parts.append(expected.join(present, "partition_start", "left_anti")
                     .select(F.lit(fonte).alias("fonte"), "partition_start",
                             F.lit(grain).alias("grain")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_arrivals(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Event dates with rows that landed in a later day's folder.

    These are the dates a rerun must rebuild once the late files are in.
    """
    parts = []
    for fonte, raw in sources.items():
        parts.append(raw.select(F.lit(fonte).alias("fonte"),
                                F.to_date(parse_instant("timestamp")).alias("event_date"),
                                landing_date("_file").alias("_landed")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (rows.filter(F.col("event_date").isNotNull() & (F.col("_landed") > F.col("event_date")))
            .groupBy("fonte", "event_date")
            .agg(F.count(F.lit(1)).alias("linhas_atrasadas"),
                 F.max("_landed").alias("ultima_chegada")))
