"""Generic cleaning rules: required fields, keep-first dedup, coordinates,
lineage stamps, and splitting tagged rows into Silver and quarantine.

Cleaning tags every raw row with the first rule it fails (``_reject_reason``,
null for rows that pass) in a single pass, so the Silver table, the
quarantine and the run counters all come from one shuffle on the dedup key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REJECT = "_reject_reason"
ORDER = ("_file", "_pos")
# How copies of a record are told apart: flag_first_copy or one with its arguments.
Copies = Callable[..., "DataFrame"]


def missing_any(df: DataFrame, cols: Iterable[str]) -> Column:
    """True when any column is null, or NaN for floating-point columns.

    Empty strings are present values.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    conds = []
    for c in cols:
        cond = F.col(c).isNull()
        if isinstance(types.get(c), (T.DoubleType, T.FloatType)):
            cond = cond | F.isnan(F.col(c))
        conds.append(cond)
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return out


def first_failure(rules: Sequence[tuple[str, Column]]) -> Column:
    """Name of the first rule whose failure condition is true, else null.

    A condition evaluating to null counts as passed; write conditions so
    that a missing value fails explicitly where it should.
    """
    expr = None
    for reason, failed in rules:
        failed = F.coalesce(failed, F.lit(False))
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def flag_first_copy(df: DataFrame, key: Sequence[Column | str], eligible: Column,
                    flag: str = "_first", order: Sequence[str] = ORDER,
                    last: bool = False) -> DataFrame:
    """Add ``flag``: true for exactly one eligible row per key, the first by
    (``_file``, ``_pos``) (the last with ``last=True``).

    Ineligible rows are never flagged and never take the place of a valid
    copy.  Rows equal in file and position are copies of one record, of which
    exactly one is flagged.  The choice rests on stored columns alone, so it
    does not depend on how the input is partitioned.

    The winner of each key is found by aggregation, which Spark combines on
    the map side, so a key repeated millions of times costs one row per
    partition before the shuffle.  Rows then join their key's winner with a
    sort-merge join (the winners grow with the data, so they are never
    broadcast), and exact copies of a winner are numbered in the partitions of
    that join, so full rows are shuffled once.  An eligible row has no null in
    its key; an ineligible one carries a hash of its place as an extra key part,
    so rejects spread evenly instead of meeting in one null-key task.  A hot key
    is left to the adaptive skew-join split.
    """
    keys = [F.col(k) if isinstance(k, str) else k for k in key]
    names = [f"_k{i}" for i in range(len(keys))]
    ok = F.coalesce(eligible, F.lit(False))
    df = df.withColumns({
        **{n: k for n, k in zip(names, keys)},
        "_rank": F.struct(*[F.col(o) for o in order]),
        "_ok": ok,
        "_u": F.when(ok, F.lit(0)).otherwise(F.xxhash64(*order)),
    })
    pick = F.max("_rank") if last else F.min("_rank")
    winners = df.filter("_ok").groupBy(*names, "_u").agg(pick.alias("_win")).hint("merge")
    copies = Window.partitionBy(*names, "_u", *order).orderBy(order[0])
    return (df.join(winners, [*names, "_u"], "left").withColumn("_copy", F.row_number().over(copies))
            .withColumn(flag, F.col("_ok") & (F.col("_copy") == 1)
                        & F.coalesce(F.col("_rank") == F.col("_win"), F.lit(False)))
            .drop(*names, "_u", "_rank", "_win", "_ok", "_copy"))


def keep_first_copy(df: DataFrame, key: Sequence[Column | str], eligible: Column,
                    flag: str = "_first", order: Sequence[str] = ORDER, last: bool = False,
                    within: Sequence[str] = ()) -> DataFrame:
    """Only the rows that :func:`flag_first_copy` flags, for jobs that need no others.

    The row itself is aggregated, combined on the map side, so each is shuffled at
    most once.  ``within`` names columns that are equal for all copies of a key: rows
    already partitioned by them are not shuffled again.
    """
    keys = {f"_k{i}": F.col(k) if isinstance(k, str) else k for i, k in enumerate(key)}
    row = F.struct(*order, *[c for c in df.columns if c not in order])
    return (df.filter(eligible).withColumns(keys).groupBy(*within, *keys)
            .agg((F.max if last else F.min)(row).alias("_row"))
            .select(*[F.col("_row")[c].alias(c) for c in df.columns], F.lit(True).alias(flag)))


def flag_eligible(df: DataFrame, key: Sequence[Column | str], eligible: Column,
                  flag: str = "_first", order: Sequence[str] = ORDER,
                  last: bool = False) -> DataFrame:
    """:func:`flag_first_copy` for rows that hold no key twice: nothing is shuffled."""
    return df.withColumn(flag, F.coalesce(eligible, F.lit(False)))


def invalid_coordinates(lat: str = "lat", lon: str = "lon", require: bool = False) -> Column:
    """Latitude outside [-90, 90] or longitude outside [-180, 180].

    With ``require`` a null coordinate also fails; NaN always fails.
    """
    bad = ~(F.col(lat).between(-90.0, 90.0) & F.col(lon).between(-180.0, 180.0))
    if require:
        bad = F.coalesce(bad, F.lit(True))
    return bad


def run_instant(now: datetime | None = None) -> datetime:
    """The single processing instant stamped on every row of one run."""
    return now or datetime.now(timezone.utc)


def add_lineage(df: DataFrame, source: str, processed_at: datetime) -> DataFrame:
    """Stamp ``_processed_at`` (one instant per run) and ``_source``."""
    return df.withColumns({
        "_processed_at": F.lit(processed_at).cast("timestamp"),
        "_source": F.lit(source),
    })


def passed(tagged: DataFrame) -> DataFrame:
    """Rows of a tagged frame that passed every rule."""
    return tagged.filter(F.col(REJECT).isNull())


def rejected(tagged: DataFrame, raw_columns: Sequence[str]) -> DataFrame:
    """Rows that failed a rule: raw columns unchanged plus the first reason."""
    return tagged.filter(F.col(REJECT).isNotNull()).select(*raw_columns, REJECT)
