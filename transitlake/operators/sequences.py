"""Per-entity sequences split into time buckets.

Sequence logic (the previous and next reading of a bike, the n-th start of
a run) is ordered per entity.  A window over an entity's whole history puts
all of it in one task, so these helpers sort per (entity, bucket) instead,
typically a day, and stitch buckets together through one summary row per
(entity, bucket): a window over those summaries is bounded by the number of
buckets, not by the number of rows.  Rows within one (entity, bucket) are
assumed unique in their ordering columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def with_neighbours(df: DataFrame, entity: str, order: Sequence[str], carry: Sequence[str],
                    bucket: Column) -> DataFrame:
    """Add ``_prev`` and ``_next``: structs of (order..., carry...) of the
    entity's previous and next rows, null at the ends of its sequence."""
    row = F.struct(*[F.col(c) for c in (*order, *carry)])
    d = df.withColumn(BUCKET, bucket)
    w = Window.partitionBy(entity, BUCKET).orderBy(*order)
    d = d.withColumns({"_prev": F.lag(row).over(w), "_next": F.lead(row).over(w)})
    edges = d.groupBy(entity, BUCKET).agg(F.min(row).alias("_first"), F.max(row).alias("_last"))
    across = Window.partitionBy(entity).orderBy(BUCKET)
    edges = edges.select(entity, BUCKET, F.lag("_last").over(across).alias("_before"),
                         F.lead("_first").over(across).alias("_after"))
    return (d.join(edges, [entity, BUCKET], "left")
            .withColumns({"_prev": F.coalesce("_prev", "_before"),
                          "_next": F.coalesce("_next", "_after")})
            .drop("_before", "_after"))


def with_running_counts(df: DataFrame, entity: str, order: Sequence[str],
                        flags: dict[str, Column]) -> DataFrame:
    """Add, for each named flag, the number of the entity's rows up to and
    including this one where the flag holds.  ``df`` must carry
    :data:`BUCKET` (as left by :func:`with_neighbours`)."""
    d = df.withColumns({f"_f_{n}": F.coalesce(c, F.lit(False)).cast("long")
                        for n, c in flags.items()})
    w = (Window.partitionBy(entity, BUCKET).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumns({f"_in_{n}": F.sum(f"_f_{n}").over(w) for n in flags})
    totals = d.groupBy(entity, BUCKET).agg(*[F.sum(f"_f_{n}").alias(f"_t_{n}") for n in flags])
    before = Window.partitionBy(entity).orderBy(BUCKET).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(entity, BUCKET, *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in flags])
    d = d.join(offsets, [entity, BUCKET], "left")
    return (d.withColumns({n: F.col(f"_o_{n}") + F.col(f"_in_{n}") for n in flags})
            .drop(*[f"_{p}_{n}" for n in flags for p in ("f", "in", "o")]))
