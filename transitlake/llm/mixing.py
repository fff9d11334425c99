"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of shuffled documents.  A document leaves its queue at
a virtual finish time: the words of its source up to and with it, divided by
the source's target.  Read in the order of these times, every stretch of the
mix holds the sources in their target proportions, and cutting the order at
the total budget leaves each source at its target; what a long document at the
cut leaves open goes to later ones that fit.  A source whose target is
above its size starts again from its first document, ``max_repeats`` times at
most.

Positions are running totals that no single task computes for a whole source,
and only sizes and ids take part in them; texts move once, into their place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.common import running_total, word_count
from transitlake.sources.staging import stage_table

# Buckets of the running totals: one task sorts about a thousandth of a source.
BUCKETS = 1024
# Targets are fractions; a gap this close to a whole number of words counts as whole.
ROUNDING = 0.001


def source_targets(sizes: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """``source``, ``source_size``, ``target`` and a number for each source.

    Sources in code point order (null last) take the ``weights`` in turn and
    share the total size by them.  A target stops at ``max_repeats`` times its
    source, and what is above goes to the others by weight.  That is a common
    level per weight, found by going through the sources from the least room
    per weight upwards.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.array(*map(F.lit, weights))[(F.col("_source") % len(weights))]
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("_source", F.row_number().over(by_name) - 1)
               .withColumn("_weight", weight.cast("double"))
               .withColumn("_cap", (F.col("source_size") * max_repeats).cast("double"))
               .withColumn("_room", F.col("_cap") / F.col("_weight")))
    upwards = Window.orderBy("_room", "_source")
    full = F.coalesce(F.sum("_cap").over(upwards.rowsBetween(Window.unboundedPreceding, -1)),
                      F.lit(0.0))
    rest = F.sum("_weight").over(upwards.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.col("_full")) / F.col("_rest")
    # The level rises while sources are filled up and falls once they have room.
    return (sources.withColumn("_full", full).withColumn("_rest", rest)
            .withColumn("_level", level)
            .withColumn("target", F.least(
                "_cap", F.max("_level").over(everything) * F.col("_weight")))
            .select("source", "source_size", "target", "_source"))


def _epochs(cut: Column, max_repeats: int) -> Column:
    """How often a document is taken when the mix is cut at a finish time."""
    return sum((F.coalesce(_finish(F.lit(k)) <= cut, F.lit(False)).cast("int")
                for k in range(max_repeats)), F.lit(0))


def _finish(epoch: Column) -> Column:
    """Virtual finish time in a pass over the source; null for empty sources."""
    return F.try_divide(epoch * F.col("source_size") + F.col("_position"), F.col("target"))


def plan_mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
             seed: int = 42) -> DataFrame:
    """What the mix takes of each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``rows`` (documents equal
    in those three, which are taken together), ``source_size``, ``target``,
    ``epochs`` (times taken) and ``_position``.  A null text has size 0 and a
    source without words is taken 0 times.  ``seed`` decides the shuffle.
    """
    sized = stage_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                        .groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
                        .withColumn("_words", F.col("size") * F.col("rows")), "mix_sizes")
    totals = source_targets(sized.select("source", F.col("_words").alias("size")), weights,
                            max_repeats).withColumnRenamed("source", "_name").checkpoint()
    shuffled = (sized.join(totals, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
                .withColumn("_turn", F.xxhash64(F.col("doc_id"), F.lit(seed)))
                .withColumn("_bucket", F.pmod("_turn", F.lit(BUCKETS))))
    placed = stage_table(running_total(shuffled, "_words", "_bucket", ["_turn", "doc_id", "size"],
                                       "_position", within=["_source"]), "mix_positions")
    # Passes beyond the target start after time 1, where the budget is spent.
    copies = (placed.withColumn("_epoch", F.explode(F.array(*map(F.lit, range(max_repeats)))))
              .withColumn("_finish", _finish(F.col("_epoch")))
              .filter(F.col("_finish") < 1 + F.try_divide("_words", "target"))
              .withColumn("_step", F.floor(F.col("_finish") * BUCKETS)))
    budget = totals.agg(F.sum("source_size")).first()[0] or 0
    spent = running_total(copies.select("_words", "_finish", "_step", "_turn", "doc_id"),
                          "_words", "_step", ["_finish", "_turn", "doc_id"], "_spent")
    cut = spent.filter(F.col("_spent") <= budget).agg(F.max("_finish")).first()[0]
    # At time 1 a source stands at its target; the last document must not pass it.
    cut = F.least(F.lit(cut).cast("double"), F.lit(1.0))
    plan = placed.withColumn("epochs", _epochs(cut, max_repeats))
    return _fill_gaps(plan, max_repeats).drop("_words", "_bucket", "_source", "_turn")


def _fill_gaps(plan: DataFrame, max_repeats: int) -> DataFrame:
    """Take further documents until none fits what its source has left.

    A long document at the cut leaves its source below the target.  Each pass
    lets the documents that fit the gap move up in the order of the queue and
    takes them as far as they fill it.  The first one always does, so every
    pass narrows each gap that can be narrowed.
    """
    while True:
        taken = plan.groupBy("_source").agg(
            F.floor(F.first("target") - F.sum(F.col("_words") * F.col("epochs")) + ROUNDING)
            .alias("_gap"))
        fits = (F.col("_words") > 0) & (F.col("_words") <= F.col("_gap")) & (
            F.col("epochs") < max_repeats)
        offered = stage_table(plan.join(taken, "_source").withColumns({
            "_offer": F.when(fits, F.col("_words")).otherwise(0),
            "_step": F.coalesce(F.floor(_finish(F.col("epochs")) * BUCKETS), F.lit(0)),
            "_next": _finish(F.col("epochs"))}), "mix_gaps")
        if offered.filter("_offer > 0").isEmpty():
            return plan
        plan = running_total(offered, "_offer", "_step", ["_next", "_turn", "doc_id", "size"],
                             "_filled", within=["_source"]).withColumn(
            "epochs", F.col("epochs") + F.when(
                (F.col("_offer") > 0) & (F.col("_filled") <= F.col("_gap")), 1).otherwise(0)
        ).drop("_gap", "_offer", "_step", "_next", "_filled")


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_repeats: int = 3,
                seed: int = 42) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, in the order of the queue.

    A document taken several times stands there as often.  Needs ``doc_id``,
    ``source`` and ``text``; an empty table gives an empty table.
    """
    plan = plan_mix(docs, weights, max_repeats, seed).filter("epochs > 0").select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_from"), F.col("size").alias("_size"),
        F.transform(F.sequence(F.lit(0), F.col("epochs") - 1), _finish).alias("_times"))
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("_doc"),
                         F.col("source").alias("_source"), word_count(F.col("text")).alias("_words"))
    taken = packed.join(plan, F.col("_doc").eqNullSafe(F.col("_id"))
                        & F.col("_source").eqNullSafe(F.col("_from"))
                        & (F.col("_words") == F.col("_size")))
    return (taken.select("doc", "_doc", F.explode("_times").alias("_time"))
            .orderBy("_time", "_doc").select("doc.*"))
