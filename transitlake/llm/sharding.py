"""Shards of near-equal size that keep linked documents together.

Groups larger than a small part of a shard are few.  They are packed first, the
largest first, each into one shard where it fits and else into as few as it can.

All others are placed by balanced label propagation: documents start in shards
by a hash of their id.  In each round the members of a group look where most of
their group's bytes are, among the shards with room, and move there as far as
the room allows; they also leave a full shard for an open one that holds as much
of the group.  Every move brings more of a group together, so the rounds come to
rest.

A group that is still split then, because all its shards are full, is taken out
and placed last, as a whole, with the documents without links; these level the
shards out.  Only a group at the border of two shards is cut there.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from transitlake.llm.common import running_total
from transitlake.sources.staging import stage_table

BUCKETS = 1024
# A bundle holds at most about this part of a shard's bytes and of its documents.
BUNDLES_PER_SHARD = 64


def _pack(bundles: Iterable[Row], room: list[float]) -> list[tuple]:
    """Shards of the bundles (``group``, ``_part``, ``bytes``) of large groups.

    Takes their bytes from ``room``.  A bundle that fits nowhere gets no shard.
    """
    groups: dict = {}
    for bundle in bundles:
        groups.setdefault(bundle["group"], []).append(bundle)
    sized = [(sum(b["bytes"] for b in members), members) for members in groups.values()]
    packed = []
    for total, members in sorted(sized, key=lambda g: (-g[0], str(g[1][0]["group"]))):
        fitting = [k for k, free in enumerate(room) if free >= total]
        # The tightest shard that takes the whole group, else the emptiest ones in turn.
        shard = min(fitting, key=room.__getitem__) if fitting else room.index(max(room))
        for bundle in sorted(members, key=lambda b: b["_part"]):
            if room[shard] < bundle["bytes"]:
                shard = room.index(max(room))
            if room[shard] >= bundle["bytes"]:
                room[shard] -= bundle["bytes"]
                packed.append((bundle["group"], bundle["_part"], shard))
    return packed


def _propagate(bundles: DataFrame, capacities: DataFrame, least: float, rounds: int) -> DataFrame:
    """Move bundles (``group``, ``start``, ``bytes``, ``shard``) together.

    A shard with less room than ``least`` counts as full.
    """
    for _ in range(rounds):
        load = bundles.groupBy("shard").agg(F.sum("bytes").alias("load"))
        room = capacities.join(load, "shard", "left").select(
            "shard", (F.col("capacity") - F.coalesce("load", F.lit(0))).alias("room")).checkpoint()
        # Equal votes are decided by a hash, which spreads the groups over the shards.
        votes = (bundles.groupBy("group", "shard").agg(F.sum("bytes").alias("votes"))
                 .join(F.broadcast(room), "shard")
                 .select("group", "shard", (F.col("room") >= least).alias("open"),
                         F.struct("votes", F.xxhash64("group", "shard").alias("tie")).alias("rank")))
        best = votes.filter("open").groupBy("group").agg(
            F.max(F.struct("rank", "shard")).alias("best")).select(
            "group", F.col("best.rank").alias("most"), F.col("best.shard").alias("target"))
        wishes = (bundles.join(votes, ["group", "shard"]).join(best, "group")
                  .filter((F.col("target") != F.col("shard")) & (
                      (F.col("most") > F.col("rank")) | (
                          ~F.col("open") & (F.col("most.votes") == F.col("rank.votes")))))
                  .select("group", "start", "bytes", "target",
                          F.pmod(F.xxhash64("group"), F.lit(BUCKETS)).alias("_bucket")))
        moves = (running_total(wishes, "bytes", "_bucket", ["group", "start"], "_upto", ["target"])
                 .join(F.broadcast(room.withColumnRenamed("shard", "target")), "target")
                 .filter("_upto <= room").select("group", "start", "target"))
        moved = bundles.join(moves, ["group", "start"], "left")
        # Files, unlike checkpoints, do not pass the constraints of all rounds to the optimizer.
        bundles = stage_table(moved.withColumn("shard", F.coalesce("target", "shard")).withColumn(
            "_moved", F.col("target").isNotNull()).drop("target"), "bundles")
        still = bundles.filter("_moved").isEmpty()
        bundles = bundles.drop("_moved")
        if still:
            break
    return bundles


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = 12) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in it).

    ``docs`` has ``doc_id``, ``size`` (bytes, above 0) and ``group`` (documents
    of equal value are linked, null has no links); other columns are kept.  The
    bytes of any two shards differ by about one document.  Repeated rows are
    documents of their own; an empty table gives an empty table.
    """
    spark = docs.sparkSession
    docs = docs.withColumn("_start", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    total, count = docs.agg(F.sum("size"), F.count("*")).first()
    if not total:
        return docs.withColumns({"shard": F.col("_start"), "slot": F.lit(0).cast("long")}).drop(
            "_start")
    capacity = total / shards
    share = F.greatest(F.col("_bytes") / capacity, F.col("_members") / (count / shards))
    linked = stage_table(docs.filter("group is not null").groupBy("group").agg(
        F.sum("size").alias("_bytes"), F.count("*").alias("_members")).filter("_members > 1")
        .select("group", F.ceil(share * BUNDLES_PER_SHARD).cast("int").alias("_parts")),
        "linked_groups")
    joined = stage_table(docs.join(linked, "group", "left").withColumn(
        "_part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.coalesce("_parts", F.lit(1)))
        .cast("int")), "linked_documents")

    room = [capacity] * shards
    large = joined.filter("_parts > 1").groupBy("group", "_part").agg(F.sum("size").alias("bytes"))
    places = large.select("group", "_part", F.lit(0).alias("shard")).schema
    packed = spark.createDataFrame(_pack(large.collect(), room), places)
    capacities = spark.createDataFrame(list(enumerate(room)), "shard int, capacity double")
    bundles = joined.filter("_parts = 1").groupBy("group", F.col("_start").alias("start")).agg(
        F.sum("size").alias("bytes")).withColumn("shard", F.col("start")).checkpoint()
    together = (_propagate(bundles, capacities, capacity / BUNDLES_PER_SHARD, rounds)
                .groupBy("group").agg(F.sum("bytes").alias("bytes"), F.min("shard").alias("shard"),
                                      F.max("shard").alias("_last"))
                .filter("shard = _last").drop("_last")
                .withColumn("_bucket", F.pmod(F.xxhash64("group"), F.lit(BUCKETS))))
    settled = stage_table(
        running_total(together, "bytes", "_bucket", ["group"], "_upto", ["shard"])
        .join(F.broadcast(capacities), "shard").filter("_upto <= capacity")
        .select("group", F.lit(0).alias("_part"), "shard", "bytes"), "settled_groups")
    for shard, load in settled.groupBy("shard").agg(F.sum("bytes")).collect():
        room[shard] -= load

    # The rest levels out, the members of a group one after the other.
    placed = stage_table(joined.join(settled.drop("bytes").unionByName(packed), ["group", "_part"],
                                     "left"), "placed_documents")
    free = placed.filter("shard is null").withColumn("_turn", F.when(
        F.col("_parts").isNull(), F.xxhash64("doc_id", F.lit(2))).otherwise(
        F.xxhash64("group", "_part"))).withColumn("_bucket", F.pmod("_turn", F.lit(BUCKETS)))
    free = running_total(free, "size", "_bucket", ["_turn", "doc_id", "size"], "_upto")
    middle, level, edges = F.col("_upto") - F.col("size") / 2, 0.0, []
    for number in range(shards - 1):
        level += room[number]
        edges.append((middle > level).cast("int"))
    level_out = free.withColumn("shard", sum(edges, F.lit(0))).drop("_turn", "_bucket", "_upto")
    whole = stage_table(placed.filter("shard is not null").unionByName(level_out).withColumn(
        "_turn", F.xxhash64("doc_id", F.lit(2))).withColumn(
        "_bucket", F.pmod("_turn", F.lit(BUCKETS))), "shards")
    numbered = running_total(whole.withColumn("_one", F.lit(1).cast("long")), "_one", "_bucket",
                             ["_turn", "doc_id", "size"], "slot", ["shard"])
    return numbered.withColumn("slot", F.col("slot") - 1).drop(
        "_one", "_bucket", "_turn", "_part", "_parts", "_start")
