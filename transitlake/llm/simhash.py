"""Near-duplicate documents by SimHash, found through anchor points.

A document's 64-bit fingerprint has a bit set where more than half of the
hashes of its word shingles have it.  Two documents are linked when their
fingerprints differ in at most ``MAX_BITS`` bits.

Links are searched without comparing all pairs.  The 64 bits fall into three
blocks, and of two linked fingerprints at least one block differs in one bit
at most.  In each block the words of a Hamming code serve as anchors: any
block value lies within one bit of exactly one anchor, its home (covering
radius 1).  A fingerprint goes to every anchor within covering radius plus
block threshold, two bits, so it meets each linked one at that one's home.
Comparisons happen there, and each anchor returns a spanning forest of its
links instead of all pairs.  Connected components then join documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.sources.staging import stage_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42

# First bit and width of each block.  Its low 15 bits are coded, the rest is
# part of the anchor as it is.
BLOCKS = ((0, 21), (21, 21), (42, 22))
CODED_BITS = 15
BLOCK_BITS = MAX_BITS // len(BLOCKS)

# Fingerprints of one anchor that a task compares at once.
TILE = 20_000


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: words split at ASCII white space, A-Z lower-cased.

    A text with fewer words than a shingle is one shingle; without words the
    fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = max(len(words) - shingle_words + 1, 1)
    ends = ends[min(shingle_words, len(words)) - 1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(
        starts[:last].tolist(), ends.tolist(), strict=True)), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for part in range(0, last, 65_536):
        bits = np.unpackbits(hashes[part:part + 65_536].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the fingerprint's bits as a signed long)."""
    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = np.fromiter((fingerprint(t, shingle_words) for t in batch["text"]),
                                 np.uint64, len(batch))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": values.view(np.int64)})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(fingerprints, f"doc_id {ids}, fp long")


def _syndrome(value: np.ndarray) -> np.ndarray:
    """Place (1 to 15) of the bit that parts a value from its anchor, 0 if none."""
    out = np.zeros_like(value)
    for place in range(1, CODED_BITS + 1):
        out ^= np.where(value >> np.uint64(place - 1) & np.uint64(1), np.uint64(place),
                        np.uint64(0))
    return out


def _home(value: np.ndarray) -> np.ndarray:
    """The anchor nearest to each block value."""
    place = _syndrome(value)
    flip = np.left_shift(np.uint64(1), np.maximum(place, 1).astype(np.uint64) - np.uint64(1))
    return np.where(place > 0, value ^ flip, value)


def anchors(fps: np.ndarray) -> pd.DataFrame:
    """The anchors of unsigned fingerprints: ``anchor``, ``fp``, ``home``.

    A linked partner differs from the fingerprint in at most one bit of some
    block, so the homes of the value and of its one-bit neighbours are all the
    anchors it has to visit.
    """
    parts = []
    for number, (first, width) in enumerate(BLOCKS):
        value = fps >> np.uint64(first) & np.uint64((1 << width) - 1)
        own = _home(value)
        near = np.stack([own] + [_home(value ^ np.uint64(1 << b)) for b in range(width)], axis=1)
        near.sort(axis=1)
        fresh = np.ones(near.shape, bool)
        fresh[:, 1:] = near[:, 1:] != near[:, :-1]
        row, column = np.nonzero(fresh)
        anchor = near[row, column]
        parts.append(pd.DataFrame({
            "anchor": (anchor | np.uint64(number << 32)).view(np.int64),
            "fp": fps[row].view(np.int64), "home": anchor == own[row]}))
    return pd.concat(parts, ignore_index=True)


def spanning_links(fps: np.ndarray, home: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all fingerprints of an anchor that belong together.

    ``fps`` are signed longs.  Each one at home is compared with all; a link is kept only where it joins
    two groups that were apart, so there are fewer links than fingerprints.
    """
    group = np.arange(len(fps))
    links = []
    for k in np.flatnonzero(home):
        near = np.flatnonzero(np.bitwise_count((fps ^ fps[k]).view(np.uint64)) <= MAX_BITS)
        if len(near) > 1:
            met, first = np.unique(group[near], return_index=True)
            if len(met) > 1:
                links += [(int(fps[k]), int(fps[near[f]])) for m, f in zip(met, first)
                          if m != group[k]]
                group[np.isin(group, met)] = group[k]
    return links


def linked_fingerprints(distinct: DataFrame, tile: int = TILE) -> DataFrame:
    """Links (``a``, ``b``) that connect distinct fingerprints ``fp``.

    An anchor with more than ``tile`` visitors is cut into tiles: visitors are
    dealt into parts and every two parts meet in one task, so memory stays
    bounded and no link is lost.
    """
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = batch["fp"].to_numpy().view(np.uint64)
            for part in range(0, len(fps), 4096):
                yield anchors(fps[part:part + 4096])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [link for fps, home in zip(batch["fps"], batch["homes"], strict=True)
                     for link in spanning_links(np.asarray(fps), np.asarray(home))]
            yield pd.DataFrame(np.array(found, np.int64).reshape(-1, 2), columns=["a", "b"])

    visits = distinct.select("fp").mapInPandas(visit, "anchor long, fp long, home boolean")
    crowded = (visits.groupBy("anchor").count().filter(F.col("count") > tile)
               .select("anchor", F.ceil(F.col("count") / tile).cast("int").alias("_parts")))
    parts = F.coalesce("_parts", F.lit(1))
    tiles = (visits.join(crowded, "anchor", "left")
             .withColumn("_part", F.pmod(F.xxhash64("fp"), parts).cast("int"))
             .withColumn("_other", F.explode(F.sequence(F.lit(0), parts - 1)))
             .groupBy("anchor", F.least("_part", "_other").alias("_low"),
                      F.greatest("_part", "_other").alias("_high"))
             .agg(F.collect_list("fp").alias("fps"), F.collect_list("home").alias("homes")))
    return (tiles.filter((F.size("fps") > 1) & F.exists("homes", lambda h: h))
            .select("fps", "homes").mapInPandas(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` of every document.

    The component is the smallest ``doc_id`` reachable over links, the document
    itself included.  Null and empty texts have fingerprint 0 and are linked
    like any others; repeated rows stay repeated.
    """
    prints = stage_table(add_fingerprints(docs, shingle_words), "fingerprints")
    nodes = stage_table(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")),
                        "distinct_fingerprints")
    links = stage_table(linked_fingerprints(nodes), "fingerprint_links")
    groups = connected_components(links)
    named = nodes.join(groups.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("root", "fp"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    # Stored, so that the last join reads plain tables and can split a hot fingerprint.
    named = stage_table(named.join(smallest, "root").select("fp", "component_id"), "components")
    return prints.join(named, "fp")


def keep_first_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id.

    Returns the columns of ``docs``.  Of rows that share a ``doc_id``, which
    are taken for one document, any one stays.
    """
    ids = near_duplicates(docs, shingle_words).groupBy(F.col("doc_id").alias("_copied_doc_id")).agg(
        (F.min("component_id") == F.col("doc_id")).alias("_first"), F.count("*").alias("_rows"))
    ids = stage_table(ids.filter("not _first or _rows > 1"), "copies")
    same = F.col("doc_id") == F.col("_copied_doc_id")
    return docs.join(ids, same, "left_anti").unionByName(
        docs.join(ids.filter("_first"), same, "left_semi").dropDuplicates(["doc_id"]))
