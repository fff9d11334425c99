"""Centroid clustering of vectors, with zone maps along a space-filling curve.

Vectors are laid along a Hilbert curve through their leading directions and
packed into blocks, each with the least and greatest value of every component.
For a whole block at once, the box tells which centroids can be nearest to any
vector inside; only those are compared with the vectors.  All arithmetic is on
integers, so the clusters do not depend on how the input is split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.sources.staging import stage_table

BLOCK_ROWS = 128
# The curve runs through this many directions, at this many bits each.
CURVE_DIMS, CURVE_BITS = 8, 7
_BLOCKS = "ids array<{}>, vectors binary, low binary, high binary"


@dataclass
class Clustering:
    """Blocks of vectors with the final centroids, cluster sizes and summed distances."""

    blocks: DataFrame
    centroids: np.ndarray
    sizes: np.ndarray
    inertia: np.ndarray


def integer_vectors(table: DataFrame, column: str, dims: int, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``, each component as ``floor(scale * x)``.

    Vectors that are null, of another length or with a null, NaN or infinite
    component are left out.  Components must stay below 2**26 after scaling,
    so that squared distances fit a long.
    """
    usable = (F.size(column) == dims) & F.forall(
        column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return table.filter(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform(column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of points with whole coordinates below ``2**bits``.

    Works from the highest bit down: every set bit flips the coordinates
    below it and every clear one swaps them with the first, which turns the
    curve's cell into place; a Gray code then orders the cells.
    """
    axes = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap = np.where(is_set, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(is_set, low, swap)
            axis ^= swap
    planes = (axes[None] >> np.arange(bits - 1, -1, -1)[:, None, None] & 1).reshape(-1, len(points))
    planes = np.bitwise_xor.accumulate(planes, axis=0)
    return (planes << np.arange(len(planes) - 1, -1, -1)[:, None]).sum(axis=0)


def pack_blocks(vectors: DataFrame, sample: np.ndarray) -> DataFrame:
    """Blocks of neighbours on the curve: ``ids``, ``vectors``, ``low``, ``high``.

    The directions and the range of the curve come from ``sample``, a few of
    the vectors.  Equal vectors are split by their id, so a vector that many
    rows repeat does not fill one task.
    """
    centre = sample.mean(axis=0)
    _, spread, axes = np.linalg.svd(sample - centre, full_matrices=False)
    axes = axes[:CURVE_DIMS]
    reach = 3 * max(spread[0] / np.sqrt(len(sample)), 1.0)
    cells = 1 << CURVE_BITS

    @F.pandas_udf("long")
    def place(rows: pd.Series) -> pd.Series:
        near = (np.stack(rows.to_numpy()) - centre) @ axes.T
        grid = np.clip((near + reach) * (cells / (2 * reach)), 0, cells - 1)
        return pd.Series(hilbert_index(grid.astype(np.int64), CURVE_BITS))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            matrix = np.stack(batch["vector"].to_numpy()).astype("<i8")
            cuts = range(0, len(batch), BLOCK_ROWS)
            parts = [matrix[k:k + BLOCK_ROWS] for k in cuts]
            yield pd.DataFrame({
                "ids": [batch["vec_id"].iloc[k:k + BLOCK_ROWS].tolist() for k in cuts],
                "vectors": [p.tobytes() for p in parts],
                "low": [p.min(axis=0).tobytes() for p in parts],
                "high": [p.max(axis=0).tobytes() for p in parts]})

    ids = vectors.schema["vec_id"].dataType.simpleString()
    placed = vectors.withColumn("_place", place("vector"))
    order = ["_place", F.xxhash64("vec_id")]
    return placed.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "vec_id", "vector").mapInPandas(pack, _BLOCKS.format(ids))


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector in the box.

    The centroid nearest to the middle of the box rules out every other one
    that is farther away even from the corner that suits it best.
    """
    middle = (low + high) / 2
    best = centroids[np.argmin(((centroids - middle) ** 2).sum(axis=1))]
    ahead = centroids - best
    corner = np.where(ahead > 0, high, low)
    margin = (centroids ** 2).sum(axis=1) - (best ** 2).sum() - 2 * (ahead * corner).sum(axis=1)
    return np.flatnonzero(margin <= 0)


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray
            ) -> tuple[np.ndarray, np.ndarray]:
    """Number of and squared distance to each vector's nearest centroid (ties: the first)."""
    able = candidates(low, high, centroids)
    near = centroids[able]
    # Products of small numbers are exact as doubles, which multiply much faster.
    small = max(-low.min(), high.max(), np.abs(near).max()) < 2 ** 22
    kind = np.float64 if small else np.int64
    cross = (vectors.astype(kind) @ near.T.astype(kind)).astype(np.int64)
    distance = (vectors ** 2).sum(axis=1)[:, None] - 2 * cross + (near ** 2).sum(axis=1)
    pick = distance.argmin(axis=1)
    return able[pick], distance[np.arange(len(vectors)), pick]


def _assigned(batches: Iterator[pd.DataFrame], centroids: np.ndarray) -> Iterator[tuple]:
    for batch in batches:
        for row in batch.itertuples(index=False):
            low, high = (np.frombuffer(b, "<i8") for b in (row.low, row.high))
            vectors = np.frombuffer(row.vectors, "<i8").reshape(-1, len(low))
            yield row.ids, vectors, *nearest(vectors, low, high, centroids)


def _totals(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Per centroid: number of vectors, summed distance, sum of each component.

    Every task adds up its own blocks; what reaches the driver is one number
    per centroid and component, whatever the number of vectors.
    """
    k, dims = centroids.shape

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((k, dims + 2), np.int64)
        for _, vectors, cluster, distance in _assigned(batches, centroids):
            np.add.at(sums, cluster, np.column_stack([np.ones_like(distance), distance, vectors]))
        yield pd.DataFrame({"at": np.arange(sums.size), "total": sums.ravel()})

    parts = blocks.mapInPandas(add_up, "at int, total long").groupBy("at").agg(F.sum("total"))
    out = np.zeros(k * (dims + 2), np.int64)
    for at, total in parts.collect():
        out[at] = total
    return out.reshape(k, dims + 2)


def fit(vectors: DataFrame, k: int, rounds: int, first: Column) -> Clustering | None:
    """Cluster ``vectors`` (``vec_id``, ``vector``) around ``k`` centroids.

    The centroids start as the ``k`` vectors that come first by ``first``.  Each
    round gives every vector to its nearest centroid (ties: the smaller number)
    and moves each centroid that has vectors to their mean, rounded down.
    Fewer than ``k`` vectors give fewer centroids; no vectors give None.
    """
    # Repeated ids are told apart by their components.
    starts = vectors.orderBy(first, "vector").limit(k).select("vector").collect()
    if not starts:
        return None
    centroids = np.array([r[0] for r in starts], np.int64)
    blocks = stage_table(pack_blocks(vectors, centroids), "vector_blocks")
    for _ in range(rounds):
        totals = _totals(blocks, centroids)
        held = totals[:, 0] > 0
        centroids[held] = totals[held, 2:] // totals[held, :1]
    totals = _totals(blocks, centroids)
    return Clustering(blocks, centroids, totals[:, 0], totals[:, 1])


def assign(found: Clustering) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector."""
    centroids = found.centroids

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for ids, _, cluster, distance in _assigned(batches, centroids):
            yield pd.DataFrame({"vec_id": ids, "cluster": cluster, "distance": distance})

    ids = found.blocks.schema["ids"].dataType.elementType.simpleString()
    return found.blocks.mapInPandas(label, f"vec_id {ids}, cluster int, distance long")
