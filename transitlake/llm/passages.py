"""Removes passages that an earlier document already has, byte by byte.

A window of ``WINDOW`` bytes is repeated when it also starts in a document with a
smaller id.  Every window goes to a shard chosen by its least hashed run of
``GRAM`` bytes, so equal windows meet whatever stands around them, and
neighbouring windows with the same least run travel as one segment.  The runs'
hashes go ahead alone; only segments whose run another document has follow with
their text.  Each shard sorts the suffixes of its segments
(:mod:`transitlake.llm.suffix_order`); windows that share their whole length stand
side by side there.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.suffix_order import visit_suffixes

WINDOW = 50
GRAM = 24
# Text of the documents per shard.  Where all of it repeats, segments take up to
# five times as much.
SHARD_BYTES = 8 << 20
# Texts are cut into segments together up to this many bytes, and longer ones alone.
SLICE_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)
_PLACE_BITS = np.uint64(32)
# What travels to a shard; rows without a last column are settled and pass through.
_HASHES = "shard int, ids binary, places binary, hashes binary"
_SEGMENTS = "shard int, ids binary, places binary, sizes binary, text binary"
_SHARED = "group int, ids binary, places binary"
_NUMBERS = "_id long, _tag int, numbers binary"
_RUNS = "_id long, _tag int, run_start long, run_end long"
# Stands for a null id.
_NO_ID = -2 ** 63
# Bits of a place within a document; a row's tag stands above them.
_TAG_AT = 40


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``GRAM`` bytes from each place on."""
    eight = np.ndarray(len(data) - 7, "<u8", data.tobytes(), strides=(1,))
    count = len(data) - GRAM + 1
    out = np.zeros(count, np.uint64)
    for k in range(0, GRAM, 8):
        part = eight[k:k + count]
        out = (out ^ (out >> np.uint64(29)) ^ part ^ (part >> np.uint64(31))) * _MIX
    return (out ^ (out >> np.uint64(32))) * _MIX


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` values in a row."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def segments(texts: list[bytes]) -> tuple[np.ndarray, ...]:
    """Segments of some texts: text number, start, size, hash of the least gram."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < WINDOW:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    hashes = _gram_hashes(data)
    # The hash decides, and among equal ones the leftmost place.
    ranked = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    gram = (_sliding_least(ranked, WINDOW - GRAM + 1) & np.uint64(2 ** 32 - 1)).astype(np.int64)
    edge = np.zeros(len(data) + 1, np.int32)
    long = sizes >= WINDOW
    edge[begins[long]] += 1
    edge[(begins + sizes)[long] - WINDOW + 1] -= 1
    inside = np.cumsum(edge[:len(gram)]) > 0
    opens = inside & (np.diff(gram, prepend=-1) != 0)
    opens[begins[long]] = True
    first = np.flatnonzero(opens)
    stops = np.flatnonzero(np.append(opens[1:] | ~inside[1:], True) & inside) + 1
    owner = np.searchsorted(begins, first, side="right") - 1
    return owner, first - begins[owner], stops - first + WINDOW - 1, hashes[gram[first]]


def _slices(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows in order of their id, in slices of about ``SLICE_BYTES`` of text."""
    batch = batch.sort_values("_id", kind="stable")
    upto = batch["text"].map(len).cumsum() // SLICE_BYTES
    for _, rows in batch.groupby(upto):
        yield rows


def _by_shard(shard: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each shard that occurs."""
    order = np.argsort(shard, kind="stable")
    return np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(order) else []


def _pack(ids: np.ndarray, *columns: np.ndarray | bytes) -> list[bytes]:
    """Columns as compressed bytes; ids as differences, which are small where sorted."""
    return [zlib.compress(c if isinstance(c, bytes) else c.tobytes(), 1)
            for c in (np.diff(ids, prepend=0), *columns)]


def _unpack(packed: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(zlib.decompress, packed)), kind)


def _unpack_ids(packed: pd.Series) -> np.ndarray:
    parts = [np.frombuffer(zlib.decompress(p), np.int64).cumsum() for p in packed]
    return np.concatenate(parts) if parts else np.zeros(0, np.int64)


def _shard_of(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(33)).astype(np.int64) % shards


def _located(rows: pd.DataFrame, owner: np.ndarray, place: np.ndarray) -> tuple:
    """Each segment's document id, and its place with the row's tag."""
    tags = rows["_tag"].to_numpy(np.int64)[owner]
    return rows["_id"].to_numpy(np.int64)[owner], tags << _TAG_AT | place


def _send_hashes(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """Hashes of the segments of some documents, packed by shard.

    What two of these documents share is settled and needs no hash, so it can
    go to any shard; its hash is sent just twice to tell other documents.
    """
    owner, _, _, hashes = segments(rows["text"].tolist())
    ids, places = _located(rows, owner, np.arange(len(owner)) - np.searchsorted(owner, owner))
    seen = pd.Series(ids)
    same = seen.groupby(hashes)
    settled = (same.transform("min") != same.transform("max")).to_numpy()
    code = pd.Series(hashes)
    sent = np.flatnonzero(~settled | ~code.duplicated() | ~code.duplicated(keep="last"))
    out = []
    for part in _by_shard(_shard_of(hashes[sent], shards)):
        k = sent[part]
        # A shard's few hashes need no more than 32 bits; a chance hit only costs work.
        out.append([_shard_of(hashes[k[:1]], shards)[0],
                    *_pack(ids[k], places[k], hashes[k].astype(np.uint32))])
    if settled.any():
        out.append([ids[0] % shards, *_pack(ids[settled], places[settled]), None])
    return pd.DataFrame(out, columns=["shard", "ids", "places", "hashes"])


def _find_shared(rows: pd.DataFrame) -> pd.DataFrame:
    """The segments whose gram two documents have, packed by group of documents."""
    hashed = rows[rows["hashes"].notna()]
    ids, places = _unpack_ids(hashed["ids"]), _unpack(hashed["places"], np.int64)
    same = pd.Series(ids).groupby(_unpack(hashed["hashes"], np.uint32))
    shared = (same.transform("min") != same.transform("max")).to_numpy()
    settled = rows[rows["hashes"].isna()]
    ids = np.concatenate([ids[shared], _unpack_ids(settled["ids"])])
    places = np.concatenate([places[shared], _unpack(settled["places"], np.int64)])
    order = np.argsort(ids, kind="stable")
    ids, places = ids[order], places[order]
    groups = int(rows["groups"].iloc[0])
    parts = _by_shard(_shard_of(ids.astype(np.uint64), groups))
    out = [[_shard_of(ids[k[:1]].astype(np.uint64), groups)[0], *_pack(ids[k], places[k])] for k in parts]
    return pd.DataFrame(out, columns=["group", "ids", "places"])


def _by_document(rows: pd.DataFrame) -> pd.DataFrame:
    """Numbers of the shared segments of each document of a group."""
    ids, places = _unpack_ids(rows["ids"]), _unpack(rows["places"], np.int64)
    order = np.lexsort((places, ids))
    ids, tags, numbers = ids[order], places[order] >> _TAG_AT, places[order].astype(np.int32)
    first = np.flatnonzero((np.diff(ids, prepend=0) != 0) | (np.diff(tags, prepend=-1) != 0))
    return pd.DataFrame({"_id": ids[first], "_tag": tags[first],
                         "numbers": [n.tobytes() for n in np.split(numbers, first[1:])][:len(first)]})


def _later_copies(parts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Which segments equal, as a whole, one of a document with a smaller id."""
    order = np.argsort(ids, kind="stable").tolist()
    earliest: dict[bytes, int] = {}
    numbers = ids.tolist()
    for k in order:
        earliest.setdefault(parts[k], numbers[k])
    return np.array([earliest[p] < i for p, i in zip(parts, numbers, strict=True)], bool)


def _send_segments(rows: pd.DataFrame, shards: int) -> pd.DataFrame:
    """The segments of some documents that ``numbers`` names, packed by shard.

    A segment equal to one of a smaller id here is settled: it goes on without
    its text, to any shard.  A passage that many documents share thus sends its
    text once a slice.
    """
    texts = rows["text"].tolist()
    owner, start, size, hashes = segments(texts)
    first = np.searchsorted(owner, np.arange(len(texts)))
    chosen = np.unique(np.concatenate([np.frombuffer(n, np.int32) + f
                                       for n, f in zip(rows["numbers"], first, strict=True)]))
    owner, start, size, hashes = owner[chosen], start[chosen], size[chosen], hashes[chosen]
    ids, places = _located(rows, owner, start)
    parts = [texts[o][a:b] for o, a, b in zip(owner.tolist(), start.tolist(),
                                              (start + size).tolist(), strict=True)]
    settled = _later_copies(parts, ids)
    size, sent = size.astype(np.uint8), np.flatnonzero(~settled)
    out = []
    for part in _by_shard(_shard_of(hashes[sent], shards)):
        k = sent[part]
        out.append([_shard_of(hashes[k[:1]], shards)[0], *_pack(
            ids[k], places[k], size[k], b"".join([parts[j] for j in k.tolist()]))])
    if settled.any():
        out.append([ids[0] % shards, *_pack(ids[settled], places[settled], size[settled]), None])
    return pd.DataFrame(out, columns=["shard", "ids", "places", "sizes", "text"])


def _repeated(text: np.ndarray, ids: np.ndarray, begins: np.ndarray, sizes: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Places whose window also starts in a segment of a smaller id, and their segments.

    ``text`` holds the segments, each closed by a 0.
    """
    alike: list[np.ndarray] = []
    last = np.zeros(0, np.int64)

    def visit(tuples: np.ndarray) -> None:
        """Keep windows that equal a neighbour; -1 marks the first of each group."""
        nonlocal last
        same = tuples["common"] >= WINDOW
        # The first tuple of a chunk may belong with the last one before it.
        if same[0] and len(last):
            alike.append(np.stack([last, [-1]]))
        keep = same | np.append(same[1:], False)
        alike.append(np.stack([tuples["at"][keep], np.where(same[keep], 0, -1)]))
        last = np.zeros(0, np.int64) if keep[-1] else tuples["at"][-1:].copy()

    visit_suffixes(text, WINDOW, visit)
    at, opens = np.concatenate(alike, axis=1) if alike else np.zeros((2, 0), np.int64)
    owner = np.searchsorted(begins, at, side="right") - 1
    if len(at):
        first = np.flatnonzero(opens)
        least = np.minimum.reduceat(ids[owner], first)
        later = ids[owner] > np.repeat(least, np.diff(np.append(first, len(at))))
        # A window that reaches over the end of its segment is none.
        later &= at - begins[owner] + WINDOW <= sizes[owner]
        at, owner = at[later], owner[later]
    return at, owner


def _joined_runs(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pd.DataFrame:
    """Runs of the same document that touch or overlap, joined into one."""
    order = np.lexsort((starts, ids))
    ids, starts, ends = ids[order], starts[order], ends[order]
    # Later segments of a text also end later.
    opens = (np.diff(ids, prepend=0) != 0) | (starts > np.concatenate([[-1], ends[:-1]])[:len(ids)])
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(ids))[:len(first)] - 1
    place = (1 << _TAG_AT) - 1
    return pd.DataFrame({"_id": ids[first], "_tag": starts[first] >> _TAG_AT,
                         "run_start": starts[first] & place, "run_end": ends[last] & place})


def _sort_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """The repeated runs of one shard's segments."""
    sent, settled = rows[rows["text"].notna()], rows[rows["text"].isna()]
    ids, places = _unpack_ids(sent["ids"]), _unpack(sent["places"], np.int64)
    sizes = _unpack(sent["sizes"], np.uint8).astype(np.int64)
    joined, ends = _unpack(sent["text"], np.uint8).tobytes(), np.cumsum(sizes)
    parts = [joined[a:b] for a, b in zip((ends - sizes).tolist(), ends.tolist(), strict=True)]
    copies = _later_copies(parts, ids)
    whole = np.concatenate([places[copies], _unpack(settled["places"], np.int64)])
    whole_ids = np.concatenate([ids[copies], _unpack_ids(settled["ids"])])
    whole_ends = whole + np.concatenate([sizes[copies], _unpack(settled["sizes"], np.uint8)])
    # What is left of a passage with whole copies alone has nothing to match.
    rest = np.flatnonzero(~copies)
    gram = pd.Series(segments([parts[k] for k in rest.tolist()])[-1])
    rest = rest[gram.duplicated(keep=False).to_numpy()]
    ids, places, sizes = ids[rest], places[rest], sizes[rest]
    # Bytes move up by one, as UTF-8 has none of 255, so that 0 can close a segment.
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = np.zeros(len(ids) + sizes.sum(), np.uint8)
    inside = np.ones(len(text), bool)
    inside[begins + sizes] = False
    fresh = b"".join([parts[k] for k in rest.tolist()])
    text[inside] = np.frombuffer(fresh, np.uint8) + np.uint8(1)
    hits, owner = _repeated(text, ids, begins, sizes)
    starts = places[owner] + hits - begins[owner]
    return _joined_runs(np.concatenate([ids[owner], whole_ids]), np.concatenate([starts, whole]),
                        np.concatenate([starts + WINDOW, whole_ends]))


def _per_slice(work: Callable[[pd.DataFrame, int], pd.DataFrame], shards: int) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if "numbers" in batch:
                batch = batch[batch["numbers"].notna()]
            for rows in _slices(batch):
                yield work(rows, shards)

    return run


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with each text's repeated bytes taken out.

    Returns ``doc_id``, ``kept`` (the remaining bytes, which may cut a
    character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed runs that do
    not touch).  ``doc_id`` is a whole number; rows that share one are as old as
    each other and remove nothing from each other, and a null one counts as the
    smallest.  A null text is empty.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, runs in zip(batch["text"], batch["runs"], strict=True):
                kept, upto, spans = [], 0, 0
                for start, end in sorted(map(tuple, runs)) if runs is not None else ():
                    spans += start > upto or upto == 0
                    kept.append(text[upto:start])
                    upto = max(upto, end)
                left = b"".join([*kept, text[upto:]])
                out.append((left, len(text), len(text) - len(left), spans))
            columns = pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield pd.concat([batch[["_id"]].reset_index(drop=True), columns], axis=1)

    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = -(-total // SHARD_BYTES) or 1
    text, key = F.coalesce("text", F.lit("")), ["_id", "_tag"]
    # The tag, 23 bits of the text, tells rows with the same id apart.
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("_id"),
                       F.pmod(F.xxhash64(text), F.lit(2 ** 23)).cast("int").alias("_tag"),
                       text.cast("binary").alias("text"))
    numbers = (rows.mapInPandas(_per_slice(_send_hashes, shards), _HASHES)
               .withColumn("groups", F.lit(-(-shards // 8)))
               .groupBy("shard").applyInPandas(_find_shared, _SHARED)
               .groupBy("group").applyInPandas(_by_document, _NUMBERS))
    # Both joins deal the texts out by the same key, which Spark does once.
    runs = (rows.join(numbers, key, "left")
            .mapInPandas(_per_slice(_send_segments, shards), _SEGMENTS)
            .groupBy("shard").applyInPandas(_sort_shard, _RUNS)
            .groupBy(*key).agg(F.collect_list(F.array("run_start", "run_end")).alias("runs")))
    left = rows.join(runs, key, "left").mapInPandas(
        cut, "_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    doc_id = F.when(F.col("_id") != _NO_ID, F.col("_id")).cast(docs.schema["doc_id"].dataType)
    return left.select(doc_id.alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans")
