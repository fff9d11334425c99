"""Suffixes of a byte text in sorted order, by induced sorting on disk.

A suffix greater than its successor (L) or smaller (S) can be placed as soon as
the suffix one byte later is: reading the sorted suffixes upwards yields all
L suffixes in order, reading them downwards yields all S suffixes.  Only the
leftmost S suffixes of each run are compared with each other.  A suffix waits
for its turn in a priority queue as a tuple of its place and the length of the
prefix it shares with its neighbour.  Within one first byte tuples arrive in
order, so the queue is a row of first-in, first-out lists that move to disk
when they outgrow their share of memory: beside the text, memory holds one
chunk of tuples at a time.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np

TUPLE = np.dtype([("at", "<i8"), ("common", "u1")])
CHUNK = 1 << 17
# Tuples that wait in memory before they move to disk.
HELD_TUPLES = 1 << 21
_WORD = 8


class TupleQueue:
    """Tuples by the first byte of their suffix, each list first in, first out."""

    def __init__(self, held: int = HELD_TUPLES):
        self.limit, self.held = held, 0
        self.lists: list[list] = [[] for _ in range(256)]
        self.file = tempfile.TemporaryFile()

    def __enter__(self) -> TupleQueue:
        return self

    def __exit__(self, *_: object) -> None:
        self.file.close()

    def push(self, byte: int, tuples: np.ndarray) -> None:
        self.lists[byte].append(tuples)
        self.held += len(tuples)
        if self.held > self.limit:
            self._to_disk()

    def _to_disk(self) -> None:
        end = self.file.seek(0, 2)
        for parts in self.lists:
            for k, part in enumerate(parts):
                if isinstance(part, np.ndarray):
                    self.file.write(part.tobytes())
                    parts[k] = (end, len(part))
                    end += part.nbytes
        self.held = 0

    def _load(self, part: np.ndarray | tuple) -> np.ndarray:
        if isinstance(part, np.ndarray):
            return part
        self.file.seek(part[0])
        return np.frombuffer(self.file.read(part[1] * TUPLE.itemsize), TUPLE)

    def take(self, byte: int) -> Iterator[np.ndarray]:
        """All tuples of a first byte, those pushed meanwhile included."""
        while parts := self.lists[byte]:
            self.lists[byte] = []
            self.held -= sum(len(p) for p in parts if isinstance(p, np.ndarray))
            waiting: list[np.ndarray] = []
            for part in parts:  # small pushes are read together
                waiting.append(self._load(part))
                if sum(map(len, waiting)) >= CHUNK:
                    yield from _chunks(np.concatenate(waiting))
                    waiting = []
            if waiting:
                yield from _chunks(np.concatenate(waiting))

    def take_backwards(self, byte: int) -> Iterator[np.ndarray]:
        """The tuples of a first byte from last to first, each with the prefix it
        shares with the one before it in this order; the first shares 0."""
        parts, self.lists[byte] = self.lists[byte], []
        carried = 0
        for part in reversed(parts):
            tuples = self._load(part)[::-1].copy()
            shared = tuples["common"].copy()
            tuples["common"] = np.concatenate([[carried], shared[:-1]])
            carried = shared[-1]
            yield from _chunks(tuples)


def _chunks(tuples: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(0, len(tuples), CHUNK):
        yield tuples[k:k + CHUNK]


def _least(values: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving the least of ``values[first..last]`` for arrays of ranges."""
    levels = [values]
    while (width := 1 << len(levels)) <= len(values):
        half = width // 2
        level = values.copy()
        level[:len(values) - width + 1] = np.minimum(
            levels[-1][:len(values) - width + 1], levels[-1][half:len(values) - half + 1])
        levels.append(level)
    table = np.stack(levels)

    def query(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        k = np.frexp((last - first + 1).astype(np.float64))[1] - 1
        return np.minimum(table[k, first], table[k, last - (1 << k) + 1])

    return query


class _Inducer:
    """Pushes the suffix one byte before each suffix read, with its shared prefix."""

    def __init__(self, text: np.ndarray, queue: TupleQueue, depth: int, upwards: bool):
        self.text, self.queue, self.depth, self.upwards = text, queue, depth, upwards
        # Least prefix shared since the last push to each byte; -1 before the first.
        self.since = np.full(256, -1, np.int64)

    def read(self, byte: int, tuples: np.ndarray, same_byte: bool) -> None:
        """Take in the next suffixes in order; all begin with ``byte``."""
        before = tuples["at"] - 1
        first = self.text[before]
        wanted = first > byte if self.upwards else first < byte
        if same_byte:
            wanted |= first == byte
        wanted &= before >= 0
        common = tuples["common"]
        index = np.flatnonzero(wanted)
        if not len(index):
            self.since = np.minimum(self.since, common.min())
            return
        index = index[np.argsort(first[index], kind="stable")]
        bytes_ = first[index].astype(np.int64)
        opens = np.flatnonzero(np.diff(bytes_, prepend=-1))
        least = _least(common)
        start = np.concatenate([[0], index[:-1] + 1])
        start[opens] = 0
        shared = least(start, index).astype(np.int64)
        heads = bytes_[opens]
        shared[opens] = np.minimum(shared[opens], self.since[heads])
        self.since = np.minimum(self.since, common.min())
        ends = np.append(opens[1:], len(index)) - 1
        rest = index[ends] + 1
        after = np.full(len(rest), 255, np.int64)
        inside = rest < len(common)
        after[inside] = least(rest[inside], np.full(inside.sum(), len(common) - 1))
        self.since[heads] = after
        made = np.empty(len(index), TUPLE)
        made["at"], made["common"] = before[index], np.minimum(shared + 1, self.depth)
        for head, a, b in zip(heads.tolist(), opens.tolist(), (ends + 1).tolist(), strict=True):
            self.queue.push(head, made[a:b])


def _shared(text: np.ndarray, a: int, b: int, depth: int) -> int:
    """Length of the prefix that two suffixes share, at most ``depth``."""
    x, y = text[a:a + depth], text[b:b + depth]
    size = min(len(x), len(y))
    differ = np.flatnonzero(x[:size] != y[:size])
    return int(differ[0]) if len(differ) else size


def _leftmost(text: np.ndarray) -> np.ndarray:
    """Places of the S suffixes that follow an L suffix; the last place is one."""
    step = np.sign(np.diff(text.astype(np.int16), append=0)).astype(np.int8)
    step[-1] = 1
    known = np.where(step != 0, np.arange(len(text)), len(text) - 1)
    rising = step[np.minimum.accumulate(known[::-1])[::-1]] > 0
    return np.flatnonzero(rising[1:] & ~rising[:-1]) + 1


def _with_twin(group: np.ndarray) -> np.ndarray:
    """Places in a sorted array whose value stands there more than once."""
    new = np.diff(group, prepend=-1, append=-1) != 0
    return np.flatnonzero(~(new[1:] & new[:-1]))


def _sorted_leftmost(text: np.ndarray, depth: int) -> np.ndarray:
    """The leftmost S suffixes as tuples in order of their first ``depth`` bytes."""
    at = _leftmost(text)
    padded = np.concatenate([text, np.zeros(depth + _WORD, np.uint8)])
    words = np.ndarray(len(padded) - _WORD + 1, ">u8", padded.tobytes(), strides=(1,))
    key = words[at].astype(np.uint64)
    order = np.argsort(key)
    group = np.cumsum(np.diff(key[order], prepend=key[order[:1]]) != 0)
    tied = _with_twin(group)
    for k in range(_WORD, depth, _WORD):  # each word sorts what is equal up to it
        rows = order[tied]
        _, rank = np.unique(words[at[rows] + k].astype(np.uint64), return_inverse=True)
        key = group[tied] * len(rows) + rank
        by_key = np.argsort(key)
        order[tied] = rows[by_key]
        group[tied] = np.cumsum(np.diff(key[by_key], prepend=-1) != 0)
        tied = tied[_with_twin(group[tied])]
    out = np.zeros(len(at), TUPLE)
    out["at"] = at[order]
    pairs, shared = np.arange(1, len(at)), np.zeros(len(at), np.int64)
    for k in range(0, depth, _WORD):
        differ = (words[out["at"][pairs] + k] ^ words[out["at"][pairs - 1] + k]).astype(
            ">u8").view(np.uint8).reshape(-1, _WORD) != 0
        equal = ~differ.any(axis=1)
        shared[pairs] += np.where(equal, _WORD, differ.argmax(axis=1))
        pairs = pairs[equal]
    out["common"] = np.minimum(shared, depth)
    return out


def visit_suffixes(text: np.ndarray, depth: int, visit: Callable[[np.ndarray], None],
                   held: int = HELD_TUPLES) -> None:
    """Call ``visit`` with all suffixes of ``text`` but the last, the greatest first.

    Suffixes are in order of their first ``depth`` bytes (at most 254); their
    tuples hold the place and the length of the prefix shared with the suffix
    before, at most ``depth``.  ``text`` is an array of bytes that ends with its
    only 0 or holds single 0s between its parts as well.
    """
    if len(text) < 2:
        return
    seeds = _sorted_leftmost(text, depth)
    limits = np.searchsorted(text[seeds["at"]], np.arange(257))
    with TupleQueue(held) as greater, TupleQueue(held) as smaller, TupleQueue(held) as kept:
        upwards = _Inducer(text, greater, depth, upwards=True)
        for byte in range(256):
            last = None
            for tuples in greater.take(byte):
                kept.push(byte, tuples)
                upwards.read(byte, tuples, same_byte=True)
                last = int(tuples["at"][-1])
            for tuples in _chunks(seeds[limits[byte]:limits[byte + 1]]):
                if last is not None:
                    tuples = tuples.copy()
                    tuples["common"][0] = _shared(text, last, int(tuples["at"][0]), depth)
                    last = None
                upwards.read(byte, tuples, same_byte=False)
        downwards = _Inducer(text, smaller, depth, upwards=False)
        for byte in range(255, -1, -1):
            last = None
            for tuples in smaller.take(byte):
                visit(tuples)
                downwards.read(byte, tuples, same_byte=True)
                last = int(tuples["at"][-1])
            for tuples in kept.take_backwards(byte):
                if last is not None:
                    tuples["common"][0] = _shared(text, last, int(tuples["at"][0]), depth)
                    last = None
                visit(tuples)
                downwards.read(byte, tuples, same_byte=False)
