"""Words of many texts as numpy arrays, for models that read every word."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_PAD = 8
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
# An odd number and its inverse modulo 2**64.
_BASE = 0xBF58476D1CE4E5B9
_INVERSE = pow(_BASE, -1, 1 << 64)


@dataclass
class Words:
    """Words of a batch of texts; ``first[d]:first[d + 1]`` are those of text ``d``,
    whose bytes begin at ``places[d]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    places: np.ndarray

    def _eight(self, places: np.ndarray) -> np.ndarray:
        """The eight bytes from each place on as one number."""
        view = np.ndarray(len(self.data) - _PAD + 1, "<u8", self.data.tobytes(), strides=(1,))
        return view[places]

    def hashed(self, bits: int) -> np.ndarray:
        """The table row, below ``2**bits``, of each word, from all its bytes."""
        powers = np.full((2, len(self.data)), [[_BASE], [_INVERSE]], np.uint64).cumprod(axis=1)
        upto = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers[0] * self.data)])
        return _row((upto[self.ends] - upto[self.starts]) * powers[1][self.starts], bits)

    def grams(self, length: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Table rows of the ``length`` (at most 8) bytes from each place of each word.

        Also returns where each word's rows start.  A shorter word is one gram.
        """
        size = self.ends - self.starts
        counts = np.maximum(size - length + 1, 1)
        first = np.cumsum(counts) - counts
        places = np.arange(counts.sum()) + np.repeat(self.starts - first, counts)
        masks = np.repeat(_MASKS[np.minimum(size, length)], counts)
        return _row((self._eight(places) & masks) + np.uint64(length), bits), first


def _row(key: np.ndarray, bits: int) -> np.ndarray:
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (key >> np.uint64(64 - bits)).astype(np.int64)


def find_words(texts: Sequence[str | None], inside: np.ndarray, lower: bool) -> Words:
    """Runs of the byte values marked in ``inside`` (256 flags), which leave out
    the line break; with ``lower`` A-Z are lower-cased.  Null has no words."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    joined = b"\n".join([b"", *encoded, b"\0" * _PAD])
    data = np.frombuffer(joined.lower() if lower else joined, np.uint8)
    mask = inside[data]
    mask[len(data) - _PAD:] = False
    edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    places = np.cumsum([1, *(len(e) + 1 for e in encoded)])
    return Words(data, starts, ends, np.searchsorted(starts, places), places)
