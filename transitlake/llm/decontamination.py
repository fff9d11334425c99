"""Benchmark passages in training documents, found by winnowing.

A benchmark item leaks into a document where ``WINDOW`` consecutive words of
the item occur in it.  Both sides are reduced to fingerprints: of the hashes
of each ``GRAM`` consecutive words, the smallest in every sliding window is
kept.  A shared span of ``WINDOW`` words has the same window of hashes on both
sides and so the same smallest one, which guarantees a shared fingerprint.
Where fingerprints meet, the words around them are compared and the hit
extends over every window that the item really has.

Benchmarks are small beside a corpus, so documents stay where they are: the
items come to them in blocks of a bounded number of words, one pass over the
documents for each block.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from transitlake.llm.common import word_count

WINDOW = 10
GRAM = 5
# Words of benchmark items that are sent to the executors at once.
BLOCK_WORDS = 200_000

# ASCII letters and digits, and every byte of a non-ASCII character.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(32))


def split_words(text: str | None) -> list[bytes]:
    """Words of a text with A-Z lower-cased; none for null."""
    return _WORD.findall((text or "").encode("utf-8", "surrogatepass").lower())


def fingerprints(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Winnowed hashes of a text of ``WINDOW`` words or more, and their places."""
    codes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    grams = np.zeros(len(words) - GRAM + 1, np.uint64)
    for k in range(GRAM):
        grams = (grams ^ codes[k:k + len(grams)]) * _MIX[0]
        grams ^= grams >> _MIX[1]
    windows = np.lib.stride_tricks.sliding_window_view(grams, WINDOW - GRAM + 1)
    places = np.unique(windows.argmin(axis=1) + np.arange(len(windows)))
    return grams[places], places


class PassageIndex:
    """Windows of a block of benchmark items, reached by fingerprint."""

    def __init__(self, items: list[tuple[object, str | None]]):
        self.windows: dict[tuple[bytes, ...], list[int]] = defaultdict(list)
        self.short: dict[int, set[bytes]] = defaultdict(set)
        self.ids = [item for item, _ in items]
        prints = [np.zeros(0, np.uint64)]
        for number, (_, text) in enumerate(items):
            words = split_words(text)
            length = min(WINDOW, len(words))
            if not length:
                continue
            if length < WINDOW:
                self.short[length].add(words[0])
            else:
                prints.append(fingerprints(words)[0])
            for window in {tuple(words[k:k + length]) for k in range(len(words) - length + 1)}:
                self.windows[window].append(number)
        self.prints = np.unique(np.concatenate(prints))

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Start and length of the document's windows that may be an item's."""
        if len(self.prints) and len(words) >= WINDOW:
            hashes, places = fingerprints(words)
            at = np.searchsorted(self.prints, hashes).clip(max=len(self.prints) - 1)
            met = places[self.prints[at] == hashes]
            starts = (met[:, None] - np.arange(WINDOW - GRAM + 1)).ravel()
            for start in np.unique(starts[(starts >= 0) & (starts <= len(words) - WINDOW)]):
                yield int(start), WINDOW
        # Items shorter than a window are looked up by their first word.
        for length, firsts in self.short.items():
            for start in range(len(words) - length + 1):
                if words[start] in firsts:
                    yield start, length

    def search(self, words: list[bytes]) -> tuple[list[int], list[object]]:
        """Hit stretches as a flat list of starts and ends, and the items met."""
        met: set[int] = set()
        spans: list[tuple[int, int]] = []
        for start, length in self._candidates(words):
            owners = self.windows.get(tuple(words[start:start + length]))
            if owners:
                met.update(owners)
                spans.append((start, start + length))
        return merge_spans(spans), [self.ids[k] for k in sorted(met)]


def merge_spans(spans: list[tuple[int, int]]) -> list[int]:
    """Overlapping and touching spans as one, flat: start, end, start, end."""
    merged: list[int] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [start, end]
    return merged


@F.pandas_udf(ArrayType(LongType()))
def _merged(parts: pd.Series) -> pd.Series:
    """Spans of several blocks, one after the other, as merged spans."""
    return pd.Series([merge_spans(list(zip(p[::2], p[1::2], strict=True))) for p in parts])


def _merge_blocks(found: DataFrame, blocks: int) -> DataFrame:
    """One row per document from its rows of all blocks; repeated rows stay."""
    return (found.groupBy("doc_id", "text_hash", "n_words")
            .agg(_flat("spans"), _flat("items"), (F.count("*") / blocks).cast("int").alias("_rows"))
            .withColumn("spans", _merged("spans"))
            .withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("_rows"))))
            .drop("_row", "_rows"))


def _flat(name: str) -> Column:
    return F.flatten(F.collect_list(name)).alias(name)


def _search_block(docs: DataFrame, items: list[tuple[object, str | None]], item_type: str
                  ) -> DataFrame:
    index = PassageIndex(items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, text_hash in zip(batch["doc_id"], batch["text"],
                                               batch["text_hash"], strict=True):
                words = split_words(text)
                rows.append((doc_id, text_hash, len(words), *index.search(words)))
            yield pd.DataFrame(rows, columns=["doc_id", "text_hash", "n_words", "spans", "items"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInPandas(
        search, f"doc_id {ids}, text_hash long, n_words long, spans array<long>, "
                f"items array<{item_type}>")


def find_overlap(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS
                 ) -> DataFrame:
    """Hit words and benchmark items of every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``.  Returns ``doc_id``, ``n_words``, ``spans`` (hit stretches of
    words: start, end, start, end, ...), ``n_hit`` (words in them) and
    ``items`` (distinct ids).  An item shorter than a window counts where it
    occurs whole.  Null and empty texts have no words and are never hit.
    """
    total = benchmark.agg(F.sum(word_count(F.col("text")))).first()[0] or 0
    blocks = max(1, -(-total // block_words))
    item_type = benchmark.schema["item_id"].dataType.simpleString()
    parts = []
    for number in range(blocks):
        block = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number)
        items = [(r["item_id"], r["text"]) for r in block.select("item_id", "text").collect()]
        parts.append(_search_block(docs, items, item_type))
    found = parts[0]
    if blocks > 1:
        found = _merge_blocks(reduce(DataFrame.unionByName, parts), blocks)
    spans = F.col("spans")
    n_hit = F.aggregate(F.transform(spans, lambda v, i: F.when(i % 2 == 1, v).otherwise(-v)),
                        F.lit(0).cast("long"), lambda a, b: a + b)
    return found.withColumn("n_hit", n_hit).withColumn("items", F.array_distinct("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, block_words: int = BLOCK_WORDS
                      ) -> DataFrame:
    """The documents in which no benchmark passage occurs, with their columns."""
    hit = find_overlap(docs, benchmark, block_words).filter("n_hit > 0").select(
        F.col("doc_id").alias("_hit_doc_id"))
    return docs.join(hit, F.col("doc_id").eqNullSafe(F.col("_hit_doc_id")), "left_anti")
