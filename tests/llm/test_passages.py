"""Repeated passages against a plain search, and suffix order against sorting."""

from __future__ import annotations

import numpy as np
import pytest

from tests.llm.builders import documents, odd_documents, prose
from transitlake.llm import passages, suffix_order


def plain_removal(rows: list[tuple]) -> list[tuple]:
    """(doc_id, n_bytes, n_removed, n_spans, kept) by looking up every window."""
    size, first = passages.WINDOW, {}
    texts = [(-2 ** 63 if i is None else i, i, (t or "").encode()) for i, t in rows]
    for order, _, text in texts:
        for p in range(len(text) - size + 1):
            window = text[p:p + size]
            first[window] = min(order, first.get(window, order))
    out = []
    for order, doc_id, text in texts:
        covered = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - size + 1):
            if first[text[p:p + size]] < order:
                covered[p:p + size] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~covered[:-1]])
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        out.append((doc_id, len(text), len(text) - len(kept), spans, kept))
    return sorted(out, key=str)


def removed(docs) -> list[tuple]:
    rows = passages.remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()
    return sorted([(*r[:4], bytes(r[4])) for r in rows], key=str)


def test_equals_a_plain_search(spark):
    shared, line = prose(1, 40), "x" * 49
    texts = [prose(2, 60) + shared, shared, shared[3:70] + "é" + shared[20:90], line, line, line + "x",
             line + "x", "ab" * 200, "b" + "ab" * 100, prose(3, 50) + shared[:49], prose(2, 60),
             shared + prose(4, 30) + shared]
    docs = documents(spark, texts).repartition(3)
    assert removed(docs) == plain_removal(list(enumerate(texts)))


def test_odd_rows(spark):
    docs = odd_documents(spark)
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    rows.append((None, prose(5, 80)))
    with_null = docs.select("doc_id", "text").union(spark.createDataFrame(rows[-1:], "a long, b string"))
    assert removed(with_null) == plain_removal(rows)
    assert removed(docs.limit(0)) == []


def test_many_copies_and_many_shards(spark, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(passages, "SLICE_BYTES", 3_000)
    common = prose(7, 30)
    texts = [prose(k, 20) + common + prose(k % 5, 25) for k in range(60)]
    assert removed(documents(spark, texts)) == plain_removal(list(enumerate(texts)))


@pytest.mark.parametrize("seed", range(30))
def test_suffix_order_equals_sorting(seed, monkeypatch):
    pick = np.random.default_rng(seed)
    monkeypatch.setattr(suffix_order, "CHUNK", int(pick.choice([3, 50, 1000])))
    text = pick.integers(1, pick.choice([2, 3, 200]), 300).astype(np.uint8)
    text[::37] = 0
    text[-1], depth, seen = 0, 20, []
    suffix_order.visit_suffixes(text, depth, lambda t: seen.append(t.copy()),
                                held=int(pick.choice([5, 10_000])))
    found = np.concatenate(seen)
    padded = text.tobytes() + bytes(depth)
    heads = [padded[p:p + depth] for p in found["at"]]
    assert sorted(found["at"]) == list(range(len(text) - 1))
    assert heads == sorted(heads, reverse=True)
    for a, b, common in zip(heads, heads[1:], found["common"][1:], strict=False):
        shared = next((k for k in range(depth) if a[k] != b[k]), depth)
        assert common == shared or 0 in a[:shared]
