"""Toxicity scores from a bidirectional gated recurrent network.

Every word is given to the network as weights of evidence, learned from the
labelled documents: one for the word and, for each of a few lengths, the highest
of all byte sequences in it.  These carry over to words never seen and to scripts
without spaces, where a whole passage is one word.  Two gated recurrent layers
read a window of words from both ends, attention picks the words that matter,
and a logistic output scores the window.  A document is as toxic as its worst
window, and windows overlap by half, so no passage is cut at every window.

The network is trained in numpy on a bounded sample of labelled documents and
is small; it travels with the scoring function.  Scoring reads whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from transitlake.llm.words import Words, find_words

# Labelled documents that a model is trained on, at most.
TRAINING_DOCS = 4000
WINDOW = 32
STRIDE = WINDOW // 2
TABLE_BITS = 17
GRAMS = (4, 5, 6, 7)
INPUTS = 1 + len(GRAMS)
HIDDEN = 6
# Documents that the evidence of a word starts from, of average toxicity.
PRIOR_DOCS = 2.0
# The same for a byte sequence: the highest of many is often high by chance.
GRAM_PRIOR_DOCS = 10.0
FOLDS = 10
# Texts whose byte sequences are in memory at once in training.
CHUNK = 200

LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = True


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Evidence tables and weights; ``weights`` has those of both directions."""

    evidence: np.ndarray
    weights: dict[str, np.ndarray]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The score of each whole text, from 0 to 1."""
        words = find_words(texts, LETTERS, lower=True)
        first, inputs = words.first, _inputs(self.evidence, words)
        starts, owner = _windows(first)
        out = np.zeros(len(texts), np.float32)
        for at in range(0, len(starts), 4096):
            part = starts[at:at + 4096], owner[at:at + 4096]
            np.maximum.at(out, part[1], _sigmoid(_forward(self.weights, inputs[
                _places(part[0], first[part[1] + 1], len(inputs))])[0]))
        return out


def _columns(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each input the table rows of all words, and where each word's start."""
    yield words.hashed(TABLE_BITS), np.arange(len(words.starts))
    for length in GRAMS:
        yield words.grams(length, TABLE_BITS)


def _inputs(evidence: np.ndarray, words: Words) -> np.ndarray:
    """Evidence of every word, and a last row of none that fills up short windows."""
    out = np.zeros((len(words.starts) + 1, INPUTS), np.float32)
    if len(words.starts):
        for column, (rows, starts) in enumerate(_columns(words)):
            out[:-1, column] = np.maximum.reduceat(evidence[column][rows], starts)
    return out


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and text of all windows; a text has one at least."""
    sizes = np.diff(first)
    counts = np.maximum(1, -(-(sizes - STRIDE) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return first[owner] + number * STRIDE, owner


def _places(starts: np.ndarray, ends: np.ndarray, filler: int) -> np.ndarray:
    """Word places of windows by step; beyond the text's end that of the filler row."""
    places = starts[None, :] + np.arange(WINDOW)[:, None]
    return np.where(places < ends[None, :], places, filler - 1)


def _read(x: np.ndarray, w: dict[str, np.ndarray], side: str) -> tuple[np.ndarray, list]:
    """States of one gated layer after each step, and what going back needs."""
    gates = x @ w["x" + side] + w["b" + side]
    h = np.zeros((x.shape[1], HIDDEN), np.float32)
    states, memory = np.empty((len(x), *h.shape), np.float32), []
    for t in range(len(x)):
        zr = _sigmoid(gates[t, :, :2 * HIDDEN] + h @ w["g" + side])
        z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
        n = np.tanh(gates[t, :, 2 * HIDDEN:] + (r * h) @ w["n" + side])
        memory.append((h, z, r, n))
        h = h + z * (n - h)
        states[t] = h
    return states, memory


def _forward(w: dict[str, np.ndarray], x: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Logits of windows ``x`` (step, window, input)."""
    ahead, memory_ahead = _read(x, w, "f")
    back, memory_back = _read(x[::-1], w, "b")
    states = np.concatenate([ahead, back[::-1]], axis=2)
    attention = states @ w["attend"]
    attention = np.exp(attention - attention.max(axis=0))
    attention /= attention.sum(axis=0)
    pooled = np.einsum("tb,tbh->bh", attention, states)
    return pooled @ w["out"] + w["bias"], (states, attention, pooled, memory_ahead, memory_back)


def _read_back(x: np.ndarray, dstates: np.ndarray, memory: list, w: dict[str, np.ndarray],
               side: str, grads: dict[str, np.ndarray]) -> None:
    """Add the gradients of one layer, from its last step to its first."""
    dh = np.zeros_like(dstates[0])
    for t in range(len(x) - 1, -1, -1):
        h, z, r, n = memory[t]
        dh = dh + dstates[t]
        dn = dh * z * (1 - n * n)
        drh = dn @ w["n" + side].T
        dzr = np.concatenate([dh * (n - h) * z * (1 - z), drh * h * r * (1 - r)], axis=1)
        grads["n" + side] += (r * h).T @ dn
        grads["g" + side] += h.T @ dzr
        dgates = np.concatenate([dzr, dn], axis=1)
        grads["x" + side] += x[t].T @ dgates
        grads["b" + side] += dgates.sum(axis=0)
        dh = dh * (1 - z) + drh * r + dzr @ w["g" + side].T


def gradients(w: dict[str, np.ndarray], x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss over windows ``x`` with labels ``y``."""
    logits, (states, attention, pooled, ahead, back) = _forward(w, x)
    grads = {name: np.zeros_like(value) for name, value in w.items()}
    error = (_sigmoid(logits) - y) / len(y)
    grads["out"], grads["bias"] = pooled.T @ error, error.sum(keepdims=True)
    dpooled = error[:, None] * w["out"]
    dattention = np.einsum("bh,tbh->tb", dpooled, states)
    dattention = attention * (dattention - (attention * dattention).sum(axis=0))
    grads["attend"] = np.einsum("tb,tbh->h", dattention, states)
    dstates = attention[:, :, None] * dpooled + dattention[:, :, None] * w["attend"]
    _read_back(x, dstates[:, :, :HIDDEN], ahead, w, "f", grads)
    _read_back(x[::-1], dstates[::-1, :, HIDDEN:], back, w, "b", grads)
    return grads


def initial_weights(seed: int) -> dict[str, np.ndarray]:
    random = np.random.default_rng(seed)
    shapes = {"attend": (2 * HIDDEN,), "out": (2 * HIDDEN,), "bias": (1,)}
    for side in "fb":
        shapes |= {"x" + side: (INPUTS, 3 * HIDDEN), "b" + side: (3 * HIDDEN,),
                   "g" + side: (HIDDEN, 2 * HIDDEN), "n" + side: (HIDDEN, HIDDEN)}
    return {name: random.normal(0, 0.3, shape).astype(np.float32) for name, shape in shapes.items()}


def _evidence(texts: list[str | None], toxic: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """Log of how much more often than usual the texts with a table row are toxic.

    One table without the texts of each fold, and a last one of all texts.
    """
    size = 1 << TABLE_BITS
    seen, hits = np.zeros((2, FOLDS + 1, INPUTS, size), np.float32)
    for at in range(0, len(texts), CHUNK):
        words = find_words(texts[at:at + CHUNK], LETTERS, lower=True)
        owner = np.repeat(np.arange(at, at + len(words.first) - 1), np.diff(words.first))
        for column, (rows, starts) in enumerate(_columns(words)):
            text = np.repeat(owner, np.diff(starts, append=len(rows)))
            pairs = np.unique(text << TABLE_BITS | rows)
            text, row = pairs >> TABLE_BITS, pairs & (size - 1)
            for k in range(FOLDS):
                use = fold[text] == k
                seen[k, column] += np.bincount(row[use], minlength=size)
                hits[k, column] += np.bincount(row[use], toxic[text[use]], minlength=size)
    prior = np.array([[PRIOR_DOCS], *[[GRAM_PRIOR_DOCS]] * len(GRAMS)], np.float32)
    all_seen, all_hits = seen.sum(axis=0), hits.sum(axis=0)
    for k in range(FOLDS + 1):
        base = (toxic[fold != k].sum() + 1) / ((fold != k).sum() + 2)
        hits[k] = np.log((all_hits - hits[k] + prior * base)
                         / (all_seen - seen[k] + prior) / base)
    return hits


def train(texts: list[str | None], toxic: np.ndarray, seed: int = 42, epochs: int = 20) -> Network:
    """Fit the network to labelled texts.

    A text's evidence comes from the other folds, as it will for new texts.
    Each text teaches by its worst window, chosen anew every few epochs.  Without
    texts the network scores everything 0.5.
    """
    if not len(texts):
        return Network(np.zeros((INPUTS, 1 << TABLE_BITS), np.float32),
                       {name: 0 * value for name, value in initial_weights(seed).items()})
    toxic = np.asarray(toxic, np.float32)
    random = np.random.default_rng(seed)
    fold = random.integers(0, FOLDS, len(texts))
    evidence = _evidence(texts, toxic, fold)
    counts, parts = np.zeros(len(texts), np.int64), [None] * len(texts)
    for k in range(FOLDS):
        held = np.flatnonzero(fold == k)
        for at in range(0, len(held), CHUNK):
            chosen = held[at:at + CHUNK]
            words = find_words([texts[i] for i in chosen], LETTERS, lower=True)
            counts[chosen] = np.diff(words.first)
            for i, part in zip(chosen, np.split(_inputs(evidence[k], words)[:-1], words.first[1:-1])):
                parts[i] = part
    first = np.concatenate([[0], np.cumsum(counts)])
    inputs = np.concatenate([*parts, np.zeros((1, INPUTS), np.float32)])
    starts, texts_of = _windows(first)
    w = initial_weights(seed)
    mean = {name: np.zeros_like(v) for name, v in w.items()}
    square = {name: np.zeros_like(v) for name, v in w.items()}
    step = 0
    # Before there is a model, the worst window is the one with most evidence.
    total = np.concatenate([[0], np.cumsum(np.maximum(inputs.sum(axis=1), 0) ** 2, dtype=np.float64)])
    worst = total[np.minimum(starts + WINDOW, first[texts_of + 1])] - total[starts]
    batch_size = max(32, len(texts) // 32)
    for epoch in range(epochs):
        if epoch and epoch % 5 == 0:
            worst = np.concatenate([_forward(w, inputs[_places(
                starts[a:a + 4096], first[texts_of[a:a + 4096] + 1], len(inputs))])[0]
                for a in range(0, len(starts), 4096)])
        order = np.lexsort((worst, texts_of))
        chosen = order[np.flatnonzero(np.diff(texts_of[order], append=-1))]
        for batch in np.array_split(random.permutation(chosen), -(-len(chosen) // batch_size)):
            x = inputs[_places(starts[batch], first[texts_of[batch] + 1], len(inputs))]
            grads = gradients(w, x, toxic[texts_of[batch]])
            step += 1
            for name, g in grads.items():
                mean[name] += 0.1 * (g - mean[name])
                square[name] += 0.01 * (g * g - square[name])
                w[name] -= 0.01 * (mean[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)
    return Network(evidence[FOLDS], w)


def add_scores(docs: DataFrame, network: Network) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a null text counts as empty."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": rows["doc_id"].array,
                                    "score": network.score(list(rows["text"])).astype(float)})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {ids}, score double")


def fit(sample: DataFrame, label: str = "toxic") -> Network:
    """A network from the ``text`` and ``label`` (0 or 1) of a bounded sample."""
    rows = sample.select("text", label, "doc_id").toPandas().sort_values("doc_id")
    return train(list(rows["text"]), rows[label].to_numpy(np.float32))
