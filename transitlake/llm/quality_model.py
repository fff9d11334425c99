"""Quality scores from a factorisation machine.

A document's features are its hashed words (each occurrence counts one part of
the text), statistics of its structure and its recorded length, the latter in
bins.  The machine adds a weight for every feature and, for every pair of
features, the product of their values and of their factors.  The pairs are
summed in linear time, since for each factor

    sum of v_i v_j x_i x_j over i < j  =  ((sum of v_i x_i)^2 - sum of (v_i x_i)^2) / 2

It is trained in numpy on a bounded sample of labelled documents and scores
whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from transitlake.llm.words import Words, find_words

# Labelled documents that a model is trained on, at most.
TRAINING_DOCS = 6000
TABLE_BITS = 16
FACTORS = 6
BINS = 8

VISIBLE = np.ones(256, bool)
VISIBLE[[9, 10, 11, 12, 13, 32]] = False


def _flags(characters: bytes) -> np.ndarray:
    flags = np.zeros(256, np.int64)
    flags[list(characters)] = 1
    return flags


# Shares of a text's bytes that tell prose from tables, markup and shouting.
CLASSES = tuple(map(_flags, (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>{}[]=_~^@/\\+", b"!?", b".,;:", b"\n")))
STATISTICS = len(CLASSES) + 4


def _bins(values: np.ndarray, scale: float) -> np.ndarray:
    """Bins that widen with the value; ``scale`` ends the first."""
    return np.clip(np.ceil(np.log2(np.maximum(values / scale, 0.5))) + 1, 0, BINS - 1).astype(int)


def _structure(words: Words, recorded: np.ndarray) -> np.ndarray:
    """Rows of each text's binned statistics, behind the rows of the words.

    ``recorded`` is the length that the corpus notes beside the text, NaN where
    it has none.
    """
    count = np.diff(words.first)
    size = words.ends - words.starts
    owner = np.repeat(np.arange(len(count)), count)
    letters = np.bincount(owner, size, len(count))
    n = np.maximum(count, 1)
    columns = [_bins(count, 8.0), _bins(np.maximum(letters / n - 3, 0), 0.5),
               _bins(np.bincount(owner, size == 1, len(count)) / n, 0.03)]
    for flags in CLASSES:
        total = np.concatenate([[0], np.cumsum(flags[words.data])])
        columns.append(_bins((total[words.places[1:]] - total[words.places[:-1]]) / np.maximum(letters, 1),
                             0.005))
    columns.append(np.where(np.isnan(recorded), BINS - 1, np.minimum(
        _bins(np.nan_to_num(recorded), 100.0), BINS - 2)))
    return (1 << TABLE_BITS) + np.stack(columns, axis=1) + BINS * np.arange(STATISTICS)


@dataclass
class Batch:
    """Feature rows of a batch of texts: words with their owners, and statistics."""

    rows: np.ndarray
    first: np.ndarray
    structure: np.ndarray

    @classmethod
    def of(cls, texts: list[str | None], recorded: np.ndarray) -> Batch:
        words = find_words(texts, VISIBLE, lower=False)
        return cls(words.hashed(TABLE_BITS), words.first, _structure(words, recorded))


@dataclass
class Machine:
    """``table`` has a weight and ``FACTORS`` factors for every feature."""

    table: np.ndarray
    bias: float

    def sums(self, batch: Batch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Logits, the sums of weighted features and the value of each text's words."""
        value = (1 / np.maximum(np.diff(batch.first), 1)).astype(np.float32)
        squares = np.square(self.table[:, 1:]).sum(axis=1)
        words = np.empty((len(value), self.table.shape[1] + 1), np.float32)
        for column in range(words.shape[1]):
            source = squares if column == self.table.shape[1] else self.table[:, column]
            upto = np.concatenate([[0], np.cumsum(source[batch.rows], dtype=np.float64)])
            words[:, column] = upto[batch.first[1:]] - upto[batch.first[:-1]]
        total = words[:, :-1] * value[:, None] + self.table[batch.structure].sum(axis=1)
        own = words[:, -1] * value ** 2 + squares[batch.structure].sum(axis=1)
        pairs = (np.square(total[:, 1:]).sum(axis=1) - own) / 2
        return self.bias + total[:, 0] + pairs, total, value

    def score(self, texts: list[str | None], recorded: np.ndarray) -> np.ndarray:
        """The probability of good quality of each whole text."""
        return _probability(self.sums(Batch.of(texts, recorded))[0])


def _probability(logits: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * logits.astype(np.float64)) + 0.5


def gradient(machine: Machine, batch: Batch, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Gradients of the mean logistic loss for the table and the bias."""
    logits, total, value = machine.sums(batch)
    error = (_probability(logits) - labels) / len(labels)
    owner = np.repeat(np.arange(len(labels)), np.diff(batch.first))
    out = np.empty_like(machine.table)
    size = len(out)
    # A factor's slope is x_i (total - v_i x_i), a weight's is x_i.
    flat, text = batch.structure.ravel(), np.repeat(np.arange(len(labels)), STATISTICS)
    linear, square = error * value, error * value ** 2
    own = np.bincount(batch.rows, square[owner], size) + np.bincount(flat, error[text], size)
    for column in range(out.shape[1]):
        pull = total[:, column] if column else 1.0
        out[:, column] = (np.bincount(batch.rows, (linear * pull)[owner], size)
                          + np.bincount(flat, (error * pull)[text], size))
        if column:
            out[:, column] -= own * machine.table[:, column]
    return out, float(error.sum())


def train(texts: list[str | None], recorded: np.ndarray, labels: np.ndarray, seed: int = 42,
          steps: int = 200) -> Machine:
    """Fit a machine to labelled texts by adaptive gradient steps.

    Without texts the machine scores everything 0.5.
    """
    if not len(texts):
        return Machine(np.zeros(((1 << TABLE_BITS) + BINS * STATISTICS, 1 + FACTORS), np.float32),
                       0.0)
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.05, ((1 << TABLE_BITS) + BINS * STATISTICS, 1 + FACTORS))
    table[:, 0] = 0
    rate = (labels.sum() + 1) / (len(labels) + 2)
    machine = Machine(table.astype(np.float32), float(np.log(rate / (1 - rate))))
    seen = np.full_like(machine.table, 1e-8)
    for part in _batches(random, len(texts), steps):
        batch = Batch.of([texts[i] for i in part], recorded[part])
        slope, bias = gradient(machine, batch, labels[part])
        seen += slope * slope
        machine.table -= 0.05 * slope / np.sqrt(seen)
        machine.bias -= 0.5 * bias
    return machine


def _batches(random: np.random.Generator, count: int, steps: int) -> Iterator[np.ndarray]:
    for _ in range(steps):
        yield random.integers(0, count, min(count, 128))


def fit(sample: DataFrame, label: str = "quality", recorded: str = "n_chars") -> Machine:
    """A machine from ``text``, ``recorded`` and ``label`` (0 or 1) of a bounded sample."""
    rows = sample.select("doc_id", "text", recorded, label).toPandas().sort_values("doc_id")
    return train(list(rows["text"]), rows[recorded].to_numpy(float, na_value=np.nan),
                 rows[label].to_numpy(float))


def add_scores(docs: DataFrame, machine: Machine, recorded: str = "n_chars") -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; a null text counts as empty."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.iloc[at:at + 500]
                yield pd.DataFrame({"doc_id": rows["doc_id"].array, "score": machine.score(
                    list(rows["text"]), rows[recorded].to_numpy(float, na_value=np.nan))})

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", recorded).mapInPandas(score, f"doc_id {ids}, score double")
