"""Groups rare spellings of a word under its common form.

Words that differ by one letter have nearly the same letter counts: squared
distances between the counts of whole blocks of words come from one matrix
product, and only pairs at most two apart are compared letter by letter.  A
block holds words with the same number of letters in each of a few classes, so
one edit leads to the same block or to one of few neighbours, of the same length
or one letter more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.sources.staging import stage_table

# Latin letters up to U+00FF.
LETTERS = r"A-Za-zÀ-ÿ"
# A letter's class is its code point modulo this.
CLASSES = 4
BLOCK_WORDS = 2048
# One edit adds a letter to a class, moves one between two classes or stays in a
# class; the rest follow by symmetry.
_UNITS = np.eye(CLASSES, dtype=int).tolist()
_STEPS = [[0] * CLASSES, *_UNITS, *([a - b for a, b in zip(_UNITS[i], _UNITS[j], strict=True)]
                                   for i in range(CLASSES) for j in range(i))]


def letter_runs(docs: DataFrame, min_length: int) -> DataFrame:
    """``doc_id`` and ``word`` of every run of at least ``min_length`` letters.

    A-Z are lower-cased, other letters stay.  A null text has no runs.
    """
    text = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(occurrences: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """``word`` and its number of occurrences ``n``, for long and frequent words."""
    return (occurrences.filter(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= min_count))


def _blocks(words: DataFrame) -> DataFrame:
    """Words in blocks: ``cell`` (letters per class), ``part``, ``words``, ``counts``.

    A cell with many words is dealt into parts by a hash, so that a block is
    small whatever the number of words.
    """
    @F.pandas_udf("array<int>")
    def cell(batch: pd.Series) -> pd.Series:
        return batch.map(lambda w: np.bincount(
            np.frombuffer(w.encode("utf-32-le"), "<u4") % CLASSES, minlength=CLASSES).tolist())

    placed = stage_table(words.withColumn("cell", cell("word")), "words_by_cell")
    parts = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_WORDS).alias("_parts"))
    return (placed.join(parts, "cell")
            .withColumn("part", F.pmod(F.xxhash64("word"), F.col("_parts")))
            .groupBy("cell", "part").agg(F.collect_list("word").alias("words"),
                                         F.collect_list("n").alias("counts")))


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)


def _letter_counts(codes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    out = np.zeros((len(codes), len(letters)))
    rows = np.repeat(np.arange(len(codes)), codes.shape[1])
    np.add.at(out, (rows, np.searchsorted(letters, codes.ravel())), 1)
    return out


def near_pairs(short: list[str], long: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words that differ by exactly one edit.

    The words of each list have one length; those of ``long`` have as many
    letters as those of ``short``, or one more.
    """
    a, b = _codes(short), _codes(long)
    letters = np.union1d(a, b)
    x, y = _letter_counts(a, letters), _letter_counts(b, letters)
    squared = (x ** 2).sum(axis=1)[:, None] + (y ** 2).sum(axis=1) - 2 * (x @ y.T)
    i, j = np.nonzero(squared <= 2)
    same = a[i] == b[j, :a.shape[1]]
    if a.shape[1] == b.shape[1]:
        good = (~same).sum(axis=1) == 1
    else:  # equal up to a letter of the longer word, and again after it
        after = a[i] == b[j, 1:]
        good = (np.minimum.accumulate(same, axis=1).sum(axis=1)
                + np.minimum.accumulate(after[:, ::-1], axis=1).sum(axis=1)) >= a.shape[1]
    return i[good], j[good]


def _compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per word of each block pair: number of near words and the most frequent one."""
    for batch in batches:
        found = []
        for number, row in enumerate(batch.itertuples(index=False)):
            i, j = near_pairs(list(row.words), list(row.other_words))
            sides = [(row.words, row.counts, i, row.other_words, row.other_counts, j)]
            if not row.same:
                sides.append((*sides[0][3:], *sides[0][:3]))
            found += [(np.full(len(own), number), words[own], counts[own], forms[other],
                       -form_counts[other])
                      for words, counts, own, forms, form_counts, other in sides]
        pairs = pd.DataFrame(dict(zip(["block", "word", "n", "form", "less"],
                                      map(np.concatenate, zip(*found, strict=True)), strict=True)))
        best = pairs.sort_values(["less", "form"]).groupby(["block", "word"], sort=False)
        yield best.first().assign(n_near=best.size()).reset_index()[
            ["word", "n", "n_near", "less", "form"]]


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n``, ``n_near`` and the most frequent near word ``form`` (``form_n``).

    Only words with a near word are returned; of equally frequent near words
    the first in code-point order counts.  Each task reports one row per word
    and block pair, not the pairs.
    """
    blocks = stage_table(_blocks(words), "word_blocks")
    steps = F.explode(F.array(*[F.array(*map(F.lit, s)) for s in _STEPS]))
    left = blocks.withColumn("_step", steps).select(
        "part", "words", "counts", (F.col("_step") == F.array(*[F.lit(0)] * CLASSES)).alias("_here"),
        F.zip_with("cell", "_step", lambda a, b: a + b).alias("cell"))
    right = blocks.select("cell", F.col("part").alias("_part"), F.col("words").alias("other_words"),
                          F.col("counts").alias("other_counts"))
    pairs = left.join(right, "cell").filter(~F.col("_here") | (F.col("part") <= F.col("_part")))
    found = pairs.select("words", "counts", "other_words", "other_counts",
                         (F.col("_here") & (F.col("part") == F.col("_part"))).alias("same")
                         ).mapInPandas(_compare, "word string, n long, n_near long, less long, "
                                                 "form string")
    best = F.min(F.struct("less", "form"))
    return (found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("_best"))
            .select("word", "n", "n_near", F.col("_best.form").alias("form"),
                    (-F.col("_best.less")).alias("form_n")))


def group_variants(occurrences: DataFrame, min_length: int = 6, min_count: int = 5,
                   dominance: int = 5) -> DataFrame:
    """Each frequent word of ``occurrences`` with its common form.

    ``form`` is the word's most frequent near word (one letter inserted,
    deleted or replaced) if that occurs at least ``dominance`` times as often,
    else null; ``root`` follows forms to the last one and is the word itself
    without a form.  Also returns ``n``, ``n_near`` and ``form_n``.  Null words
    are left out.
    """
    if dominance < 2:
        raise ValueError("a form must occur at least twice as often as its variant")
    words = stage_table(count_words(occurrences, min_length, min_count), "word_counts")
    near = near_words(words).drop("n")
    is_form = F.col("form_n") >= dominance * F.col("n")
    table = stage_table(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n")), "word_forms")
    # Frequencies grow along a chain of forms, which bounds its length.
    longest = math.log(max(table.agg(F.max("n")).first()[0] or 1, dominance), dominance)
    linked = table.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(longest + 1))):
        step = linked.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        linked = stage_table(linked.join(step, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root")), "word_roots")
    return table.join(linked, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
