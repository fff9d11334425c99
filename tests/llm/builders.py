"""Small made-up corpora: prose from a fixed vocabulary and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Made-up text of lower-case words, a line break after every tenth."""
    pick = random.Random(seed)
    made = ["".join(pick.choices("abcdefghijklmnop", k=pick.randint(2, 8))) for _ in range(words)]
    return "".join(w + ("\n" if k % 10 == 9 else " ") for k, w in enumerate(made)).strip()


def documents(spark: SparkSession, texts: list, sources: list | None = None) -> DataFrame:
    rows = [(k, t, "en", sources[k] if sources else f"s{k % 3}", len(t or ""))
            for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Nulls in every column but the id, empty and long texts, repeated rows, a
    character outside the basic plane, and extra columns with names that jobs
    may use themselves."""
    rows = [(0, None, None, None, None), (1, "", "en", "a", 0), (2, " \n\t ", "en", None, 4),
            (3, prose(3, 30_000), "en", "a", None), (4, "one", None, "b", 3),
            (5, prose(5, 80), "en", "a", 9), (5, prose(5, 80), "en", "a", 9),
            (6, "café \U0001f600 " * 30, "fr", "b", 1), (7, prose(5, 80), "en", "c", 9)]
    extra = [(*r, k, "x", k, True) for k, r in enumerate(rows)]
    return spark.createDataFrame(extra, SCHEMA + ", size long, `group` string, fp long, kept boolean")
