"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from tests.llm.builders import odd_documents
from transitlake.llm import spelling


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_groups(words: list[str]) -> dict[str, tuple]:
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= 5 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        out[word] = (form[word], root, counts[word], len(near[word]), counts.get(form[word]))
    return out


def grouped(occurrences) -> dict[str, tuple]:
    rows = spelling.group_variants(occurrences).collect()
    return {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 4)  # several parts in a block
    pick, words = random.Random(2), []
    for times in (5, 26, 140, 800):  # chains of forms: each word is an edit of another
        for stem in ("aabbcc", "station", "déjàvue", "aaaaaaaa"):
            word = stem
            for _ in range(6):
                at = pick.randrange(len(word))
                word = pick.choice([word[:at] + "a" + word[at:], word[:at] + word[at + 1:],
                                    word[:at] + pick.choice("abé") + word[at + 1:]])
                words += [word] * times
    made = spark.createDataFrame([(w,) for w in words], "word string").repartition(4)
    expected = plain_groups(words)
    assert grouped(made) == expected
    assert any(root != form for form, root, *_ in expected.values() if form)


def test_odd_texts(spark):
    runs = spelling.letter_runs(odd_documents(spark), 2)
    words = [r["word"] for r in runs.collect()]
    assert words.count("café") == 30 and "one" in words
    assert grouped(runs) == plain_groups(words)
    assert grouped(runs.limit(0)) == {}


def test_runs_are_whole_and_only_ascii_is_lowered(spark):
    docs = spark.createDataFrame([(1, "ABCdef ÀBCDEF abc_defghi1"), (2, None)], "doc_id long, text string")
    assert [r["word"] for r in spelling.letter_runs(docs, 6).collect()] == ["abcdef", "Àbcdef", "defghi"]
