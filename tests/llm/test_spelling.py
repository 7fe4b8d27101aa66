"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from maintspend.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(texts, min_length, min_count, times):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_length}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("min_length, times", [(7, 10), (1, 2)])
def test_equals_comparison_of_all_pairs(spark, min_length, times):
    rng = random.Random(6)
    known = ["".join(rng.choices("abcé", k=rng.randint(5, 10))) for _ in range(30)]
    words = []
    for word in known:
        for n in (400, 40, 4, 2, 1):  # every step one edit further from the first spelling
            words += [word.title() if rng.random() < 0.2 else word] * (n if rng.random() < 0.8 else 3)
            i = rng.randrange(len(word))
            word = rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice("abcÉ") + word[i:], word[:i] + "b" + word[i + 1:]]) or "b"
    rng.shuffle(words)
    texts = [rng.choice([" ", ", ", "1", "ł", "\U0001f600"]).join(words[i:i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "a" * 5000, "a" * 5000, "a" * 4999 + " 12", "a" * 4999, "×÷" * 5, "×÷" * 5]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(4)
    got = [tuple(r) for r in spelling.spelling_variants(docs, min_length=min_length, times=times).collect()]
    wanted = plain_variants(texts, min_length, 2, times)
    assert len(got) == len(wanted) and set(got) == wanted
    assert any(form and root != form for _, form, root, *_ in wanted)


def test_without_words(spark):
    docs = spark.createDataFrame([(None,), ("12 ab",)], "text string")
    for table in (docs, docs.limit(0)):
        found = spelling.spelling_variants(table)
        assert found.collect() == [] and found.columns == ["word", "form", "root", "n", "n_near", "form_n"]


def test_edits_of_reduced_words_are_complete_and_without_repeats():
    rng = random.Random(1)
    symbols = range(1, spelling.SYMBOLS + 1)

    def key(word):
        return int(spelling.reduced_keys(np.array([word], np.uint64).reshape(1, -1))[0])
    for _ in range(40):
        word = [rng.choice(symbols[:2]) for _ in range(rng.randint(2, 6))]
        edits = {tuple(word)} | {tuple(word[:i] + word[i + 1:]) for i in range(len(word))}
        edits |= {(*word[:i], s, *word[i + skip:]) for s in symbols for skip in (0, 1) for i in range(len(word) + 1 - skip)}
        keys, rows = spelling.edit_keys(np.array([word], np.uint64))
        assert sorted(keys.tolist()) == sorted(map(key, edits)) and set(rows) == {0}
