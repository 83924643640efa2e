"""Spelling variants against all edits of every word."""

import random
from collections import Counter

from martforge.llm import spelling
from martforge.llm.spelling import spelling_forms


def _near(word, words):
    letters = {c for w in words for c in w}
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {a + b[1:] for a, b in cuts if b} | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + c + b for a, b in cuts for c in letters}
    return {w for w in edits if w in words and w != word}


def _expected(counts):
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: _near(w, counts) for w in counts}
    form = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 5 * counts[w] else None for w, f in form.items()}
    rows = []
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.append((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return sorted(rows, key=str)


def test_equals_all_edits(spark, monkeypatch):
    monkeypatch.setattr(spelling, "HELD_PATHS", 7)
    draw, counts = random.Random(5), Counter()
    while len(counts) < 900:
        word = "".join(draw.choice("aabé") for _ in range(draw.randint(5, 9)))
        counts[word] = draw.choice([4, 5, 6, 25, 30, 150, 800])
    docs = spark.createDataFrame([(f"{word.upper() if n % 2 else word}. " * n,) for word, n in counts.items()], "text string").repartition(5)
    # Upper-case É is another letter than é.
    merged = Counter()
    for word, n in counts.items():
        merged["".join(c.upper() if n % 2 and c == "é" else c for c in word)] += n
    assert sorted(map(tuple, spelling_forms(docs).collect()), key=str) == _expected(merged)


def test_chains_ties_runs_and_odd_texts(spark):
    counts = {"letter": 625, "leter": 3, "lettter": 125, "letttter": 25, "lettttter": 5, "abcdef": 50, "abcdeg": 50, "abcdeh": 10, "single": 5, "x" * 3000: 5, "x" * 3001: 25}
    texts = [" ".join([word] * n) for word, n in counts.items()] + [None, "", "12 34"]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, word string")
    got = {row["word"]: row for row in spelling_forms(docs).collect()}
    assert sorted(map(tuple, got.values()), key=str) == _expected(counts)
    assert got["lettttter"]["root"] == "letter" and got["abcdeh"]["form"] == "abcdef"
    assert spelling_forms(docs.where("doc_id > 10")).count() == 0
