"""Runs against a comparison of all word pairs. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa

from driftlake.llm.periodic_runs import SquareCatchers, periodic_runs, runs_of_texts


def runs_by_hand(words, least=12):
    """Start, length and smallest period of every run."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            end = i + period
            if i > start and end - start >= max(least, 2 * period):
                found.setdefault((start, end - start), period)
            i += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def made_up_texts(count):
    rng = random.Random(1)
    texts = [None, "", " \n", "a", "a " * 40, "A a " * 9, "x" * 5_000, "word " * 11]
    while len(texts) < count:
        words = rng.choices("abcde"[:rng.choice([2, 3, 5])], k=rng.randint(0, 120))
        if words and rng.random() < 0.6:
            at = rng.randrange(len(words))
            period = min(rng.randint(1, 30), len(words) - at)
            words = [w if i < at else words[at + (i - at) % period] for i, w in enumerate(words)]
        texts.append(rng.choice([" ", "\n ", "\t"]).join(words) + rng.choice(["", " "]))
    return texts


def test_runs_match_brute_force():
    texts = made_up_texts(500)
    runs, collapsed = runs_of_texts(pa.array(texts))
    for text, found, rest in zip(texts, runs.to_pylist(), collapsed.to_pylist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected = runs_by_hand(words)
        assert [(r["start"], r["length"], r["period"]) for r in found] == expected
        repeated = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert rest == " ".join(w for i, w in enumerate(words) if i not in repeated)


def test_words_can_be_appended_in_any_portions():
    rng = random.Random(2)
    words = np.array(rng.choices([1, 2, 3], k=300) + [1, 2] * 40 + [5] * 30, np.uint64)
    whole = SquareCatchers()
    whole.append(words)
    expected = [(s, s + n, p) for s, n, p in runs_by_hand(words.tolist())]
    assert list(zip(*whole.runs().tolist())) == expected
    for portion in (1, 7, 100):
        catchers = SquareCatchers()
        for i in range(0, len(words), portion):
            catchers.append(words[i:i + portion])
        assert (catchers.runs() == whole.runs()).all()


def test_long_texts_repeated_rows_clashing_columns_and_no_rows(spark):
    long = " ".join(str(i % 7_001) for i in range(50_000))
    rows = [(1, long, "kept", None), (1, long, "kept", None), (None, None, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_runs string, runs int")
    found = periodic_runs(docs).orderBy("doc_id").collect()
    assert found[0].runs == [] and found[0].collapsed == ""
    for row in found[1:]:
        assert [tuple(r) for r in row.runs] == [(0, 50_000, 7_001)] and row.n_runs == "kept"
        assert row.collapsed.split() == long.split()[:7_001]
    assert periodic_runs(docs.limit(0)).collect() == []
