"""Phrases against counts of all word runs, and the automata against a dictionary."""

import re
from collections import Counter

import numpy as np

from scanpanel.llm.collocations import CountTransducer, collocations


def brute_force(rows, least, reported):
    total, counts = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    found = {run: a for run, a in counts.items() if a >= least and len(run) > 2}
    covered = set()
    for (lang, *words), a in found.items():
        for n in range(2, len(words)):
            for i in range(len(words) - n + 1):
                inner = (lang, *words[i : i + n])
                if 100 * a >= 80 * counts[inner]:
                    covered.add(inner)
    out = {}
    for (lang, *words), a in found.items():
        if (lang, *words) not in covered:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
            out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
        for lang, rows in out.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:reported], 1)
    )


def test_equals_counts_of_all_runs_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [(r["text"], r["lang"]) for r in docs.collect()]
    expected = brute_force(rows, 5, 150)
    assert len(expected) > 200
    assert sorted(map(tuple, collocations(docs, min_count=5, reported=150).collect())) == expected


def test_odd_texts_and_languages(spark):
    rows = [("New York, new york\tNEW  YORK! new. york", "en"), ("new york new york", None), (None, "de"), ("", ""), ("é ß é ß\x0bé ß", ""), ("a a a a a a", "xx")]
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "text string, lang string, n int, words string")
    assert sorted(map(tuple, collocations(docs, min_count=2).collect())) == brute_force(rows, 2, 2000)
    assert collocations(docs.limit(0)).collect() == []


def test_automaton_gives_the_counts_of_its_runs():
    rng = np.random.default_rng(6)
    runs = rng.integers(-3, 4, (500, 4))
    counts = Counter(map(tuple, runs.tolist()))
    automaton = CountTransducer.unpacked(CountTransducer.of(runs, np.ones(500, dtype=np.int64)).packed())
    assert dict(zip(map(tuple, automaton.runs().tolist()), automaton.counts.tolist())) == counts
    asked = rng.integers(-4, 5, (2000, 4))
    assert automaton(asked).tolist() == [counts[tuple(run)] for run in asked.tolist()]
