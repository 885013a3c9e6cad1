"""Spelling variants against a comparison by shortened words."""

import random
from collections import defaultdict

from scanpanel.llm.spelling_variants import letter_runs, spelling_variants, word_counts


def one_letter_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(counts):
    """word, n, n_near, form, form_n, root for every word."""
    shortened = defaultdict(set)
    for w in counts:
        for key in {w, *(w[:i] + w[i + 1 :] for i in range(len(w)))}:
            shortened[key].add(w)
    near = {w: set() for w in counts}
    for group in shortened.values():
        for w in group:
            near[w] |= {v for v in group if v not in near[w] and one_letter_apart(w, v)}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


def result(words):
    return {(r["word"], r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling_variants(words).collect()}


def test_equals_brute_force_on_crowded_words(spark):
    rng = random.Random(4)
    counts = {}
    for letters, size in (("ab", 5), ("ab", 7), ("abcé", 6), ("xyz", 12)):
        for _ in range(150):
            word = "".join(rng.choice(letters) for _ in range(size + rng.randrange(3)))
            counts[word] = rng.choice((1, 2, 3, 8, 20, 100))
    counts |= {"n" * k: k for k in range(5, 40)}
    counts |= {"longword" * 200: 5, "longword" * 200 + "s": 50, "alone": 1}
    assert result(spark.createDataFrame(list(counts.items()), "word string, n long")) == brute_force(counts)


def test_words_of_a_table_of_documents(spark, sf0001):
    words = word_counts(letter_runs(spark.read.parquet(f"{sf0001}/documents.parquet")))
    counts = {r["word"]: r["n"] for r in words.collect()}
    assert len(counts) > 1000 and result(words) == brute_force(counts)


def test_runs_of_letters_and_counts(spark):
    docs = spark.createDataFrame([(1, "Straße, STRASSE x2Straße\nÉtage"), (2, None), (3, ""), (None, "straße")], "doc_id long, text string")
    assert sorted((r["doc_id"] or 0, r["word"], r["n"]) for r in letter_runs(docs).collect()) == [
        (0, "straße", 1), (1, "strasse", 1), (1, "straße", 2), (1, "x", 1), (1, "Étage", 1),
    ]
    assert [tuple(r) for r in word_counts(letter_runs(docs)).collect()] == [("straße", 3)]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
    assert [tuple(r) for r in spelling_variants(spark.createDataFrame([("alone", 3), (None, 4)], "word string, n long")).collect()] == [("alone", 3, 0, None, None, "alone")]
