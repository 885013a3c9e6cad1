"""Near duplicates against a brute-force comparison of all shingle sets."""

import random
import re

import numpy as np
import pytest

from scanpanel.llm.near_duplicates import near_duplicates, parities

SCHEMA = "doc_id long, text string, kept string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
                    low, high = sorted((find(a), find(b)))
                    root[high] = low
    return {i: (len(sets[i]), find(i), find(i) == i) for i in ids}


def labels(spark, rows):
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    return {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in out}, len(out)


def test_equals_brute_force_on_chains_copies_and_odd_texts(spark):
    rng = random.Random(5)
    rows = []
    for group in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([4, 12, 80, 300]))]
        for copy in range(8):
            rows.append((len(rows) + 1, " ".join(words), None))
            if copy % 2:
                words = list(words)
                words[rng.randrange(len(words))] = f"X{rng.randrange(10**6)}"
    rows += [(500, None, "x"), (501, "", None), (502, " \t\n", None), (503, "One", None), (504, "one", None), (505, "a b\x0bc\x85d é", None)]
    got, n = labels(spark, rows)
    assert n == len(rows)
    assert got == brute_force(rows)


def test_large_group_of_copies_is_one_component(spark):
    text = " ".join(f"word{i}" for i in range(50))
    rows = [(i, text, None) for i in range(3000)] + [(9000, text + " more", None)]
    got, _ = labels(spark, rows)
    assert {component for _, component, _ in got.values()} == {0}
    assert [i for i, (_, _, kept) in got.items() if kept] == [0]


def test_lower_thresholds_find_their_pairs(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    rows = []
    for i in range(0, 200, 2):
        shared = words(204)
        rows += [(i, " ".join(shared + words(100)), None), (i + 1, " ".join(shared + words(100)), None)]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA), 50).collect()
    assert {r["doc_id"]: r["component_id"] for r in out} == {i: i - i % 2 for i in range(200)}
    with pytest.raises(ValueError):
        near_duplicates(spark.createDataFrame(rows, SCHEMA), 5)


def test_null_and_repeated_ids_and_empty_table(spark):
    rows = [(None, "a b c d e f", None), (1, "a b c d e f", None), (1, "x y z", None), (2, "x y z", None)]
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"], r["kept"]) for r in out if r["doc_id"]) == [(1, 1, True), (1, 1, True), (2, 1, False)]
    assert [(r["component_id"], r["kept"]) for r in out if r["doc_id"] is None] == [(None, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_parities_never_differ_in_more_bits_than_the_sets():
    rng = np.random.default_rng(5)
    for size in (1, 40, 3000):
        own = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64))
        other = np.unique(np.concatenate([own[size // 5 :], rng.integers(0, 2**63, size // 5, dtype=np.uint64)]))
        bits = np.bitwise_count((parities(own, 64) ^ parities(other, 64)).view(np.uint64)).sum()
        assert bits <= len(np.setxor1d(own, other))
