"""The exact similarity join against a brute-force comparison of all shingle sets."""

import random
import re

import numpy as np

from scanpanel.llm.jaccard_join import part_keys, similar_documents, size_bands, spanning_links

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def brute_force(rows):
    """Sizes and smallest reachable ids, rows with one id taken together."""
    root = {i: i for i, *_ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    sets = [(i, shingles(t)) for i, t, *_ in rows]
    for n, (a, left) in enumerate(sets):
        for b, right in sets[:n]:
            both = len(left & right)
            if both and 100 * both >= 90 * (len(left) + len(right) - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return sorted((i, len(s), find(i)) for i, s in sets)


def test_equals_brute_force_near_the_threshold(spark):
    rng = random.Random(11)
    rows = []
    for size in (3, 9, 11, 12, 13, 21, 22, 40, 75, 150, 400):
        words = [f"w{rng.randrange(10**6)}" for _ in range(size)]
        for _ in range(14):
            copy = list(words)
            for _ in range(rng.randrange(1 + size // 30 + 1)):
                at = rng.randrange(len(copy))
                copy[at : at + rng.randrange(2)] = [f"X{rng.randrange(10**6)}"] * rng.randrange(3)
            rows.append((len(rows), " ".join(copy), "clash"))
    rows += [(900, None, None), (901, "", None), (902, " \t\n", None), (903, "One", None), (904, "one", None), (905, "é\x85 b", None)]
    rows += [(906, rows[0][1], None), (906, rows[20][1], None), (907, "One", None), (907, "One", None)]
    out = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, out)) == brute_force(rows)


def test_large_group_of_near_copies_is_split(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(700):
        copy = list(words)
        copy[rng.randrange(60)] = f"X{i % 350}"
        rows.append((i, " ".join(copy), None))
    out = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, out)) == brute_force(rows)


def test_every_pair_above_the_threshold_shares_a_part():
    rng = np.random.default_rng(2)
    bands = size_bands(90)
    for size in (9, 10, 17, 19, 38, 100, 333, 2000):
        for _ in range(60):
            own = np.unique(rng.integers(0, 2**63, size, dtype=np.uint64) * np.uint64(2))
            gone = int(rng.integers(0, size // 9 + 1))
            other = np.unique(np.concatenate([own[rng.permutation(len(own))[gone:]], rng.integers(0, 2**63, int(rng.integers(0, size // 9 - gone + 1)), dtype=np.uint64)]))
            both = len(np.intersect1d(own, other))
            if both * 100 >= 90 * (len(own) + len(other) - both) and len(own) + len(other) > 2 * both:
                assert set(part_keys(own, bands, 90)) & set(part_keys(other, bands, 90))


def test_groups_are_opened_only_for_similar_sets():
    sets = [np.arange(k, k + 100, dtype=np.int64) for k in (0, 2, 50, 1000)]
    assert spanning_links(sets, None, 90) == [(0, 1)]
    assert spanning_links(sets[:1], sets[1:], 90) == [(0, 0)]


def test_null_ids_and_empty_table(spark):
    rows = [(None, "a b c d", None), (5, "a b c d", None), (6, "a b c d", None)]
    assert {tuple(r) for r in similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()} == {(None, 2, None), (5, 2, 5), (6, 2, 5)}
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
