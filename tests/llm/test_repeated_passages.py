"""Repeated passages against a direct count of every window."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from scanpanel.llm import repeated_passages
from scanpanel.llm.repeated_passages import without_repeated_passages
from scanpanel.llm.suffixes import neighbour_prefixes, suffix_array


def expected(texts, length):
    """(bytes, removed, spans, digest of the rest) of each text, from counting all windows."""
    raws = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raws for i in range(len(r) - length + 1))
    out = []
    for raw in raws:
        gone = np.zeros(len(raw) + 1, dtype=bool)
        for i in range(len(raw) - length + 1):
            if seen[raw[i : i + length]] > 1:
                gone[i : i + length] = True
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = bytes(np.frombuffer(raw, dtype=np.uint8)[~gone[:-1]])
        out.append((len(raw), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def actual(spark, rows, length):
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string, spans string")
    found = without_repeated_passages(docs, length).collect()
    return sorted((r["n_bytes"], r["n_bytes"] - len(r["kept"]), len(r["starts"]), hashlib.sha256(r["kept"]).hexdigest()) for r in found)


def made_up_texts(seed):
    """Random texts with shared passages, copies, periodic and odd ones, made up for the test."""
    rng = random.Random(seed)
    noise = lambda n: "".join(rng.choice("abcdeé \n\0") for _ in range(n))
    passages = [noise(n) for n in (30, 399, 400, 401, 650, 1500)]
    texts = [noise(rng.randrange(600)) + rng.choice(passages) + noise(rng.randrange(600)) + rng.choice(passages) for _ in range(40)]
    return texts + [texts[0]] * 3 + [None, "", "", "short", "x" * 900, "ab" * 500, passages[4], passages[4][100:] + "end"]


@pytest.mark.parametrize("length", [20, 400])
def test_removed_bytes_equal_a_count_of_all_windows(spark, length):
    texts = made_up_texts(length)
    rows = [(i, t, "own", None) for i, t in enumerate(texts)]
    assert actual(spark, rows, length) == expected(texts, length)


def test_large_groups_give_the_same_result(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", 2_000)
    texts = made_up_texts(3)
    assert actual(spark, [(i, t, None, None) for i, t in enumerate(texts)], 400) == expected(texts, 400)


def test_missing_and_repeated_ids_are_documents_of_their_own(spark):
    texts = made_up_texts(4)
    rows = [(None if i % 3 == 0 else i % 5, t, None, None) for i, t in enumerate(texts)]
    assert actual(spark, rows, 400) == expected(texts, 400)


def test_an_empty_table_gives_no_rows(spark):
    assert actual(spark, [], 400) == []


@pytest.mark.parametrize("text", [b"", b"a", b"aaaa", b"banana", b"mississippi", b"abcabcabcab", bytes(range(20)), bytes(range(20, 0, -1))])
def test_suffix_array_and_prefixes(text):
    order = suffix_array(text, len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    if text:
        near, shared = neighbour_prefixes(text, order)
        for before, here in zip(order, order[1:]):
            common = next((k for k in range(len(text) - max(before, here)) if text[before + k] != text[here + k]), len(text) - max(before, here))
            assert (near[here], shared[here]) == (before, common)


def test_suffix_array_of_random_bytes():
    rng = random.Random(5)
    for letters in (b"ab", b"abcdefgh", bytes(range(256))):
        text = bytes(rng.choice(letters) for _ in range(3000))
        assert suffix_array(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])
