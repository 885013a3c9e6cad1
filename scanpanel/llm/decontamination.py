"""Test items inside training documents: size-partitioned MinHash search, exact containment check.

A short item in a long document has a tiny overall similarity to it, so
documents are not compared whole.  Items are partitioned by size; for each size
class a document is cut into overlapping windows just large enough that an item
of the class lies inside one, and the windows' MinHash samples are looked up
among the items' samples.  A hit is then decided on the exact share of the
item's shingles that the document holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.llm.common import mix, steps, table, with_package
from scanpanel.llm.shingles import WIDTH, shingle_rows, word_hashes

SAMPLES = 64
#: Share of an item's distinct five-word shingles that a document must hold.
CONTAINMENT = 0.75
#: Item text that one pass over the documents searches for; larger benchmarks take more passes.
PASS_BYTES = 8_000_000
#: Items with at most so many shingles are looked up by their shingles themselves.
TINY = 4

_SEEDS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_HIGH = np.uint64(32)


class ItemIndex:
    """The MinHash samples and exact shingle sets of a bounded set of items, by size class."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids, self.sets, short = [], [], {}
        for first, part in steps(texts):
            words, bounds = word_hashes(part)
            for i in range(len(part)):
                own = np.unique(shingle_rows(words[bounds[i] : bounds[i + 1]]))
                if 0 < bounds[i + 1] - bounds[i] < WIDTH:
                    short.setdefault(int(bounds[i + 1] - bounds[i]), []).append(len(self.sets))
                if len(own):
                    self.ids.append(ids[first + i])
                    self.sets.append(own)
        #: Items of under five words, by their number of words: found among a text's runs of as many words.
        self.short = {width: self._entries(np.array(items), False) for width, items in short.items()}
        sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        levels = np.where(sizes <= TINY, 0, np.ceil(np.log2(np.maximum(sizes, 1) / TINY))).astype(np.int64)
        self.classes = [(TINY << int(k) if k else 0, *self._entries(np.flatnonzero(levels == k), k > 0)) for k in np.unique(levels)]

    def _entries(self, items: np.ndarray, sampled: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sorted lookup keys of a class with their items, and a bitmap that rejects most other keys."""
        if sampled:
            keys = np.array([_samples(self.sets[i]) for i in items]).ravel()
            owner = np.repeat(items, SAMPLES)
        else:
            keys = np.concatenate([self.sets[i] for i in items])
            owner = np.repeat(items, [len(self.sets[i]) for i in items])
        order = np.argsort(keys, kind="stable")
        known = np.zeros(16 << int(len(keys)).bit_length(), dtype=bool)
        known[keys & np.uint64(len(known) - 1)] = True
        return keys[order], owner[order], known

    def matches(self, texts: list[bytes], containment: float) -> list[tuple[int, int, int]]:
        """(text, item, shared shingles) of every item that a text holds."""
        words, bounds = word_hashes(texts)
        rows = [shingle_rows(words[bounds[i] : bounds[i + 1]]) for i in range(len(texts))]
        lengths = np.array([len(r) for r in rows], dtype=np.int64)
        if not lengths.sum():
            return []
        flat, starts = np.concatenate(rows), np.cumsum(lengths) - lengths
        candidates = set()
        for stride, *entries in self.classes:
            if stride == 0:
                found = _lookup(flat, *entries)
                owners = np.searchsorted(starts, found[0], side="right") - 1
                candidates.update(zip(owners.tolist(), found[1].tolist()))
                continue
            cuts = np.concatenate([np.arange(s, s + n, stride) for s, n in zip(starts, lengths) if n])
            owners = np.searchsorted(starts, cuts, side="right") - 1
            last = np.concatenate((owners[1:] != owners[:-1], [True]))
            for seed in range(SAMPLES):
                low = np.minimum.reduceat(flat * _SEEDS[seed], cuts)
                low = np.where(last, low, np.minimum(low, np.concatenate((low[1:], low[-1:]))))
                found = _lookup(mix_sample(low, seed), *entries)
                candidates.update(zip(owners[found[0]].tolist(), found[1].tolist()))
        out = set()
        for width, entries in self.short.items():
            for text in range(len(texts)):
                _, items = _lookup(shingle_rows(words[bounds[text] : bounds[text + 1]], width), *entries)
                out.update((text, item, 1) for item in items.tolist())
        for text, item in sorted(candidates):
            shared = int(np.isin(self.sets[item], rows[text]).sum())
            if shared >= containment * len(self.sets[item]):
                out.add((text, item, shared))
        return sorted(out)


def mix_sample(low: np.ndarray | np.uint64, seed: int) -> np.ndarray:
    """A sample's lookup key: its high bits, told apart by the number of the hash function."""
    return mix((np.atleast_1d(low) >> _HIGH) | (np.uint64(seed) << _HIGH))


def _samples(shingles: np.ndarray) -> np.ndarray:
    low = (shingles[None, :] * _SEEDS[:, None]).min(axis=1)
    return np.concatenate([mix_sample(low[seed], seed) for seed in range(SAMPLES)])


def _lookup(keys: np.ndarray, sorted_keys: np.ndarray, items: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the keys that items have, each with each of those items."""
    at = np.flatnonzero(known[keys & np.uint64(len(known) - 1)])
    low, high = (np.searchsorted(sorted_keys, keys[at], side=side) for side in ("left", "right"))
    n = high - low
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.repeat(at, n), items[np.repeat(low, n) + within]


def item_indexes(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of all items (item_id, text), each over a share of about PASS_BYTES of text."""
    items = items.select("item_id", "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    for k in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        yield ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def contaminated_documents(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Every document (doc_id, text) that holds a test item (item_id, text).

    Returns doc_id, item_id, n_shared, n_item_shingles and containment, one row
    per pair.  An item of under five words is found wherever a text has these
    words in a row; null and blank texts and items match nothing.  Repeated rows give
    repeated pairs, a null doc_id stays null.
    """
    docs = with_package(docs.select("doc_id", "text"))
    id_type, item_type = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()

    def search(index: ItemIndex) -> Callable:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [(batch["doc_id"].iloc[first + t], i, n) for first, texts in steps(batch["text"]) for t, i, n in index.matches(texts, containment)]
                yield pd.DataFrame([(d, index.ids[i], n, len(index.sets[i]), n / len(index.sets[i])) for d, i, n in found], columns=names)

        return run

    names = ["doc_id", "item_id", "n_shared", "n_item_shingles", "containment"]
    schema = f"doc_id {id_type}, item_id {item_type}, n_shared bigint, n_item_shingles bigint, containment double"
    out = None
    for index in item_indexes(items):
        found = docs.mapInPandas(search(index), schema)
        out = found if out is None else out.union(found)
    return out


def without_test_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """The documents that hold no test item, all columns and rows otherwise unchanged."""
    docs = with_package(docs)

    def keep(index: ItemIndex) -> Callable:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for first, texts in steps(batch.column("text").to_pylist()):
                    clean[[first + t for t, _, _ in index.matches(texts, containment)]] = False
                yield batch.filter(pa.array(clean))

        return run

    for index in item_indexes(items):
        docs = docs.mapInArrow(keep(index), docs.schema)
    return docs


def document_test_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return contaminated_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
