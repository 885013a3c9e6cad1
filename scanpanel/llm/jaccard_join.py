"""Exact similarity join of documents on their word n-grams, through a matrix of groups and tokens.

Comparing a document with groups of similar documents is cheaper than with each
of them: a group keeps the union of its members' shingles, and a document that
shares too little with the union is similar to no member.

A pair above the threshold differs in few shingles.  Shingles are dealt by
their hash over one more part than that, so such a pair agrees in a whole part
at least.  The parts are the tokens of the matrix: documents that share one
come into the same or into paired groups.  Paired groups are compared by their
unions first, and only those that may hold a similar member are opened and
counted shingle by shingle.  No link is left to chance.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.llm.common import mix, possible, staged, steps, table, with_package
from scanpanel.llm.components import connected_components
from scanpanel.llm.shingles import shingle_rows, word_hashes

WIDTH = 3
PERCENT = 90
#: Sets and shingles of one group; larger groups are split.
GROUP_SETS, GROUP_SHINGLES = 256, 1_000_000
#: Parts beyond those that a similar pair needs, so that parts of one shingle or none are seldom used.
SPARE = 1


def size_bands(percent: int) -> np.ndarray:
    """Smallest sizes of successive bands; a set's similar sets are at most one band away."""
    lows = [1]
    while lows[-1] < 2**40:
        lows.append(lows[-1] * 100 // percent + 1)
    return np.array(lows, dtype=np.int64)


def part_keys(shingles: np.ndarray, bands: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; two different sets above the threshold have one in common.

    `shingles` are distinct and sorted.  The set is divided once as its band
    needs it and once as the band below does, where its smaller partners are.
    """
    own = int(np.searchsorted(bands, len(shingles), side="right")) - 1
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))
    keys = []
    for band in range(max(0, own - 1), own + 1):
        differing = int(bands[band + 1] - 1) * (100 - percent) // percent
        if differing == 0:
            continue
        parts = differing + 1 + SPARE
        edges = np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts)
        cuts = np.concatenate(([0], np.searchsorted(shingles, edges), [len(shingles)]))
        found = mix((sums[cuts[1:]] - sums[cuts[:-1]]) ^ mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        # Of the parts that a pair shares, at most SPARE are thin unless both sets have more thin ones.
        thin = np.diff(cuts) <= 1
        keys.append(found if thin.sum() > SPARE else found[~thin])
    return np.concatenate(keys).view(np.int64) if keys else np.zeros(0, dtype=np.int64)


def _sets(texts: list[bytes], width: int) -> list[np.ndarray]:
    words, bounds = word_hashes(texts)
    return [np.unique(shingle_rows(words[bounds[i] : bounds[i + 1]], width)) for i in range(len(texts))]


def _digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def _signatures(batches: Iterator[pd.DataFrame], width: int, percent: int) -> Iterator[pd.DataFrame]:
    bands = size_bands(percent)
    for batch in batches:
        rows = []
        for _, texts in steps(batch["text"]):
            for own in _sets(texts, width):
                rows.append((len(own), _digest(own), part_keys(own, bands, percent)) if len(own) else (0, None, None))
        made = pd.DataFrame(rows, columns=["n_shingles", "set_id", "keys"], dtype=object)
        made.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield made


def _shingle_sets(batches: Iterator[pd.DataFrame], width: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in steps(batch["text"]):
            ids = batch["doc_id"].iloc[first : first + len(texts)].to_numpy()
            sets = _sets(texts, width)
            yield pd.DataFrame({"doc_id": ids, "set_id": [_digest(own) for own in sets], "shingles": [own.view(np.int64) for own in sets]})


class Group:
    """The token union of a group of sets, with the members that hold each token."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets], dtype=np.int64)
        self.union, token = np.unique(np.concatenate(sets), return_inverse=True)
        self.members = np.repeat(np.arange(len(sets)), self.sizes)[np.argsort(token, kind="stable")]
        self.start = np.concatenate(([0], np.cumsum(np.bincount(token, minlength=len(self.union)))))

    def similar(self, query: np.ndarray, percent: int) -> np.ndarray:
        """The members whose Jaccard similarity to the query is at least percent / 100."""
        at = np.searchsorted(self.union, query)
        at = at[self.union[np.minimum(at, len(self.union) - 1)] == query]
        if len(at) * 100 < len(query) * percent:
            return at[:0]
        n = self.start[at + 1] - self.start[at]
        holders = self.members[np.repeat(self.start[at] - np.cumsum(n) + n, n) + np.arange(n.sum())]
        both = np.bincount(holders, minlength=len(self.sizes))
        return np.flatnonzero(both * 100 >= (len(query) + self.sizes - both) * percent)


def spanning_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links (left, right) that connect all similar sets of two groups, or of one where right is None; none is superfluous."""
    group = Group(left if right is None else right)
    shift = 0 if right is None else len(left)
    root = np.arange(shift + len(group.sizes))
    links = []
    for i, query in enumerate(left):
        for j in group.similar(query, percent).tolist():
            a, b = root[i], root[shift + j]
            if a != b:
                root[root == b] = a
                links.append((i, j))
    return links


def _compared(frame: pd.DataFrame, percent: int) -> pd.DataFrame:
    sides = [frame[frame["side"] == k] for k in (0, 1)]
    sets = [list(side["shingles"]) for side in sides]
    ids = [side["doc_id"].to_numpy() for side in sides]
    links = spanning_links(sets[0], sets[1] or None, percent)
    other = ids[1] if sets[1] else ids[0]
    return pd.DataFrame({"a": [ids[0][i] for i, _ in links], "b": [other[j] for _, j in links]}, columns=["a", "b"])


def _links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar sets of the classes (doc_id, n_shingles, keys)."""
    members = classes.select(F.explode("keys").alias("key"), "doc_id")
    shared = staged(members.groupBy("key").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared_parts")
    members = staged(possible(members, shared, "key").join(shared, "key"), "members")

    led = members.groupBy("doc_id").agg(F.min("leader").alias("leader")).join(classes.select("doc_id", "n_shingles"), "doc_id")
    parts = F.greatest(F.ceil(F.count("*") / GROUP_SETS), F.ceil(F.sum("n_shingles") / GROUP_SHINGLES)).cast("int")
    led = staged(led, "led")
    grouped = led.join(led.groupBy("leader").agg(parts.alias("parts")), "leader")
    grouped = staged(grouped.select("doc_id", F.struct("leader", F.pmod(F.xxhash64("doc_id"), "parts").alias("part")).alias("group")), "groups")

    matrix = staged(members.join(grouped, "doc_id").select("key", "group").distinct(), "group_tokens")
    paired = matrix.withColumnRenamed("group", "left").join(matrix.withColumnRenamed("group", "right"), "key").where("left <= right")
    paired = paired.select("left", "right").distinct().withColumn("pair", F.xxhash64("left", "right"))
    sides = F.when(F.col("left") == F.col("right"), F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("group")))).otherwise(
        F.array(F.struct(F.lit(0).alias("side"), F.col("left").alias("group")), F.struct(F.lit(1).alias("side"), F.col("right").alias("group")))
    )
    visits = staged(paired.select("pair", F.inline(sides)), "paired_groups")

    id_type = docs.schema["doc_id"].dataType.simpleString()
    wanted = grouped.select("doc_id")
    sets = possible(docs, wanted, "doc_id").mapInPandas(partial(_shingle_sets, width=width), f"doc_id {id_type}, set_id binary, shingles array<bigint>")
    sets = staged(sets.where(F.size("shingles") > 0).join(wanted.distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id", "set_id"]), "shingle_sets")
    sent = visits.join(grouped, "group").join(sets, "doc_id").select("pair", "side", "doc_id", "shingles")
    return sent.groupBy("pair").applyInPandas(partial(_compared, percent=percent), f"a {id_type}, b {id_type}")


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Components of documents (doc_id, text) linked by a Jaccard similarity of at least percent / 100 of their shingle sets.

    Returns doc_id, n_shingles and component_id (smallest doc_id reachable over
    links), one row per input row.  Texts with equal sets are one class from
    the start, so copies cost one row each and are never paired.

    Null or blank texts have no shingles and are linked with nothing; neither
    are rows without doc_id, whose component is null.  Rows that repeat a
    doc_id share one component.
    """
    docs = with_package(docs.select("doc_id", "text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles bigint, set_id binary, keys array<bigint>"
    signed = staged(docs.mapInPandas(partial(_signatures, width=width, percent=percent), schema), "signatures")
    known = signed.where("doc_id is not null and set_id is not null")
    classes = staged(
        known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("keys").alias("keys")), "classes"
    )
    repeated = known.groupBy("doc_id").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    same_id = known.join(repeated, "doc_id", "left_semi").join(classes.select("set_id", F.col("doc_id").alias("a")), "set_id")
    links = _links(docs.where("doc_id is not null"), classes.drop("set_id"), width, percent)
    components = connected_components(links.union(same_id.select("a", F.col("doc_id").alias("b"))))
    labelled = classes.select("doc_id", "set_id").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    labelled = labelled.select("set_id", F.coalesce("component", "doc_id").alias("component"))
    return signed.join(labelled, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    )


def document_similarity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by nearly equal wording, over all documents."""
    return similar_documents(table(spark, source_dir, "documents"))
