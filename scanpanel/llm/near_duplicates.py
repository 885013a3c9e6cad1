"""Near-duplicate documents: banded MinHash candidates, odd-sketch screening, exact confirmation.

Each text's set of word shingles gives 128 MinHash samples.  Bands of four
samples find candidate pairs; at a similarity of 0.75 all 32 bands miss a pair
once in 200,000 times.  Lower thresholds take shorter bands and wider limits.  The samples are also folded into an odd sketch, a
bitmap of 512 parities: the bits that differ between two sketches estimate how
many samples differ, which rejects candidates well below the threshold without
touching their texts.  What is left is decided on the full shingle sets.

Where many texts share a bucket and still differ, all their shingles are folded
into a second bitmap.  Two such bitmaps never differ in more bits than the sets
do in shingles, so it rejects texts just below the threshold and loses no link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.llm.common import mix, possible, staged, steps, table, with_package
from scanpanel.llm.components import connected_components
from scanpanel.llm.shingles import shingle_rows, word_hashes

SAMPLES = 128
BAND_ROWS = 4
SKETCH_WORDS = 8
#: Differing sketch bits above which a pair is rejected: about five standard deviations above the mean at similarity 0.75.
SKETCH_LIMIT = 100
#: The same for the few texts whose buckets stay open: more samples, a longer sketch, so a sharper estimate.
FINE_SAMPLES, FINE_WORDS, FINE_LIMIT = 1024, 64, 590
PERCENT = 75
#: Members of a bucket that one task compares with the bucket.
BUCKET_PART = 256
#: Share of pairs at the threshold that all bands together may miss.
MISSED = 1e-5

_SEEDS = mix(np.arange(1, FINE_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_OFFSETS = mix(np.arange(10_001, FINE_SAMPLES + 10_001, dtype=np.uint64))
_SAMPLE_NO = np.arange(FINE_SAMPLES, dtype=np.uint64) << np.uint64(32)


def minhash(shingles: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """The smallest of each of several 32-bit rehashes over a text's shingles."""
    low = np.full(samples, 2**32 - 1, dtype=np.uint64)
    for i in range(0, len(shingles), 512):
        part = shingles[None, i : i + 512] * _SEEDS[:samples, None]
        part += _OFFSETS[:samples, None]
        low = np.minimum(low, part.min(axis=1) >> np.uint64(32))
    return low


def band_rows(percent: int) -> int:
    """Samples in a band, as many as find nearly all pairs of this similarity."""
    for rows in (BAND_ROWS, 2, 1):
        if (1 - (percent / 100) ** rows) ** (SAMPLES // rows) <= MISSED:
            return rows
    raise ValueError(f"{SAMPLES} samples do not find pairs of {percent} percent similarity")


def sketch_limit(percent: int, samples: int, words: int, least: int) -> int:
    """Differing sketch bits that pairs of this similarity hardly ever exceed: six standard deviations above the mean."""
    bits, apart = words * 64, 1 - percent / 100
    thrown = 2 * samples * apart
    even, both = (1 - 2 / bits) ** thrown, (1 - 4 / bits) ** thrown
    variance = (bits + bits * (bits - 1) * both - (bits * even) ** 2) / 4 + 4 * samples * apart * (1 - apart) * even**2
    return max(least, math.ceil(bits / 2 * (1 - even) + 6 * math.sqrt(variance))) if percent < PERCENT else least


def band_keys(samples: np.ndarray, rows: int = BAND_ROWS) -> np.ndarray:
    tagged = mix(samples | _SAMPLE_NO[: len(samples)]).reshape(-1, rows)
    return mix(tagged.sum(axis=1, dtype=np.uint64)).view(np.int64)


def odd_sketch(samples: np.ndarray, words: int = SKETCH_WORDS) -> np.ndarray:
    """The parities of MinHash samples, each told apart by its number."""
    return parities(samples | _SAMPLE_NO[: len(samples)], words)


def parities(values: np.ndarray, words: int) -> np.ndarray:
    """Parity of the number of values that hash to each bit of a bitmap of so many 64-bit words."""
    bits = mix(values ^ np.uint64(0x5BD1E995)) % np.uint64(words * 64)
    odd = np.bincount(bits.astype(np.int64), minlength=words * 64) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame], band: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for first, texts in steps(batch["text"]):
            words, bounds = word_hashes(texts)
            for i in range(len(texts)):
                own = np.unique(shingle_rows(words[bounds[i] : bounds[i + 1]]))
                if len(own):
                    samples = minhash(own)
                    rows.append((len(own), hashlib.blake2b(own.tobytes(), digest_size=16).digest(), band_keys(samples, band), odd_sketch(samples)))
                else:
                    rows.append((0, None, None, None))
        made = pd.DataFrame(rows, columns=["n_shingles", "set_id", "bands", "sketch"], dtype=object)
        made.insert(0, "doc_id", batch["doc_id"].to_numpy())
        yield made


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in steps(batch["text"]):
            words, bounds = word_hashes(texts)
            sets = [np.unique(shingle_rows(words[bounds[i] : bounds[i + 1]])).view(np.int64) for i in range(len(texts))]
            yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(), "shingles": sets})


def _fine_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for sets in _shingle_sets(batches):
        fine = [odd_sketch(minhash(own.view(np.uint64), FINE_SAMPLES), FINE_WORDS) for own in sets["shingles"]]
        whole = [parities(own.view(np.uint64), FINE_WORDS) for own in sets["shingles"]]
        yield pd.DataFrame({"doc_id": sets["doc_id"], "size": sets["shingles"].map(len), "fine": fine, "whole": whole})


def _differing_bits(a: str, b: str) -> Column:
    return reduce(Column.__add__, (F.bit_count(F.get(a, F.lit(i)).bitwiseXOR(F.get(b, F.lit(i)))) for i in range(SKETCH_WORDS)))


def _differing_fine_bits(a: str, b: str) -> Column:
    """The same for long sketches: a loop, as unrolled code would be too large to be compiled."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)


def _confirmed(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    wanted = staged(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "compared")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sets = possible(docs, wanted, "doc_id").join(wanted, "doc_id", "left_semi").mapInPandas(_shingle_sets, f"doc_id {id_type}, shingles array<bigint>")
    sets = staged(sets, "shingle_sets")
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias("set_" + name))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(side("a"), "a").join(side("b"), "b").where(shared * 100 >= union * percent).select("a", "b")


def _screened(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sketches differ in few enough bits."""
    limit = sketch_limit(percent, SAMPLES, SKETCH_WORDS, SKETCH_LIMIT)
    side = lambda name: sketches.select(F.col("doc_id").alias(name), F.col("sketch").alias("sketch_" + name))
    return pairs.join(side("a"), "a").join(side("b"), "b").where(_differing_bits("sketch_a", "sketch_b") <= limit).select("a", "b")


def _to_smallest_hub(docs: DataFrame, shared: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each member with the smallest of its buckets' hubs: one pair a document."""
    return _screened(shared.where("doc_id <> hub").groupBy(F.col("doc_id").alias("b")).agg(F.min("hub").alias("a")).select("a", "b"), sketches, percent)


def _open_buckets(shared: DataFrame, components: DataFrame) -> DataFrame:
    """The buckets whose members are still in different components, with those components."""
    labelled = shared.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    labelled = staged(labelled, "labelled_buckets")
    split = labelled.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("band")
    return labelled.join(split, "band", "left_semi")


def _to_other_hubs(docs: DataFrame, buckets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Each member with every hub of its buckets that is in another component."""
    hubs = buckets.where("doc_id = hub").select("band", F.col("component").alias("hub_component"))
    apart = buckets.join(hubs, "band").where("component <> hub_component")
    return _screened(apart.select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).distinct(), sketches, percent)


def _across_components(docs: DataFrame, buckets: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """The pairs of a bucket's members in different components that pass all sketches."""
    buckets = staged(buckets.select("band", "doc_id", "component"), "open_buckets")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    wanted = staged(buckets.select("doc_id").distinct(), "open_documents")
    fine = possible(docs, wanted, "doc_id").join(wanted, "doc_id", "left_semi")
    fine = fine.mapInPandas(_fine_sketches, f"doc_id {id_type}, size bigint, fine array<bigint>, whole array<bigint>")
    parts = buckets.groupBy("band").agg(F.ceil(F.count("*") / BUCKET_PART).cast("int").alias("parts"))
    members = staged(buckets.join(parts, "band").join(sketches, "doc_id").join(fine, "doc_id"), "open_members")
    # A large bucket is dealt over tasks: its members stand on the left in one part each, on the right in every part.
    part = {"_a": F.pmod(F.xxhash64("doc_id"), "parts").cast("int"), "_b": F.explode(F.sequence(F.lit(0), F.col("parts") - 1))}
    kept = [c for c in members.columns if c not in ("band", "parts")]
    left, right = (members.select("band", *(F.col(c).alias(c + end) for c in kept), part[end].alias("part")) for end in ("_a", "_b"))
    limit, fine_limit = sketch_limit(percent, SAMPLES, SKETCH_WORDS, SKETCH_LIMIT), sketch_limit(percent, FINE_SAMPLES, FINE_WORDS, FINE_LIMIT)
    apart = (left["band"] == right["band"]) & (left["part"] == right["part"]) & (F.col("component_a") < F.col("component_b")) & (_differing_bits("sketch_a", "sketch_b") <= limit)
    # Sets of a and b shingles that differ in d have a similarity of (a + b - d) / (a + b + d).
    may_reach = _differing_fine_bits("whole_a", "whole_b") * (100 + percent) <= (F.col("size_a") + F.col("size_b")) * (100 - percent)
    close = left.join(right, apart & may_reach & (_differing_fine_bits("fine_a", "fine_b") <= fine_limit))
    return close.select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Label documents (doc_id, text) whose shingle sets have a Jaccard similarity of at least percent / 100.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over
    links) and kept (doc_id is its component's smallest), one row per input row.

    Texts with equal sets are one class from the start, so thousands of copies
    cost one row each.  Members of a band bucket are first compared with one
    hub, its smallest member; only those still in different components
    afterwards are compared with further hubs and then with each other, behind
    the sketch.

    A percent too low for the samples to find its pairs (under 9) is an error.

    Null or blank texts have no shingles and are linked with nothing.  A row
    without doc_id is linked with nothing either, has no component and is
    kept.  Rows that repeat a doc_id share one component.
    """
    docs = with_package(docs.select("doc_id", "text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_shingles bigint, set_id binary, bands array<bigint>, sketch array<bigint>"
    signed = staged(docs.mapInPandas(partial(_signatures, band=band_rows(percent)), schema), "signatures")

    known = signed.where("doc_id is not null and set_id is not null")
    classes = staged(
        known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "classes"
    )
    members = classes.select(F.explode("bands").alias("band"), "doc_id")
    hubs = members.groupBy("band").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1").drop("n")
    hubs = staged(hubs, "hubs")
    shared = staged(possible(members, hubs, "band").join(hubs, "band"), "shared_buckets")
    sketched = staged(shared.select("doc_id").distinct(), "sketched")
    sketches = possible(classes.select("doc_id", "sketch"), sketched, "doc_id").join(sketched, "doc_id", "left_semi")
    sketches = staged(sketches, "sketches")

    repeated = known.groupBy("doc_id").agg(F.min("set_id").alias("low"), F.max("set_id").alias("high")).where("low < high")
    same_id = known.join(repeated, "doc_id", "left_semi").join(classes.select("set_id", F.col("doc_id").alias("a")), "set_id")
    links = same_id.select("a", F.col("doc_id").alias("b"))
    components = tested = None
    for pairs_of in (_to_smallest_hub, _to_other_hubs, _across_components):
        pairs = pairs_of(docs, shared if components is None else _open_buckets(shared, components), sketches, percent)
        pairs = staged(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), "candidates")
        if components is None or not pairs.isEmpty():
            links = staged(links.union(_confirmed(docs, pairs, percent)), "confirmed")
            components = connected_components(links)
            tested = pairs if tested is None else tested.union(pairs)

    label = lambda df: df.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    found = signed.select("doc_id", "n_shingles", "set_id").join(
        label(classes.select("doc_id", "set_id")).select("set_id", "component"), "set_id", "left"
    )
    return found.select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "doc_id"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, all its columns unchanged.

    Of rows that repeat both doc_id and text, one stays; rows without doc_id
    and texts without words all stay.
    """
    labels = staged(near_duplicates(docs, percent).select("doc_id", "kept"), "near_duplicates")
    left = docs.join(labels.where("not kept").select("doc_id"), "doc_id", "left_anti").select(docs.columns)
    repeated = labels.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return left
    once = left.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(docs.columns).union(once)


def document_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicates(table(spark, source_dir, "documents"))
