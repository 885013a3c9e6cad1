"""Removal of byte strings that occur more than once in a corpus, found with suffix arrays.

A suffix array of a whole corpus fits no task, so the windows of the given
length are first divided into groups that can be judged apart.  Each window
belongs to the shorter byte string in it with the smallest hash, its key; equal
windows have the same one, so they meet in its group.  Neighbouring windows
mostly share it and travel as one fragment.  Groups of one fragment are done,
copies of a fragment count as one, and the different fragments of a group are
put in a block whose suffix array shows which windows share their whole length
with a neighbour.  A group too large for a block is divided again by a longer
key; a key as long as the window leaves nothing to compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.llm.common import mix, staged, table, with_package
from scanpanel.llm.shingles import powers
from scanpanel.llm.suffixes import neighbour_prefixes, suffix_array

LENGTH = 400
#: Lengths of the keys that divide the windows, one after the other, as shares of the window's length.
KEY_SHARES = (0.32, 0.8, 0.96, 1.0)
#: Fragment bytes that one suffix array holds; a larger group is divided further.
BLOCK_BYTES = 400_000
#: A byte that UTF-8 never uses ends every fragment of a block.
_END = b"\xff"
#: A span is one number: its start times this, plus its end.
_SPAN = 2**32

_VALUES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)


def _prefix_sums(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any substring follows, and the factors that make it independent of its place."""
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[np.frombuffer(raw, dtype=np.uint8)] * up[:-1], out=sums[1:])
    return sums, down


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of every run of width values, from minima within blocks of that width."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    since = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(since[: n - width + 1], upto[width - 1 : n])


def fragments(raw: bytes, length: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The fragments of one text by keys of width bytes: hash of the key, hash of the fragment, and its span."""
    if len(raw) < length:
        return (np.zeros(0, dtype=np.int64),) * 3
    sums, down = _prefix_sums(raw)
    keys = mix((sums[width:] - sums[:-width]) * down[: len(raw) - width + 1])
    ranked = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
    chosen = (_window_minimum(ranked, length - width + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
    end = np.append(first[1:], len(chosen)) + length - 1
    own = mix((sums[end] - sums[first]) * down[first])
    return keys[chosen[first]].view(np.int64), own.view(np.int64), first * _SPAN + end


def _fragments(length: int, width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [fragments(raw, length, width) for raw in batch["raw"]]
            keys, own, spans = ([row[i] for row in found] for i in range(3))
            yield batch[["text_id", "place", "copies"]].assign(keys=keys, fragments=own, spans=spans)

    return run


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bytes of the wanted fragments of each text."""
    for batch in batches:
        for raw, keys, own, copies, spans in zip(*(batch[c] for c in ("raw", "keys", "fragments", "copies", "spans"))):
            pieces = [raw[span // _SPAN : span % _SPAN] for span in spans.tolist()]
            yield pd.DataFrame({"key": keys, "fragment": own, "copies": copies, "piece": pieces})


def _flag_spans(flags: np.ndarray, length: int) -> np.ndarray:
    """Spans covered by the windows whose flags are set."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2] * _SPAN + edges[1::2] + length - 1


def repeated_in_block(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """The parts of each piece covered by strings of the length that also start elsewhere in the pieces, as spans."""
    text = _END.join([*pieces, b""])
    near, shared = neighbour_prefixes(text, suffix_array(text, length))
    again = np.flatnonzero(shared >= length)
    flags = np.zeros(len(text), dtype=bool)
    flags[again] = True
    flags[near[again]] = True
    out, start = [], 0
    for piece in pieces:
        out.append(_flag_spans(flags[start : start + max(0, len(piece) - length + 1)], length))
        start += len(piece) + 1
    return out


def _block(length: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"key": block["key"], "fragment": block["fragment"], "found": repeated_in_block(list(block["piece"]), length)})

    return run


def _in_mixed_groups(texts: DataFrame, mixed: DataFrame, length: int, widths: list[int]) -> DataFrame:
    """(key, fragment, found): repeated spans within the fragments of groups that hold different ones."""
    different = mixed.groupBy("key", "fragment").agg(
        F.sum("copies").alias("copies"), F.min(F.struct("text_id", "place", "span")).alias("source")
    )
    wanted = different.groupBy("source.text_id", "source.place").agg(
        F.collect_list(F.struct("key", "fragment", "copies", F.col("source.span").alias("span"))).alias("items")
    )
    sources = texts.drop("copies").join(wanted, ["text_id", "place"]).select(
        "raw",
        F.col("items.key").alias("keys"),
        F.col("items.fragment").alias("fragments"),
        F.col("items.copies").alias("copies"),
        F.col("items.span").alias("spans"),
    )
    pieces = staged(sources.mapInPandas(_cut, "key bigint, fragment bigint, copies bigint, piece binary"), "pieces")

    large = staged(pieces.groupBy("key").agg(F.sum(F.length("piece")).alias("size")).where(F.col("size") > BLOCK_BYTES), "large_groups")
    small = pieces.join(large, "key", "left_anti")
    size = small.agg(F.sum(F.length("piece"))).first()[0] or 0
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = small.withColumn("block", F.pmod(F.xxhash64("key"), F.lit(1 + 2 * size // BLOCK_BYTES))).repartition(tasks, "block")
    found = blocks.groupBy("block").applyInPandas(_block(length), "key bigint, fragment bigint, found array<bigint>")
    if not large.isEmpty():
        rest = pieces.join(large, "key", "left_semi").select(
            "key", "fragment", "copies", F.unhex(F.sha2("piece", 256)).alias("text_id"), F.lit(0).cast("long").alias("place"), F.col("piece").alias("raw")
        )
        rest = staged(rest, "large_group_pieces")
        spans = _repeated_spans(rest.select("text_id", "place", "copies", "raw"), length, widths)
        found = found.union(rest.join(spans, "text_id").select("key", "fragment", F.col("spans").alias("found")))
    whole = F.array(F.length("piece").cast("long"))
    copied = pieces.where("copies > 1").select("key", "fragment", whole.alias("found"))
    return staged(found.where(F.size("found") > 0).union(copied), "repeated_fragments")


def _repeated_spans(texts: DataFrame, length: int, widths: list[int]) -> DataFrame:
    """(text_id, spans): what repeats in each different text of (text_id, place, copies, raw), dividing by the first width."""
    found = texts.where(F.length("raw") >= length).mapInPandas(
        _fragments(length, widths[0]),
        "text_id binary, place bigint, copies bigint, keys array<bigint>, fragments array<bigint>, spans array<bigint>",
    )
    once = found.groupBy("text_id").agg(
        F.sum("copies").alias("copies"), F.min("place").alias("place"), *(F.first(c).alias(c) for c in ("keys", "fragments", "spans"))
    )
    once = staged(once, "fragments")
    each = once.select("text_id", "place", "copies", F.inline(F.arrays_zip("keys", "fragments", "spans")).alias("key", "fragment", "span"))

    groups = each.groupBy("key").agg(F.sum("copies").alias("n"), F.min("fragment").alias("low"), F.max("fragment").alias("high"))
    groups = staged(groups.where("n > 1").select("key", (F.col("low") < F.col("high")).alias("mixed")), "shared_keys")
    shared = staged(each.join(groups, "key"), "shared_fragments")

    spans = shared.where("not mixed").select("text_id", F.array("span").alias("spans"))
    mixed = shared.where("mixed")
    if not mixed.isEmpty():
        inside = _in_mixed_groups(texts, mixed, length, widths[1:])
        start = F.shiftright("span", 32)
        moved = F.transform("found", lambda span: span + start * F.lit(_SPAN + 1))
        spans = spans.union(mixed.join(inside, ["key", "fragment"]).select("text_id", moved.alias("spans")))
    return staged(spans.groupBy("text_id").agg(F.flatten(F.collect_list("spans")).alias("spans")), "repeated_spans")


def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for text, found in zip(texts, spans):
        if text is None or found is None:
            rows.append((None, None, None))
            continue
        raw, found = text.encode("utf-8", "surrogatepass"), np.sort(found)
        starts, ends = found // _SPAN, np.maximum.accumulate(found % _SPAN)
        apart = np.flatnonzero(starts[1:] > ends[:-1])
        starts, ends = starts[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)]
        kept = b"".join(raw[a:b] for a, b in zip([0, *ends.tolist()], [*starts.tolist(), len(raw)]))
        rows.append((kept, starts, ends))
    return pd.DataFrame(rows, columns=["kept", "starts", "ends"], dtype=object)


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Cut every byte covered by a string of length bytes that starts more than once in the documents' texts.

    Returns doc_id, n_bytes, kept (the remaining bytes; a cut can fall inside a
    character) and the removed spans as arrays starts and ends, one row per
    input row.  Every occurrence goes, the first one too, and overlapping
    occurrences within one document count.

    A null text counts as empty, and texts shorter than length stay whole.
    Rows without doc_id or with a repeated one are documents of their own.
    Texts must be shorter than 2**31 bytes, as Spark's strings are.
    """
    docs = with_package(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    docs = docs.withColumn("text_id", F.unhex(F.sha2("text", 256)))
    texts = docs.select("text_id", F.xxhash64("doc_id").alias("place"), F.lit(1).cast("long").alias("copies"), F.col("text").cast("binary").alias("raw"))
    spans = _repeated_spans(texts, length, [max(1, round(length * share)) for share in KEY_SHARES])

    joined = docs.join(spans, "text_id", "left")
    without_spans = F.pandas_udf(_without_spans, "kept binary, starts array<bigint>, ends array<bigint>")
    cut = joined.withColumn("cut", without_spans(F.when(F.col("spans").isNotNull(), F.col("text")), F.col("spans")))
    none = F.array().cast("array<bigint>")
    return cut.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.coalesce("cut.kept", F.col("text").cast("binary")).alias("kept"),
        F.coalesce("cut.starts", none).alias("starts"),
        F.coalesce("cut.ends", none).alias("ends"),
    )


def document_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, with a digest and the text of what remains."""
    return without_repeated_passages(table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
