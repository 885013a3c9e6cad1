"""Token ids of a corpus in compact files that many readers can decode at once.

A folder of such files holds two Parquet tables.  `frequencies` is the shared
static table: how often each id occurs, scaled to a power of two.  `blocks` has
one row for each run of whole documents, coded with a range asymmetric numeral
system in interleaved lanes: symbol i belongs to lane i modulo LANES, so a step
codes one symbol of every lane.  Blocks need only the shared table; checkpoints
hold the lanes' states inside a block, so its segments can be decoded apart as
well, and a checksum covers each block's ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scanpanel.llm.common import staged, table, with_package
from scanpanel.llm.tokens import encoder, tokenizer_text
from scanpanel.session import run_folder

END_ID = 2
LANES = 1024
#: Ids after which a block ends with its document.
BLOCK_IDS = 256 * LANES
#: Steps between two checkpoints.
SEGMENT = 128
#: The frequencies add up to two to this power, or to more for vocabularies of over a sixteenth of that.
BITS = 20
LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to add up to a power of two, at least 1 wherever a count is."""
    total = 1 << max(BITS, int(len(counts) * 16 - 1).bit_length())
    known = counts > 0
    if not known.any():
        return np.zeros(len(counts), dtype=np.uint64)
    spare = total - int(known.sum())
    scaled = np.floor(counts / counts.sum() * spare).astype(np.int64) + known
    scaled[counts.argmax()] += total - scaled.sum()
    return scaled.astype(np.uint64)


class Coder:
    """Encodes and decodes blocks of ids under one frequency table."""

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.before = np.cumsum(self.frequency, dtype=np.uint64) - self.frequency
        total = int(self.frequency.sum())
        self.bits, self.mask = np.uint64(max(total, 1).bit_length() - 1), np.uint64(max(total, 1) - 1)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies.astype(np.int64))
        self.most = self.frequency << (np.uint64(63) - self.bits)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes, list[int]]:
        """The coded words, the lanes' states at each checkpoint and where its words begin."""
        states, words, at, saved = np.full(LANES, LOW, dtype=np.uint64), [], 0, []
        for step in range(-(-len(ids) // LANES) - 1, -1, -1):
            some = ids[step * LANES : (step + 1) * LANES]
            f, x = self.frequency[some], states[: len(some)]
            full = x >= self.most[some]
            out = x[full]
            words.append(out.astype(np.uint32))
            at += len(out)
            x[full] = out >> _WORD
            whole = x // f
            states[: len(some)] = (whole << self.bits) + (x - whole * f) + self.before[some]
            if step % SEGMENT == 0:
                saved.append((states.tobytes(), at))
        coded = np.concatenate(words[::-1]) if words else np.zeros(0, dtype=np.uint32)
        return coded.astype("<u4").tobytes(), b"".join(s for s, _ in saved[::-1]), [at - n for _, n in saved[::-1]]

    def decode_segment(self, segment: int, n_ids: int, words: np.ndarray, checkpoints: bytes, starts: list[int]) -> np.ndarray:
        """The ids between one checkpoint and the next."""
        x = np.frombuffer(checkpoints, dtype=np.uint64, count=LANES, offset=segment * LANES * 8).copy()
        at, first, last = int(starts[segment]), segment * SEGMENT * LANES, min(n_ids, (segment + 1) * SEGMENT * LANES)
        out = np.empty(last - first, dtype=np.uint32)
        for begin in range(0, last - first, LANES):
            lanes = x[: min(LANES, last - first - begin)]
            slot = lanes & self.mask
            ids = self.symbol[slot]
            lanes[:] = self.frequency[ids] * (lanes >> self.bits) + slot - self.before[ids]
            empty = np.flatnonzero(lanes < LOW)
            lanes[empty] = (lanes[empty] << _WORD) | words[at : at + len(empty)]
            at += len(empty)
            out[begin : begin + len(ids)] = ids
        return out

    def decode(self, n_ids: int, words: bytes, checkpoints: bytes, starts: list[int]) -> np.ndarray:
        coded = np.frombuffer(words, dtype="<u4")
        return np.concatenate([np.zeros(0, np.uint32), *(self.decode_segment(k, n_ids, coded, checkpoints, starts) for k in range(len(starts)))])


def token_ids(docs: DataFrame, tokenizer: str | None = None, end_id: int = END_ID) -> tuple[DataFrame, DataFrame, str]:
    """Tokenize documents (doc_id, text), each followed by end_id, and count the ids on the way.

    Returns a stored table (doc_id, ids), the counts (id, n) and the numpy type
    of the ids: two bytes each if the vocabulary allows it.  A null text is empty.
    """
    docs = with_package(docs.select("doc_id", "text"))
    definition = tokenizer_text(tokenizer)
    kind = "<u2" if max(Tokenizer.from_str(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype="<u4").tobytes()

    def encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, total = encoder(definition), np.zeros(0, dtype=np.int64)
        for batch in batches:
            ids = [x + end for x in encode([t if isinstance(t, str) else "" for t in batch["text"]])]
            if not ids:
                continue
            flat = np.frombuffer(b"".join(ids), dtype="<u4")
            total = _sum(total, np.bincount(flat))
            cuts = np.cumsum([len(x) // 4 for x in ids])[:-1]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [x.tobytes() for x in np.split(flat.astype(kind), cuts)], "used": None, "counts": None})
        used = np.flatnonzero(total)
        yield pd.DataFrame({"doc_id": [None], "ids": [None], "used": [used], "counts": [total[used]]})

    id_type = docs.schema["doc_id"].dataType.simpleString()
    found = staged(docs.mapInPandas(encoded, f"doc_id {id_type}, ids binary, used array<long>, counts array<long>"), "token_ids")
    pairs = found.where("used IS NOT NULL").select(F.inline(F.arrays_zip(F.col("used").alias("id"), F.col("counts").alias("n"))))
    return found.where("ids IS NOT NULL").select("doc_id", "ids"), pairs.groupBy("id").agg(F.sum("n").alias("n")), kind


def _sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sum of two histograms of any lengths."""
    long, short = (a, b) if len(a) >= len(b) else (b, a)
    out = long.copy()
    out[: len(short)] += short
    return out


def id_counts(documents: DataFrame, kind: str = "<u4") -> DataFrame:
    """How often each id occurs in documents (ids): id, n."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                total = _sum(total, np.bincount(np.frombuffer(ids, dtype=kind)))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    return with_package(documents.select("ids")).mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(documents: DataFrame, path: str, counts: DataFrame | None = None, kind: str = "<u4") -> None:
    """Write documents (doc_id, ids as little-endian unsigned numbers of numpy type kind) in ascending doc_id order.

    Null doc_ids come first and rows that repeat a doc_id stay next to each
    other.  A document never crosses a block; a very long one has its own.
    Without counts (id, n) the ids are counted first.
    """
    spark = documents.sparkSession
    documents = with_package(documents.select("doc_id", "ids"))
    counts = (id_counts(documents, kind) if counts is None else counts).toPandas()
    width = np.dtype(kind).itemsize
    table_of = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 0, dtype=np.int64)
    table_of[counts["id"].to_numpy(int)] = counts["n"].to_numpy(int)
    frequencies = scaled_frequencies(table_of)
    used = np.flatnonzero(frequencies)
    rows = pd.DataFrame({"id": used, "frequency": frequencies[used].astype(np.int64)})
    (spark.createDataFrame(rows) if len(rows) else spark.createDataFrame([], "id long, frequency long")).coalesce(1).write.parquet(f"{path}/frequencies")

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, part = Coder(frequencies), TaskContext.get().partitionId()
        names, ids, size, before = [], [], 0, 0

        def block() -> pd.DataFrame:
            flat = np.frombuffer(b"".join(ids), dtype=kind).astype("<u4")
            words, checkpoints, starts = coder.encode(flat)
            lengths = [len(x) // width for x in ids]
            row = (part, before, names, lengths, words, checkpoints, starts, zlib.crc32(flat.tobytes()))
            return pd.DataFrame([row], columns=["part", "first_id", "doc_ids", "lengths", "words", "checkpoints", "starts", "checksum"])

        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None), batch["ids"]):
                names.append(doc_id)
                ids.append(own)
                size += len(own) // width
                if size >= BLOCK_IDS:
                    yield block()
                    names, ids, size, before = [], [], 0, before + size
        if names:
            yield block()

    id_type = documents.schema["doc_id"].dataType.simpleString()
    schema = f"part int, first_id long, doc_ids array<{id_type}>, lengths array<int>, words binary, checkpoints binary, starts array<int>, checksum long"
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = documents.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, schema).write.option("compression", "uncompressed").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and ids, decoded block by block; a damaged block raises an error."""
    shared = spark.read.parquet(f"{path}/frequencies").toPandas()
    frequencies = np.zeros(int(shared["id"].max()) + 1 if len(shared) else 0, dtype=np.uint64)
    frequencies[shared["id"].to_numpy(int)] = shared["frequency"].to_numpy(np.uint64)
    blocks = with_package(spark.read.parquet(f"{path}/blocks"))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = Coder(frequencies)
        for batch in batches:
            for row in batch.itertuples(index=False):
                ends = np.cumsum(row.lengths, dtype=np.int64)
                raw = coder.decode(int(ends[-1]), row.words, row.checkpoints, list(row.starts)).astype("<u4").tobytes()
                if zlib.crc32(raw) != row.checksum:
                    raise ValueError(f"block at id {row.first_id} of part {row.part} does not match its checksum")
                begins = ends - row.lengths
                ids = [raw[4 * a : 4 * b] for a, b in zip(begins, ends)]
                yield pd.DataFrame({"doc_id": list(row.doc_ids), "part": row.part, "begin": row.first_id + begins, "ids": ids})

    id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    found = blocks.mapInPandas(documents, f"doc_id {id_type}, part int, begin long, ids binary")
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote: a few hundred thousand at most.
    before = F.broadcast(sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    return found.join(before, "part").select("doc_id", (F.col("before") + F.col("begin")).alias("start"), "ids")


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' ids to token files and describe every document as read back from them."""
    path = run_folder(spark, "token_files")
    ids, counts, kind = token_ids(table(spark, source_dir, "documents"))
    write_token_files(ids, path, counts, kind)
    found = read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
