"""Pack tokenized documents into as few fixed-size training sequences as possible.

Only the number of pieces of each length matters for a plan, so planning works
on a histogram with at most one entry per length, whatever the corpus size.
Large lengths are rounded up within groups of equal cardinality; a linear
program over the few rounded sizes finds the best combinations; actual pieces
then take the places of the rounded ones, and what room is left goes to the
remaining pieces, longest first, each where it fits best.  The plan is a list
of runs (length, ranks, sequences, offset) that every piece looks itself up in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scanpanel.llm.common import staged, table, with_package
from scanpanel.llm.tokens import encoder, tokenizer_text

CAPACITY = 4096
END_ID = 1
#: Rounded sizes of the linear program.
GROUPS = 128
#: Steps of length that the linear program tells apart in a whole sequence.
UNITS = 256
#: Pieces longer than this share of a sequence are large.
LARGE = 1 / 3
#: Exchanges of combinations after which the linear program stops improving its plan, which is valid at any time.
EXCHANGES = 2000

RUN_SCHEMA = "length int, first_rank long, n long, first_sequence long, offset long"


def _best_combination(sizes: np.ndarray, values: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size give the greatest total value within the capacity."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes.min()), capacity + 1):
        fits = sizes <= room
        gains = np.where(fits, best[room - np.where(fits, sizes, 0)] + values, 0.0)
        k = int(gains.argmax())
        if gains[k] > best[room - 1] + 1e-12:
            best[room], choice[room] = gains[k], k
        else:
            best[room] = best[room - 1]
    counts, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            counts[choice[room]] += 1
            room -= int(sizes[choice[room]])
    return counts


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Combinations of sizes (one a column) and how often to use each, to cover the demand with the fewest sequences."""
    basis = np.diag((capacity // sizes).astype(float))
    for _ in range(EXCHANGES):
        values = np.linalg.solve(basis.T, np.ones(len(sizes)))
        new = _best_combination(sizes, values, capacity)
        if values @ new <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, np.column_stack((demand, new))).T
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = new
    return basis, np.maximum(np.linalg.solve(basis, demand), 0)


def packing_plan(histogram: dict[int, int], capacity: int = CAPACITY) -> tuple[list[tuple[int, int, int, int, int]], int]:
    """Runs (length, first_rank, n, first_sequence, offset) that place every piece, and the number of sequences.

    The n pieces of a length from first_rank on go, one each, to n sequences
    from first_sequence on, at the same offset.
    """
    left = {length: n for length, n in histogram.items() if n}
    rank: dict[int, int] = defaultdict(int)
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens -> sequences (first, n)
    runs, sequences = [], 0
    open_room = np.zeros(capacity + 1, dtype=bool)

    def place(length: int, n: int, room: int, first: int) -> None:
        runs.append((length, rank[length], n, first, capacity - room))
        rank[length] += n
        left[length] -= n

    def keep(room: int, first: int, n: int) -> None:
        if n and room:
            rooms[room].append((first, n))
            open_room[room] = True

    large = sorted((length for length in left if capacity * LARGE < length), reverse=True)
    if large:
        ends = np.cumsum([left[length] for length in large])
        group = np.minimum((ends - 1) * GROUPS // ends[-1], GROUPS - 1)
        groups = [[length for length, g in zip(large, group) if g == k] for k in np.unique(group)]
        unit = max(1, capacity // UNITS)
        sizes = -(-np.array([g[0] for g in groups]) // unit)
        patterns, amounts = combinations(sizes, np.array([sum(left[x] for x in g) for g in groups], dtype=float), capacity // unit)
        for pattern, amount in zip(patterns.T, np.floor(amounts + 1e-6).astype(np.int64)):
            parts = [(sequences, int(amount), capacity)]
            sequences += int(amount)
            for k in np.repeat(np.arange(len(groups)), pattern.astype(int)):
                after = []
                for first, n, room in parts:
                    for length in groups[k]:
                        some = min(n, left[length])
                        if some:
                            place(length, some, room, first)
                            after.append((first, some, room - length))
                            first, n = first + some, n - some
                    if n:
                        after.append((first, n, room))
                parts = after
            for first, n, room in parts:
                keep(room, first, n)

    for length in sorted(left, reverse=True):
        while left[length]:
            room = length + int(open_room[length:].argmax())
            if open_room[room]:
                first, n = rooms[room].pop()
                open_room[room] = bool(rooms[room])
                some = min(n, left[length])
                place(length, some, room, first)
                keep(room, first + some, n - some)
                keep(room - length, first, some)
            else:
                full = max(1, left[length] // (capacity // length))
                keep(capacity, sequences, full)
                sequences += full
    return runs, sequences


def _ranked(length_at: int) -> object:
    """Number the rows of each length within a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, part = np.zeros(0, dtype=np.int64), TaskContext.get().partitionId()
        for batch in batches:
            lengths = batch.column(length_at).to_numpy(zero_copy_only=False).astype(np.int64)
            if len(lengths) and lengths.max() >= len(seen):
                seen = np.concatenate((seen, np.zeros(lengths.max() + 1 - len(seen), dtype=np.int64)))
            ranks = pd.Series(lengths).groupby(lengths).cumcount().to_numpy() + seen[lengths]
            np.add.at(seen, lengths, 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(lengths), part)), pa.array(ranks.astype(np.int64))], [*batch.schema.names, "_part", "_rank"]
            )

    return run


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to pieces with an int column length from 1 to capacity.

    Every row gets a place; sequences have no gaps and no overlaps.  An empty
    table stays empty.
    """
    spark = pieces.sparkSession
    # Stored first: in one stage, making and ranking the pieces would need two Python workers a task.
    pieces = staged(pieces, "unranked_pieces")
    schema = T.StructType([*pieces.schema, T.StructField("_part", T.LongType()), T.StructField("_rank", T.LongType())])
    ranked = staged(with_package(pieces).mapInArrow(_ranked(pieces.columns.index("length")), schema), "pieces")
    counts = staged(ranked.groupBy("_part", "length").count(), "length_counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs, _ = packing_plan(histogram, capacity)
    runs = pd.DataFrame(runs, columns=["length", "first_rank", "n", "first_sequence", "offset"])
    runs = spark.createDataFrame(runs, RUN_SCHEMA) if len(runs) else spark.createDataFrame([], RUN_SCHEMA)
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("_part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    # The runs follow from the histogram of at most `capacity` lengths, so their number does not grow with the rows.
    placed = ranked.join(starts, ["_part", "length"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    runs = F.broadcast(runs.withColumnRenamed("length", "_length"))
    inside = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("first_rank") + F.col("n"))
    sequence = F.col("first_sequence") + F.col("_rank") - F.col("first_rank")
    return placed.join(runs, inside).select(*pieces.columns, sequence.alias("sequence_id"), "offset")


def token_pieces(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Tokenize documents (doc_id, text), end each with end_id and cut those longer than a sequence.

    Returns doc_id, piece (from 0), start (the document's ids before it),
    length and ids (little-endian unsigned 32-bit).  A null or empty text has
    its end id alone.
    """
    docs = with_package(docs.select("doc_id", "text"))
    definition, end, size = tokenizer_text(tokenizer), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(definition)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.iloc[at : at + 500]
                ids = [x + end for x in encode([t if isinstance(t, str) else "" for t in some["text"]])]
                rows = [(d, k, k * capacity, len(x[k * size : (k + 1) * size]) // 4, x[k * size : (k + 1) * size]) for d, x in zip(some["doc_id"], ids) for k in range(-(-len(x) // size))]
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids"])

    return docs.mapInPandas(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, piece int, start long, length int, ids binary")


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    pieces = token_pieces(table(spark, source_dir, "documents"))
    placed = packed(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return placed.withColumn("length", F.col("length").cast("long"))
