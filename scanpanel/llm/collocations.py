"""Phrases whose words occur together far more often than apart.

Counting every run of words would move more data than the texts hold.  A phrase
cannot be frequent unless its parts are, so the texts are read three times: for
words, for pairs of frequent words, and for longer runs of frequent pairs.

Each task counts the runs of its share of the texts into transducers: acyclic
automata that read a phrase word by word and add up its count.  Their states
are rows of arrays, sorted, so that runs share their beginnings; there is one
automaton for each range of first words, and those of one range are united by
adding their weights.  Parts of phrases are then looked up by running them
through the united automata.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanpanel.llm.common import mix, staged, steps, table, with_package
from scanpanel.llm.shingles import span_hashes

MIN_COUNT, LONGEST = 30, 4
#: A phrase is dropped for a longer one that has so many percent of its occurrences.
COVERED = 80
REPORTED = 2000
#: Bits of the filter for frequent parts, at most; with more parts it only lets more runs through.
FILTER_BITS = 1 << 27
#: Text bytes read in one step, and runs that a task counts before it hands on automata.
READ_BYTES, HELD = 2_000_000, 3_000_000
#: Word occurrences for each range of first words.
RANGE_WORDS = 500_000

_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2


def _words(batch: pd.DataFrame) -> Iterator[tuple[list[str], bytes, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Languages, text, and for each word: begin, end, language, key in its language, and number of its piece."""
    langs, codes = np.unique(batch["lang"].to_numpy(dtype=object).astype(str), return_inverse=True)
    own = [lang.encode("utf-8", "surrogatepass") for lang in langs]
    ends = np.cumsum([len(lang) for lang in own])
    salt = mix(span_hashes(np.frombuffer(b"".join([*own, b" "]), dtype=np.uint8), np.concatenate(([0], ends[:-1])).astype(np.int64), ends))
    for first, texts in steps(batch["text"], READ_BYTES):
        text = b"\n".join([*texts, b""]).lower()
        raw = np.frombuffer(text, dtype=np.uint8)
        kind = _KIND[raw]
        edges = np.flatnonzero(np.diff(np.concatenate(([0], (kind == 0).astype(np.int8), [0]))))
        start, end = edges[::2], edges[1::2]
        lang = codes[first + np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), start, side="right")]
        keys = mix(span_hashes(raw, start, end) ^ salt[lang]) | np.uint64(1)
        yield langs.tolist(), text, start, end, lang, keys.view(np.int64), np.cumsum(kind == 2)[start]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for langs, text, start, end, lang, keys, _ in _words(batch):
            key, first, n = np.unique(keys, return_index=True, return_counts=True)
            words = [text[a:b].decode("utf-8", "replace") for a, b in zip(start[first].tolist(), end[first].tolist())]
            if words:
                yield pd.DataFrame({"lang": [langs[i] for i in lang[first].tolist()], "word": words, "key": key, "n": n})


def spot(first: np.ndarray | Column, second: np.ndarray | Column) -> np.ndarray | Column:
    """One number for a run's first two words; the second is 0 for a single word."""
    if isinstance(first, Column):
        return first.bitwiseXOR(F.shiftright(second, 1))
    return first ^ (second >> np.int64(1))


class CountTransducer:
    """An acyclic automaton that reads runs of words and puts out their counts.

    Runs are rows of LONGEST word keys, filled up with 0.  Depth by depth, a
    state is a row of the arrays and its successors lie side by side, so equal
    beginnings are stored once.
    """

    def __init__(self, labels: list[np.ndarray], successors: list[np.ndarray], counts: np.ndarray):
        self.labels, self.successors, self.counts = labels, successors, counts

    @classmethod
    def of(cls, runs: np.ndarray, counts: np.ndarray) -> CountTransducer:
        """The automaton of runs in any order; counts of equal runs are added."""
        order = np.lexsort(runs.T[::-1])
        runs, counts = runs[order], counts[order]
        labels, successors, above, new = [], [], None, np.zeros(len(runs), dtype=bool)
        for depth in range(runs.shape[1]):
            new[:1] = True
            new[1:] |= runs[1:, depth] != runs[:-1, depth]
            states = np.flatnonzero(new)
            if above is not None:
                successors.append(np.diff(np.append(np.searchsorted(states, above), len(states))).astype(np.int32))
            labels.append(runs[states, depth])
            above = states
        return cls(labels, successors, np.add.reduceat(counts, above) if len(runs) else counts)

    def runs(self) -> np.ndarray:
        """All runs that the automaton accepts, in order."""
        columns = []
        for depth, labels in enumerate(self.labels):
            for successors in self.successors[depth:]:
                labels = np.repeat(labels, successors)
            columns.append(labels)
        return np.stack(columns, axis=1)

    def __call__(self, runs: np.ndarray) -> np.ndarray:
        """The counts of runs, 0 for those it does not accept."""
        low, high = np.zeros(len(runs), dtype=np.int64), np.full(len(runs), len(self.labels[0]))
        for depth, labels in enumerate(self.labels):
            end, wanted = high, runs[:, depth]
            while (low < high).any():
                middle = (low + high) // 2
                less = (low < high) & (labels[np.minimum(middle, len(labels) - 1)] < wanted)
                low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
            found = low < end
            found[found] = labels[low[found]] == wanted[found]
            if depth < len(self.successors):
                first = np.concatenate(([0], np.cumsum(self.successors[depth])))
                low, high = np.where(found, first[np.minimum(low, len(first) - 2)], 0), np.where(found, first[np.minimum(low + 1, len(first) - 1)], 0)
        out = np.zeros(len(runs), dtype=np.int64)
        out[found] = self.counts[low[found]]
        return out

    def packed(self) -> bytes:
        parts = [*self.labels, *self.successors, self.counts]
        return b"".join([np.array([len(x) for x in self.labels], dtype=np.int64).tobytes(), *(p.tobytes() for p in parts)])

    @classmethod
    def unpacked(cls, raw: bytes) -> CountTransducer:
        sizes = np.frombuffer(raw, dtype=np.int64, count=LONGEST).tolist()
        parts, at = [], 8 * LONGEST
        for size, kind in [*((n, np.int64) for n in sizes), *((n, np.int32) for n in sizes[:-1]), (sizes[-1], np.int64)]:
            parts.append(np.frombuffer(raw, dtype=kind, count=size, offset=at))
            at += parts[-1].nbytes
        return cls(parts[:LONGEST], parts[LONGEST:-1], parts[-1])


def _by_range(runs: np.ndarray, counts: np.ndarray, ranges: int) -> pd.DataFrame:
    """An automaton for each range that has runs."""
    place = spot(runs[:, 0], runs[:, 1]) % ranges
    order = np.argsort(place, kind="stable")
    found, start = np.unique(place[order], return_index=True)
    parts = np.split(order, start[1:]) if len(order) else []
    return pd.DataFrame({"range": found, "automaton": [CountTransducer.of(runs[p], counts[p]).packed() for p in parts]})


def _runs(batches: Iterator[pd.DataFrame], lengths: tuple[int, ...], frequent: np.ndarray, part: int, ranges: int) -> Iterator[pd.DataFrame]:
    """Automata of the runs of some lengths whose parts of one or two words may all be frequent."""
    held, n = [], 0
    passes = lambda places: (frequent[(places & (len(frequent) * 8 - 1)) >> 3] >> (places & 7).astype(np.uint8)) & 1 == 1
    for batch in batches:
        for *_, keys, piece in _words(batch):
            known = passes(keys if part == 1 else spot(keys[:-1], keys[1:]))
            for length in lengths:
                size = max(0, len(keys) - length + 1)
                kept = piece[:size] == piece[len(piece) - size :]
                for k in range(length - part + 1):
                    kept &= known[k : k + size]
                at = np.flatnonzero(kept)
                rows = np.zeros((len(at), LONGEST), dtype=np.int64)
                for k in range(length):
                    rows[:, k] = keys[at + k]
                held.append(rows)
                n += len(at)
        if n > HELD:
            yield _by_range(np.concatenate(held), np.ones(n, dtype=np.int64), ranges)
            held, n = [], 0
    if n:
        yield _by_range(np.concatenate(held), np.ones(n, dtype=np.int64), ranges)


def _union(automata: pd.DataFrame, least: int) -> pd.DataFrame:
    """One automaton for a range, of the runs that reach a count over all automata."""
    parts = [CountTransducer.unpacked(raw) for raw in automata["automaton"]]
    whole = CountTransducer.of(np.concatenate([p.runs() for p in parts]), np.concatenate([p.counts for p in parts]))
    kept = whole.counts >= least
    whole = CountTransducer.of(whole.runs()[kept], whole.counts[kept])
    return pd.DataFrame({"range": automata["range"].iloc[:1], "automaton": [whole.packed()]})


def _accepted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All runs of the automata with their counts."""
    for batch in batches:
        for raw in batch["automaton"]:
            automaton = CountTransducer.unpacked(raw)
            yield pd.DataFrame({"words": [run[run != 0] for run in automaton.runs()], "a": automaton.counts})


def _looked_up(parts: pd.DataFrame, automata: pd.DataFrame) -> pd.DataFrame:
    runs = np.zeros((len(parts), LONGEST), dtype=np.int64)
    for i, part in enumerate(parts["part"]):
        runs[i, : len(part)] = part
    total = sum((CountTransducer.unpacked(raw)(runs) for raw in automata["automaton"]), np.zeros(len(runs), dtype=np.int64))
    return pd.DataFrame({"words": parts["words"], "k": parts["k"], "is_first": parts["is_first"], "f": total})


def _filter(places: DataFrame) -> np.ndarray:
    """A bitmap in which the numbers of a stored table (place) are marked: sixteen bits each, up to FILTER_BITS."""
    bits = min(FILTER_BITS, 1 << max(6, (16 * places.count()).bit_length()))
    at = F.col("place").bitwiseAND(F.lit(bits - 1))
    bit = F.call_function("shiftleft", F.lit(1), at.bitwiseAND(F.lit(7)).cast("int"))
    marked = places.groupBy(F.shiftright(at, 3).alias("byte")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(bits // 8, dtype=np.uint8)
    out[marked["byte"].to_numpy(dtype=np.int64)] = marked["bits"].to_numpy(dtype=np.uint8)
    return out


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, covered: int = COVERED, reported: int = REPORTED) -> DataFrame:
    """The strongest phrases of two to four words in each language of documents (text, lang).

    A phrase within punctuation counts with all its occurrences a.  Cut after
    each of its words, its parts occur l and r times; the cut with the lowest
    2,000,000 a / (l + r), rounded down, gives its score.  Phrases go that lie
    inside a longer one with at least `covered` percent of their occurrences.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score,
    `reported` rows a language.  A null lang is `und`, null and empty texts
    have no words.  Words are told apart by 64-bit numbers.
    """
    texts = with_package(docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang")))
    counted = texts.mapInPandas(_word_counts, "lang string, word string, key bigint, n bigint")
    words = staged(counted.groupBy("lang", "key", "word").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = staged(words.where(F.col("n") >= min_count).select("lang", "word", "key", "n"), "frequent_words")
    ranges = 1 + (words.agg(F.sum("n")).first()[0] or 0) // RANGE_WORDS

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = np.zeros((len(batch), LONGEST), dtype=np.int64)
            runs[:, 0] = batch["key"]
            yield _by_range(runs, batch["n"].to_numpy(dtype=np.int64), ranges)

    schema = "range bigint, automaton binary"

    def counted_runs(lengths: tuple[int, ...], places: DataFrame, part: int) -> DataFrame:
        read = partial(_runs, lengths=lengths, frequent=_filter(places), part=part, ranges=ranges)
        shards = texts.mapInPandas(read, schema)
        return staged(shards.groupBy("range").applyInPandas(partial(_union, least=min_count), schema), "automata")

    accepted = lambda automata: staged(automata.mapInPandas(_accepted, "words array<bigint>, a bigint"), "phrases")
    two = counted_runs((2,), frequent.select(F.col("key").alias("place")), 1)
    pairs = accepted(two)
    longer = counted_runs((3, 4), pairs.select(spot(F.col("words")[0], F.col("words")[1]).alias("place")), 2)
    phrases = pairs.union(accepted(longer))
    automata = frequent.select("key", "n").mapInPandas(single, schema).union(two).union(longer)

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: F.slice("words", i, m))))
    longest = phrases.where(size > 2).select(F.explode(inner).alias("words"), F.col("a").alias("longer")).groupBy("words").agg(F.max("longer").alias("longer"))
    phrases = phrases.join(longest, "words", "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * covered, F.lit(True))).drop("longer")
    phrases = staged(phrases, "own_phrases")

    cut = phrases.select("words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    both = F.array(F.struct(F.lit(True).alias("is_first"), F.slice("words", F.lit(1), F.col("k")).alias("part")), F.struct(F.lit(False).alias("is_first"), F.slice("words", F.col("k") + 1, size).alias("part")))
    parts = cut.select("words", "k", F.inline(both))
    parts = parts.withColumn("range", F.pmod(spot(F.col("part")[0], F.coalesce(F.get("part", F.lit(1)), F.lit(0).cast("long"))), F.lit(ranges)))
    found = parts.groupBy("range").cogroup(automata.groupBy("range")).applyInPandas(_looked_up, "words array<bigint>, k int, is_first boolean, f bigint")
    sides = found.groupBy("words", "k").agg(F.max(F.when(F.col("is_first"), F.col("f"))).alias("l"), F.max(F.when(~F.col("is_first"), F.col("f"))).alias("r"))
    score = F.expr("cast(cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r) as bigint)")
    lowest = phrases.join(sides, "words").withColumn("score", score).groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    lowest = staged(lowest.select("words", "a", "cut.*"), "scores")

    spelled = lowest.select("words", F.posexplode("words").alias("place", "key")).join(frequent.select("lang", "key", "word"), "key")
    spelled = spelled.groupBy("words").agg(F.min("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelled"))
    named = lowest.join(spelled, "words").withColumn("phrase", F.array_join("spelled.word", " "))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= reported)
    return ranked.join(F.broadcast(totals) if totals.count() < 10_000 else totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )


def document_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The strongest phrases of every language, over all documents."""
    return collocations(table(spark, source_dir, "documents"))
