"""Words that differ in one letter, and the spelling that each of them most likely stands for.

All words are laid into a trie whose edges are rows of a table: a node, the
letters that follow it and the node they lead to.  Nodes without a choice are
left out, so an edge may carry many letters.  A search is a row as well: a word,
how far it is read, the node reached and the edits made.  Joining the searches
with the edges moves them all one edge on; a search that has read its word and
stands at the end of another one with one edit has found a neighbour.

An edit in the first half of a word leaves its second half as it is.  So every
word is searched twice, forwards and backwards, each time from the node of its
first half: near the root, where nodes have most edges, no search branches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scanpanel.llm.common import mix, staged, steps, with_package
from scanpanel.llm.shingles import span_hashes

MIN_LENGTH, MIN_COUNT = 5, 3
#: A spelling is another one's form if it occurs so many times as often.
DOMINANCE = 2
#: Letters beyond a node by which a search decides whether to go there.
AHEAD = 2


def _letters(raw: np.ndarray) -> np.ndarray:
    """Which bytes of lower-cased UTF-8 belong to a-z or to the letters from U+00C0 to U+00FF, which begin with C3."""
    first = raw == 0xC3
    return ((raw >= ord("a")) & (raw <= ord("z"))) | first | np.concatenate(([False], first[:-1]))


def _runs(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in steps(batch.column("text").to_pylist()):
            text = b" ".join([*texts, b""]).lower()
            raw = np.frombuffer(text, dtype=np.uint8)
            edges = np.flatnonzero(np.diff(np.concatenate(([0], _letters(raw).astype(np.int8), [0]))))
            start, end = edges[::2], edges[1::2]
            long_enough = end - start >= min_bytes
            start, end = start[long_enough], end[long_enough]
            ends = np.cumsum([len(t) + 1 for t in texts])
            owner = np.searchsorted(ends, start, side="right")
            _, chosen, n = np.unique(mix(span_hashes(raw, start, end) + owner.astype(np.uint64)), return_index=True, return_counts=True)
            words = [text[a:b] for a, b in zip(start[chosen].tolist(), end[chosen].tolist())]
            columns = [batch.column("doc_id").take(pa.array(first + owner[chosen])), pa.array(words, pa.binary()).cast(pa.string()), pa.array(n.astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "word", "n"])


def letter_runs(docs: DataFrame, min_bytes: int = 1) -> DataFrame:
    """(doc_id, word, n): how often each run of letters occurs in a text of (doc_id, text), A-Z in lower case.

    Letters are those of Western European languages, up to U+00FF.  Null texts have none.
    Runs of fewer bytes than asked for can be left out at once.
    """
    docs = with_package(docs.select("doc_id", "text"))
    return docs.mapInArrow(partial(_runs, min_bytes=min_bytes), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, word string, n bigint")


def word_counts(words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n over all (word, n), for words of so many letters and occurrences at least."""
    long_enough = words.where(F.char_length("word") >= min_length)
    return long_enough.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _node(side: Column, text: Column, depth: Column) -> Column:
    return F.xxhash64(side, F.substring(text, F.lit(1), depth))


def _letter_bit(at: Column) -> Column:
    """A bit for the letter at a place of the text, by the last six bits of its code; few letters share one, and the end has the first."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(F.substring("text", at + 1, F.lit(1))))


def _trie(texts: DataFrame) -> DataFrame:
    """Edges (node, label, child, near, near_n, ahead) of the tries of all texts, from the depth where searches begin.

    near is the word that ends at the child, and ahead the letters that come
    one and two places after it.
    """
    size = F.char_length("text")
    depths = F.sequence(F.greatest(F.lit(0), F.floor((size - 1) / 2).cast("int")), size)
    passed = texts.select("side", "text", "n", size.alias("size"), F.explode(depths).alias("depth"))
    # The shortest text that passes a node stands for it: its own way begins early enough.
    order = F.call_function("shiftleft", F.col("size").cast("long"), F.lit(40)) + F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    passed = passed.withColumn("order", order).withColumn("node", _node(F.col("side"), F.col("text"), F.col("depth")))
    letter = F.ascii(F.substring("text", F.col("depth") + 1, F.lit(1)))
    nodes = passed.groupBy("node").agg(
        F.min(letter).alias("low"),
        F.max(letter).alias("high"),
        F.max((F.col("depth") == F.floor(F.col("size") / 2)).cast("int")).alias("begun"),
        F.min("order").alias("first"),
        *(F.bit_or(_letter_bit(F.col("depth") + k)).alias(f"ahead_{k}") for k in range(AHEAD)),
    )
    # A node counts if it has a choice, a word ends there or a search begins there.
    nodes = nodes.where("low < high or low = 0 or begun = 1").drop("low", "high", "begun")
    way = Window.partitionBy("side", "text").orderBy("depth")
    stops = passed.join(nodes, "node").withColumn("above", F.lag(F.struct("node", "depth")).over(way))
    ends = F.col("depth") == F.col("size")
    return stops.where("order = first and above is not null").select(
        F.col("above.node").alias("node"),
        F.col("node").alias("child"),
        F.substring("text", F.col("above.depth") + 1, F.col("depth") - F.col("above.depth")).alias("label"),
        F.when(ends, F.when(F.col("side") == 0, F.col("text")).otherwise(F.reverse("text"))).alias("near"),
        F.when(ends, F.col("n")).alias("near_n"),
        *(f"ahead_{k}" for k in range(AHEAD)),
    )


def _moves() -> list[tuple[Column, Column]]:
    """Ways to follow an edge: the condition, and the state afterwards."""
    m, rest = F.char_length("label"), F.char_length("text") - F.col("read")
    ahead = lambda n: F.substring("text", F.col("read") + 1, n)
    state = lambda n, edits: F.struct((F.col("read") + n).alias("read"), edits.alias("edits"))

    def goes_on(n: Column) -> Column:
        """Some word goes on like this one after the edge, or ends with it, as far as the next letters tell."""
        letters = (F.col(f"ahead_{k}").bitwiseAND(_letter_bit(F.col("read") + n + k)) != 0 for k in range(AHEAD))
        return reduce(Column.__and__, letters)

    same = (ahead(m) == F.col("label")) & ((F.col("edits") == 0) | goes_on(m))
    moves = [(same, state(m, F.col("edits")))]
    for n in (m - 1, m, m + 1):
        edited = (F.col("edits") == 0) & (n <= rest) & goes_on(n) & (F.levenshtein(F.col("label"), ahead(n), 1) == 1)
        moves.append((edited, state(n, F.lit(1))))
    return moves


def neighbours(words: DataFrame) -> DataFrame:
    """(word, near, near_n) for all pairs of different words (word, n) that one inserted, deleted or replaced letter makes equal."""
    sides = F.inline(F.array(F.struct(F.lit(0).alias("side"), F.col("word").alias("text")), F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text"))))
    texts = staged(words.select("word", "n", sides), "spelled")
    edges = staged(_trie(texts), "edges")
    half = F.floor(F.char_length("text") / 2).cast("int")
    states = texts.select("word", "text", _node(F.col("side"), F.col("text"), half).alias("node"), half.alias("read"), F.lit(0).alias("edits"))
    moves = _moves()
    found = None
    while not states.isEmpty():
        moved = states.join(edges, "node").select("word", "text", "child", "near", "near_n", F.explode(F.array(*(F.when(c, s) for c, s in moves))).alias("to"))
        moved = staged(moved.where("to is not null").select("word", "text", F.col("child").alias("node"), "near", "near_n", "to.read", "to.edits"), "searches")
        done = (F.col("edits") == 1) & (F.col("read") == F.char_length("text"))
        ended = moved.where(done & F.col("near").isNotNull()).select("word", "near", "near_n")
        found = ended if found is None else found.union(ended)
        states = moved.where(~done).drop("near", "near_n")
    if found is None:
        return words.select("word", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    return found.where(F.levenshtein("word", "near", 1) == 1).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for words with a form (word, form), following forms to the last; the way left halves every time."""
    roots = staged(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = staged(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Group words (word, n) by the spelling that they most likely stand for.

    Returns word, n, n_near (words one letter away), form (of these the most
    frequent one, the first in code-point order among equals, if it occurs at
    least twice as often; else null), form_n, and root (the last of a word's
    forms, the word itself without any).

    Words must be distinct; null words are left out.
    """
    words = staged(words.where("word is not null").select("word", "n"), "words")
    best = neighbours(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    joined = words.join(best, "word", "left").withColumn("form_n", F.when(-F.col("best.rank") >= DOMINANCE * F.col("n"), -F.col("best.rank")))
    joined = joined.select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n")
    joined = staged(joined, "forms")
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
