"""Toxicity scores from a weighted lexicon of word stems, learned from labelled texts.

Texts are folded first: look-alike letters, accents, digits and symbols that
stand for letters become plain letters; l becomes i, as 1 is written for both.  Stems that mark toxic texts get
log-odds weights; an Aho-Corasick automaton finds them at word starts in one
pass over a text, and known harmless phrases cancel the stem they contain.  The
weights found, in total and per word of text, give the probability.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.llm.common import bounded_sample, staged, steps, table, with_package
from scanpanel.llm.shingles import shingle_rows, word_hashes

#: Letters of other scripts, digits and symbols that are written for Latin letters, each above its reading.
LOOK_ALIKE = "аеорсухіјѕԁһαεορτυνικ0134578@$l"
READ_AS___ = "aeopcyxijsdhaeoptuvikoieastbasi"
#: Phrases in which a listed stem is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "worthless check", "path to", "pathology")
STEM_LENGTHS = (4, 5, 6, 7, 8)
#: Labelled documents that a fit reads at most.
SAMPLE = 40_000
#: Evidence in nats that a stem's share of toxic texts lies above the base rate, and above one half.
ABOVE_BASE, ABOVE_HALF = 18.0, 4.0

_FOLD = {c: unicodedata.normalize("NFD", chr(c))[0].replace("l", "i") for c in range(0xC0, 0x180)} | dict(zip(map(ord, LOOK_ALIKE), READ_AS___, strict=True))
_GAPS = re.compile(r"[\W\d_]+")
_TRAILING_SYMBOL = re.compile(r"[@$]+(?![^\W_])")


def folded(text: str | None) -> str:
    """Lower-case words of plain letters, one space before, between and after them."""
    plain = _TRAILING_SYMBOL.sub(" ", (text or "").lower()).translate(_FOLD)
    return f" {_GAPS.sub(' ', plain).strip()} "


def _stems(words: set[str]) -> set[str]:
    return {w[:n] for n in STEM_LENGTHS for w in words if len(w) >= n} | {w + " " for w in words if len(w) < STEM_LENGTHS[0]}


def _labelled_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first, texts in steps(batch["text"]):
            words, bounds = word_hashes(texts)
            rows = []
            for i in range(len(texts)):
                shingles = shingle_rows(words[bounds[i] : bounds[i + 1]])
                if len(shingles):
                    text = batch["text"].iloc[first + i]
                    rows.append((int(shingles.min().astype(np.int64)), batch["toxic"].iloc[first + i], list(_stems(set(folded(text).split())))))
            yield pd.DataFrame(rows, columns=["copy_key", "toxic", "stems"])


def _evidence(share: np.ndarray, n: np.ndarray, base: float) -> np.ndarray:
    """Nats by which shares of n texts lie above a base rate; 0 for those below it."""
    with np.errstate(divide="ignore", invalid="ignore"):
        nats = np.nan_to_num(share * np.log(share / base)) + np.nan_to_num((1 - share) * np.log((1 - share) / (1 - base)))
    return np.where(share > base, n * nats, 0.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Stem weights, harmless phrases and the line that turns found weights into a probability."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    total_factor: float = 0.0
    density_factor: float = 0.0
    offset: float = -20.0

    def measure(self) -> Callable[[str | None], tuple[float, float]]:
        """A function of a text: log of one plus the weights found, and weights found per hundred words."""
        automaton = ahocorasick.Automaton()
        for phrase in self.exceptions:
            plain = folded(phrase)
            automaton.add_word(plain, (len(plain), None))
        for stem, weight in self.weights.items():
            automaton.add_word(" " + stem.translate(_FOLD), (len(stem) + 1, weight))
        if len(automaton):
            automaton.make_automaton()

        def measured(text: str | None) -> tuple[float, float]:
            plain = folded(text)
            found, harmless = [], []
            for end, (length, weight) in automaton.iter(plain) if len(automaton) else ():
                (harmless if weight is None else found).append((end - length + 1, end, weight))
            if harmless:
                found = [x for x in found if not any(a <= x[0] and x[1] <= b for a, b, _ in harmless)]
            total = sum(x[2] for x in found)
            return math.log1p(total), 100 * total / plain.count(" ")

        return measured

    def probability(self, total: np.ndarray, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.total_factor * total + self.density_factor * density + self.offset)))

    def scores(self) -> Callable[[pd.Series], np.ndarray]:
        measured = self.measure()
        return lambda texts: self.probability(*np.array([measured(t) for t in texts], dtype=float).reshape(-1, 2).T)


def fit_toxicity(labelled: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn a model from texts (text, toxic 0 or 1).

    Copies and most near copies count once, so a text repeated a thousand times
    does not make its words toxic.  Only stems with strong evidence reach the
    driver.  Rows without a label are left out; without any toxic text the
    model scores every text near 0.
    """
    labelled = with_package(labelled.select("text", F.col("toxic").cast("int").alias("toxic")).where("toxic is not null"))
    texts = labelled.mapInPandas(_labelled_stems, "copy_key bigint, toxic int, stems array<string>").dropDuplicates(["copy_key"])
    counts = texts.select("toxic", F.explode(F.concat("stems", F.array(F.lit("")))).alias("stem")).groupBy("stem")
    counts = staged(counts.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n")), "stems")
    whole = counts.where("stem = ''").first()
    if whole is None or not 0 < whole["toxic"] < whole["n"]:
        return ToxicityModel({}, exceptions)
    base = whole["toxic"] / whole["n"]
    known = counts.where((F.col("stem") != "") & (F.col("toxic") * 2 > F.col("n")) & (F.col("toxic") * math.log(1 / base) > ABOVE_BASE * 0.9)).toPandas()
    share, n = (known["toxic"] / known["n"]).to_numpy(float), known["n"].to_numpy(float)
    known = known[(_evidence(share, n, base) > ABOVE_BASE) & (_evidence(share, n, 0.5) > ABOVE_HALF)]
    weights: dict[str, float] = {}
    for stem, toxic, n in sorted(known.itertuples(index=False), key=lambda x: len(x[0])):
        if not any(stem[:k] in weights for k in STEM_LENGTHS):
            weights[stem] = math.log((toxic + 1) / (n - toxic + 1) * (1 - base) / base)

    measured = ToxicityModel(weights, exceptions).measure()

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"toxic": batch["toxic"], "found": [list(measured(t)) for t in batch["text"]]})

    points = staged(labelled.mapInPandas(features, "toxic int, found array<double>"), "found").withColumn("found", array_to_vector("found"))
    line = LogisticRegression(featuresCol="found", labelCol="toxic", regParam=1e-4, maxIter=50).fit(points)
    return ToxicityModel(weights, exceptions, *map(float, line.coefficients), float(line.intercept))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every document (doc_id, text), whole texts; null and empty texts get the model's lowest score."""
    docs = with_package(docs.select("doc_id", "text"))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scores = model.scores()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": scores(batch["text"])})

    return docs.mapInPandas(score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The documents that score below limit, all columns and rows otherwise unchanged."""
    docs = with_package(docs)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.scores()
        for batch in batches:
            yield batch.filter(pa.array(scores(batch.column("text").to_pylist()) < limit))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents kept out of fitting: a fifth of them, by a checksum of their id."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def learning_rows(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Texts with their toxic label, of at most about `sample` labelled documents, without the held-out ones."""
    marks = labels.select("doc_id", "toxic").where("toxic is not null").where(~held_out()).dropDuplicates(["doc_id"])
    return docs.select("doc_id", "text").join(bounded_sample(marks, "doc_id", sample), "doc_id").select("text", "toxic")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fifth."""
    docs = table(spark, source_dir, "documents")
    scored = toxicity_scores(docs, fit_toxicity(learning_rows(docs, table(spark, source_dir, "labels"))))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
