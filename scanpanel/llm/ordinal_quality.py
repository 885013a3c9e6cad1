"""Text quality on an ordered scale: cumulative-link regression on hashed text.

All grades share one weight for each hashed feature, and ordered thresholds cut
the resulting line into grades.  A text gets the probability of reaching each
grade and the expected grade, to select or rank by.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanpanel.llm.common import staged, steps, with_package
from scanpanel.llm.shingles import word_hashes

#: Hashed features.
FEATURES = 1 << 18
#: Rated texts that a fit reads at most, chosen by a hash of the text.
SAMPLE = 20_000
ROUNDS, STEP, SHRINK = 150, 0.3, 1e-5
#: Sampled texts whose gradient is computed at once.
PART = 1000

#: Letters by case and digits as one sign each, so that a word's shape remains.
_SHAPES = bytes(117 if 65 <= b <= 90 else 108 if 97 <= b <= 122 or b >= 128 else 48 if 48 <= b <= 57 else b for b in range(256))


def text_features(texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers and values of each text: its words, their shapes, its length and how much it repeats itself."""
    words, bounds = word_hashes(texts)
    shapes, _ = word_hashes([t.translate(_SHAPES) for t in texts])
    out = []
    for a, b in zip(bounds, bounds[1:]):
        own = words[a:b]
        fresh = len(np.unique(own)) * 8 // max(1, len(own))
        whole = np.array([FEATURES - 1 - len(own).bit_length(), FEATURES - 100 - fresh], dtype=np.int64)
        hashed = np.concatenate((own, shapes[a:b] ^ np.uint64(0xA5A5))) % np.uint64(FEATURES - 200)
        numbers, counts = np.unique(hashed.astype(np.int64), return_counts=True)
        values = np.log1p(counts)
        values /= max(1e-9, np.sqrt((values**2).sum()))
        out.append((np.concatenate((numbers, whole)), np.concatenate((values, [0.3, 0.3]))))
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass(frozen=True)
class OrdinalModel:
    """Shared weights, and the thresholds between neighbouring grades, ascending."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text reaches grade 1, 2, ..."""
        line = np.array([self.weights[n] @ v for n, v in text_features(texts)])
        return _sigmoid(line[:, None] - self.thresholds[None, :])


def fit_ordinal(rated: DataFrame, sample: int = SAMPLE) -> OrdinalModel:
    """Fit texts (text, grade from 0) on at most about `sample` rows; rows without a grade are left out.

    The sample is the rows whose text hash is low enough, so it does not depend
    on the order or place of rows.  One grade alone, or no row, gives a model
    without thresholds.
    """
    rated = with_package(rated.select("text", F.col("grade").cast("int").alias("grade")).where("grade is not null"))
    share = min(1.0, sample / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000))

    def featured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in steps(batch["text"]):
                found = text_features(texts)
                grades = batch["grade"].iloc[first : first + len(texts)].to_numpy()
                yield pd.DataFrame({"grade": grades, "numbers": [n.astype("<i4").tobytes() for n, _ in found], "amounts": [v.astype("<f4").tobytes() for _, v in found]})

    # Fetched part by part, so the driver holds the sampled features once.
    rows = staged(chosen.mapInPandas(featured, "grade int, numbers binary, amounts binary"), "rated_features").toLocalIterator()
    known, parts = [], []
    while some := list(islice(rows, PART)):
        numbers = [np.frombuffer(r["numbers"], "<i4") for r in some]
        owner = np.repeat(np.arange(len(known), len(known) + len(some), dtype=np.int32), [len(x) for x in numbers])
        parts.append((np.concatenate(numbers), np.concatenate([np.frombuffer(r["amounts"], "<f4") for r in some]), owner))
        known += [r["grade"] for r in some]
    n, grades = len(known), np.array(known, dtype=int)
    top = int(grades.max()) if n else 0
    if top == 0:
        return OrdinalModel(np.zeros(FEATURES), np.zeros(0))
    reached = np.array([(grades > k).mean() for k in range(top)]).clip(0.001, 0.999)
    thresholds, weights = np.maximum.accumulate(-np.log(reached / (1 - reached))), np.zeros(FEATURES)
    moved, moved_thresholds = np.full(FEATURES, 1e-8), np.full(top, 1e-8)
    for _ in range(ROUNDS):
        line = sum(np.bincount(owner, weights[numbers] * amounts, minlength=n) for numbers, amounts, owner in parts)
        below = np.column_stack((np.zeros(n), _sigmoid(thresholds[None, :] - line[:, None]), np.ones(n)))
        low, high = below[np.arange(n), grades], below[np.arange(n), grades + 1]
        chance = np.maximum(high - low, 1e-9)
        pull = high + low - 1
        slope = sum(np.bincount(numbers, pull[owner] * amounts, minlength=FEATURES) for numbers, amounts, owner in parts) / n - SHRINK * weights
        edge = np.array([(np.where(grades == k, high * (1 - high), 0) / chance - np.where(grades == k + 1, low * (1 - low), 0) / chance).mean() for k in range(top)])
        moved += slope**2
        moved_thresholds += edge**2
        weights += STEP * slope / np.sqrt(moved)
        thresholds = np.maximum.accumulate(thresholds + STEP * edge / np.sqrt(moved_thresholds))
    return OrdinalModel(weights, thresholds)


def graded(docs: DataFrame, model: OrdinalModel, keep_from: float = 0.5) -> DataFrame:
    """Grade documents (doc_id, text) by their whole texts; null and empty texts are graded as texts without words.

    Returns doc_id, expected_grade, reaches (probability of each grade from 1
    on or a higher one) and keep: the first grade is reached with a probability
    of at least keep_from.
    """
    docs = with_package(docs.select("doc_id", "text"))

    def grade(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, texts in steps(batch["text"]):
                chances = model.reaches(texts)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[first : first + len(texts)].to_numpy(), "expected_grade": chances.sum(axis=1), "reaches": list(chances)})

    out = docs.mapInPandas(grade, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, expected_grade double, reaches array<double>")
    return out.withColumn("keep", F.coalesce(F.get("reaches", F.lit(0)) >= keep_from, F.lit(True)))
