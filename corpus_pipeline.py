"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and returns the documents it keeps,
with their columns unchanged; the last one returns the packed token pieces.
run() writes every stage's result under the session's shared checkpoint folder
and feeds it to the next, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scanpanel.llm.common import staged, table
from scanpanel.llm.decontamination import without_test_items
from scanpanel.llm.near_duplicates import without_near_duplicates
from scanpanel.llm.packing import packed, token_pieces
from scanpanel.llm.pseudonyms import pseudonymised
from scanpanel.llm.toxicity import fit_toxicity, learning_rows, without_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are likely toxic, by a lexicon learned from the labelled ones."""
    return without_toxic(docs, fit_toxicity(learning_rows(docs, table(spark, source_dir, "labels"))))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def remove_test_items(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return without_test_items(docs, table(spark, source_dir, "benchmark"))


def replace_personal_values(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by linked pseudonyms."""
    return pseudonymised(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Tokenize and pack: every piece's ids with its sequence and offset."""
    return packed(token_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_test_items),
    ("pseudonyms", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents table of source_dir."""
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), f"pipeline_{name}")
    return docs
