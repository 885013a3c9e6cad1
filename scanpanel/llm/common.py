"""Shared steps of the text operators: reading tables, staged tables, bounded batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scanpanel.session import run_folder, ship_package

#: Text bytes that one vectorised step holds at once; one longer text forms a step of its own.
STEP_BYTES = 300_000
#: Words of 64 bits in the bitmap of wanted keys at most, some 40 MB as a table in memory.
FILTER_WORDS = 1 << 20
#: Rows that Spark hands to a Python worker at once.
BATCH_ROWS = 500


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table under the shared checkpoint folder and read it back.

    Cuts the lineage, so later stages neither repeat the work nor depend on
    an executor that has gone, and fixes rows made by order-dependent steps.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def bounded_sample(df: DataFrame, column: str, rows: int) -> DataFrame:
    """All rows, or about so many of a larger table, chosen by a hash of a column; small enough to broadcast."""
    share = min(1.0, rows / max(1, df.count()))
    return F.broadcast(df.where(F.pmod(F.xxhash64(column), F.lit(1_000_000)) < int(share * 1_000_000)))


def possible(df: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """The rows whose value may be among the keys, found before anything is shuffled.

    All matching rows stay, and a few others: keys are marked in a bitmap of
    sixteen bits a key, up to FILTER_WORDS words of 64 bits, which every task
    gets.  A join with the keys afterwards moves little more than it returns.
    Keys are read twice, so they should be a stored table.
    """
    keys = keys.select(F.col(column).alias("_key"))
    words = min(FILTER_WORDS, 1 << (1 + keys.count() // 4).bit_length())
    word, bit = (f"pmod(shiftright(xxhash64({{0}}), 6), {words}L)", "shiftleft(1L, cast(pmod(xxhash64({0}), 64L) as int))")
    marks = keys.groupBy(F.expr(word.format("_key")).alias("_word")).agg(F.bit_or(F.expr(bit.format("_key"))).alias("_bits"))
    found = (F.expr(word.format(column)) == F.col("_word")) & (F.expr(bit.format(column)).bitwiseAND(F.col("_bits")) != 0)
    return df.join(F.broadcast(marks), found, "left_semi")


def with_package(df: DataFrame) -> DataFrame:
    """The same table, once the session's Python workers can import the package.

    Texts are long, so the session also hands them over in smaller batches.
    """
    spark = df.sparkSession
    ship_package(spark)
    if not 0 < int(spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")) <= BATCH_ROWS:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df


def steps(texts: pd.Series, most: int = STEP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8 bytes, a null one as empty, in steps of about so many bytes: (first index, texts)."""
    first, size, out = 0, 0, []
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if out and size + len(raw) > most:
            yield first, out
            first, size, out = i, 0, []
        out.append(raw)
        size += len(raw)
    if out:
        yield first, out


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (a bijection)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x
