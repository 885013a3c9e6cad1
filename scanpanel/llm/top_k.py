"""Exact nearest vectors by inner product, reading sorted lists without random access.

For every dimension a block's candidates form a list sorted by value.  A query
reads the lists from its better end, all to the same depth.  What it has read
bounds every candidate's score from below and above: unread values lie between
the list's last value and the one just read.  Once few candidates can still
reach the best lower bounds, reading stops and their scores are resolved.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scanpanel.llm.common import staged, table, with_package

SCALE = 64
TOP = 20
#: Vectors of a candidate block and of a query block.
CANDIDATES, QUERIES = 4096, 512
#: Shares of the lists that are read before the bounds are compared.
DEPTHS = (1 / 8, 1 / 2, 1)


def _blocks(size: int):
    """Pack the scaled vectors of a task into blocks of ids and values."""

    def packed(part: pd.DataFrame) -> pd.DataFrame:
        values = np.floor(SCALE * np.stack(part["vector"]).astype(np.float64)).astype(np.int64)
        return pd.DataFrame({"dims": [values.shape[1]], "ids": [part["vec_id"].to_numpy(np.int64).tobytes()], "vectors": [values.tobytes()]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: dict[int, pd.DataFrame] = {}
        for batch in batches:
            batch = batch[[len(v) > 0 and bool(np.isfinite(np.asarray(v, dtype=float)).all()) for v in batch["vector"]]]
            for dims, part in batch.groupby(batch["vector"].map(len)):
                part = pd.concat((waiting.pop(dims), part)) if dims in waiting else part
                for i in range(0, len(part) - size + 1, size):
                    yield packed(part.iloc[i : i + size])
                if len(part) % size:
                    waiting[dims] = part.iloc[len(part) - len(part) % size :]
        yield from map(packed, waiting.values())

    return run


def best_of_block(queries: np.ndarray, vectors: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query, candidates, scores) of each query's k best allowed candidates; ties go to smaller ids."""
    n, dims = vectors.shape
    order = np.argsort(vectors, axis=0, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(n)[:, None], axis=0)
    ascending = np.take_along_axis(vectors, order, axis=0).astype(float)
    up, down, open_queries = np.maximum(queries, 0).T.astype(float), np.minimum(queries, 0).T.astype(float), np.arange(len(queries))
    worst = ascending[0] @ up + ascending[-1] @ down
    for share in DEPTHS:
        depth = max(1, int(n * share))
        high, low = ranks >= n - depth, ranks < depth
        u, d = up[:, open_queries], down[:, open_queries]
        lower = worst[open_queries] + np.where(high, vectors - ascending[0], 0) @ u + np.where(low, vectors - ascending[-1], 0) @ d
        upper = np.where(high, vectors, ascending[n - depth]) @ u + np.where(low, vectors, ascending[depth - 1]) @ d
        lower[~allowed[:, open_queries]] = -np.inf
        enough = np.partition(lower, -k, axis=0)[-k] if n > k else np.full(len(open_queries), -np.inf)
        qualify = (upper >= enough) & allowed[:, open_queries]
        done = (qualify.sum(axis=0) <= max(4 * k, n // 16)) | (share == DEPTHS[-1])
        for column in np.flatnonzero(done):
            query, some = open_queries[column], np.flatnonzero(qualify[:, column])
            scores = vectors[some] @ queries[query]
            best = np.lexsort((ids[some], -scores))[:k]
            yield query, some[best], scores[best]
        open_queries = open_queries[~done]
        if not len(open_queries):
            return


def nearest(vectors: DataFrame, is_query: Column, k: int = TOP) -> DataFrame:
    """The k vectors (vec_id, vector) with the greatest inner product with each query vector, itself left out.

    Components x count as floor(64 x).  Returns query_id, rank (from 1), vec_id
    and score; ties go to the smaller vec_id.  Queries and candidates meet in
    blocks, so no task holds more than a block of each.  Vectors that are null,
    empty or hold a null or non-finite component take no part, nor do rows
    without vec_id; only vectors of equal length are compared.
    """
    vectors = with_package(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "vector").where("vec_id is not null and vector is not null"))
    vectors = vectors.where(~F.exists("vector", lambda x: x.isNull()))
    schema = "dims int, ids binary, vectors binary"
    candidates = staged(vectors.mapInPandas(_blocks(CANDIDATES), schema), "candidate_blocks")
    queries = staged(vectors.where(is_query).mapInPandas(_blocks(QUERIES), schema), "query_blocks")
    pairs = candidates.crossJoin(queries.select(*(F.col(c).alias("query_" + c) for c in queries.columns))).where("dims = query_dims")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids, query_ids = np.frombuffer(row.ids, np.int64), np.frombuffer(row.query_ids, np.int64)
                block, wanted = (np.frombuffer(x, np.int64).reshape(-1, row.dims) for x in (row.vectors, row.query_vectors))
                found = best_of_block(wanted, block, ids[:, None] != query_ids[None, :], ids, k)
                rows = [pd.DataFrame({"query_id": query_ids[q], "vec_id": ids[some], "score": scores}) for q, some, scores in found]
                yield pd.concat(rows)

    found = pairs.repartition(spark_partitions(vectors)).mapInPandas(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def spark_partitions(df: DataFrame) -> int:
    """Tasks to spread costly rows over, which Spark would merge for their few bytes."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
