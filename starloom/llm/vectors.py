"""What the two vector searches share: usable vectors, blocks of queries, the best of all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.common import stored

#: Queries that a pass over the vectors answers; their vectors are sent to every task.
QUERY_BLOCK = 4096
#: Vectors that a task holds as one matrix.
ROWS = 16_384


def finite(vector: str) -> Column:
    """True for a non-empty array of finite numbers."""
    number = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & number, F.lit(False))


def matrices(batches: Iterator[pd.DataFrame], vector: str = "embedding") -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """The rows of a task with their vectors, in blocks of up to ``ROWS`` rows of one length."""
    held: dict[int, list[pd.DataFrame]] = {}
    for batch in batches:
        for size, rows in batch.groupby(batch[vector].map(len)):
            parts = held.setdefault(size, [])
            parts.append(rows)
            if sum(map(len, parts)) >= ROWS:
                block = pd.concat(held.pop(size), ignore_index=True)
                yield block, np.stack(block[vector]).astype(np.float64)
    for parts in held.values():
        block = pd.concat(parts, ignore_index=True)
        yield block, np.stack(block[vector]).astype(np.float64)


def nearest_of_all(vectors: DataFrame, queries: DataFrame, search: Callable, k: int, score: str,
                   largest: bool, length: str = "size(embedding)") -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries`` (vec_id, embedding).

    ``length`` is the expression that gives the length of a row of ``vectors``,
    which may be an index of many.  ``search(ids, matrix)`` gets a block of queries of one length and returns
    the function that Spark maps over the vectors; that gives ``query_id``,
    ``vec_id`` and ``score``, at least the ``k`` best of each task.  Ties go to
    the smaller ``vec_id``.
    """
    queries = stored(queries.select("vec_id", "embedding", F.size("embedding").alias("size")), "queries")
    found = []
    for row in queries.groupBy("size").count().orderBy("size").collect():
        blocks = -(-row["count"] // QUERY_BLOCK)
        for block in range(blocks):
            mine = queries.where((F.col("size") == row["size"])
                                 & (F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)).toPandas()
            if len(mine):
                hits = vectors.where(F.expr(length) == row["size"]).mapInPandas(
                    search(mine["vec_id"].to_numpy(), np.stack(mine["embedding"]).astype(np.float64)),
                    f"query_id long, vec_id long, score {score}")
                found.append(hits if blocks == 1 else stored(hits, "hits"))
    if not found:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, vec_id long, score {score}")
    order = F.col("score").desc() if largest else F.col("score").asc()
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "vec_id"))
    return (reduce(DataFrame.unionByName, found).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` smallest scores, ties to the smaller id."""
    if len(ids) > k:
        near = np.flatnonzero(scores <= np.partition(scores, k - 1)[k - 1])
        return near[np.lexsort((ids[near], scores[near]))[:k]]
    return np.lexsort((ids, scores))
