"""Approximate nearest neighbours by a permutation index.

A few vectors serve as pivots.  Every vector is represented by the order of its
nearest pivots and posted under each of them, with the pivot's rank.  The index
is stored in blocks of vectors, each with its inverted file: one list per
pivot.  A query reads the lists of its own nearest pivots and no others, which
yields the footrule distance between its order and every posted one; the
vectors with the least distance are ranked again by their true distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.common import read, stored
from starloom.llm.vectors import best, finite, matrices, nearest_of_all

PIVOTS = 256
#: Nearest pivots that a vector is posted under, and those whose lists a query reads.
ORDER, LISTS_READ = 64, 32
#: Share of a block's vectors, and the least number, that are ranked by true distance.
RERANKED, LEAST_RERANKED = 0.12, 400
#: Blocks in a file; a reader may hold all blocks of one file.
BLOCKS_PER_FILE = 4
INDEX = "size int, vec_ids binary, vectors binary, lists array<struct<rows: binary, ranks: binary>>"


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> dict[int, np.ndarray]:
    """At most ``pivots`` vectors of each length, drawn by a hash of their id."""
    # Spark applies the limit before the shuffle too, so a length's task gets few rows of each partition.
    place = F.row_number().over(Window.partitionBy(F.size("embedding")).orderBy(F.xxhash64("vec_id"), "vec_id"))
    drawn = (vectors.select("embedding", place.alias("place")).where(F.col("place") <= pivots)
             .orderBy("place").toPandas()["embedding"])
    return {size: np.stack(list(rows)).astype(np.float64) for size, rows in drawn.groupby(drawn.map(len))}


def pivot_order(matrix: np.ndarray, pivots: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first."""
    apart = (pivots ** 2).sum(axis=1) - 2 * matrix @ pivots.T
    return np.argsort(apart, axis=1, kind="stable")[:, :order].astype(np.int16)


def inverted_lists(nearest: np.ndarray, pivots: int) -> list[dict[str, bytes]]:
    """For each pivot, the rows of ``nearest`` that name it and the place at which they do."""
    by_pivot = np.argsort(nearest, axis=None, kind="stable")
    rows, ranks = np.divmod(by_pivot, nearest.shape[1])
    cuts = np.searchsorted(nearest.ravel()[by_pivot], np.arange(1, pivots))
    return [{"rows": row.astype("<i4").tobytes(), "ranks": rank.astype("<i2").tobytes()}
            for row, rank in zip(np.split(rows, cuts), np.split(ranks, cuts))]


def build_index(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Stores ``vectors`` (vec_id, embedding) in blocks of one length with their inverted lists."""
    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, matrix in matrices(batches):
            own = pivots[matrix.shape[1]]
            yield pd.DataFrame([{
                "size": matrix.shape[1], "vec_ids": rows["vec_id"].to_numpy("<i8").tobytes(),
                "vectors": matrix.astype("<f8").tobytes(), "lists": inverted_lists(pivot_order(matrix, own), len(own))}])

    return stored(vectors.select("vec_id", "embedding").mapInPandas(index, INDEX), "permutation-index",
                  maxRecordsPerFile=BLOCKS_PER_FILE)


def footrule_search(pivots: dict[int, np.ndarray], k: int) -> Callable:
    def search(query_ids: np.ndarray, queries: np.ndarray) -> Callable:
        orders = pivot_order(queries, pivots.get(queries.shape[1], queries[:1]), LISTS_READ)

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for block in (block for batch in batches for block in batch.itertuples()):
                ids = np.frombuffer(block.vec_ids, "<i8")
                matrix = np.frombuffer(block.vectors, "<f8").reshape(len(ids), -1)
                lists = [(np.frombuffer(x["rows"], "<i4"), np.frombuffer(x["ranks"], "<i2")) for x in block.lists]
                order = min(ORDER, len(lists))
                asked = min(len(ids), max(int(RERANKED * len(ids)), LEAST_RERANKED, 2 * k))
                found = []
                for query_id, query, own in zip(query_ids, queries, orders):
                    rows, ranks = zip(*(lists[pivot] for pivot in own))
                    # Each shared pivot brings the footrule distance down by twice this much.
                    nearer = [order - np.maximum(rank, place) for place, rank in enumerate(ranks)]
                    closer = np.bincount(np.concatenate(rows), np.concatenate(nearer), len(ids))
                    near = np.argpartition(-closer, asked - 1)[:asked]
                    near = near[ids[near] != query_id]
                    apart = np.sqrt(((matrix[near] - query) ** 2).sum(axis=1))
                    top = best(ids[near], apart, k)
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near][top], "score": apart[top]}))
                yield pd.concat(found)
        return find
    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest ``vectors`` of each of ``queries``, both (vec_id, embedding), by Euclidean distance.

    Returns query_id, rank, vec_id and score.  The row with the query's own id
    is no candidate.  Vectors that are NULL, empty, zero or hold NULL or
    non-finite numbers take no part, and only vectors of one length are
    compared.
    """
    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(finite("embedding") & F.exists("embedding", lambda x: x != 0)).select("vec_id", "embedding")

    vectors = usable(vectors)
    pivots = choose_pivots(vectors)
    return nearest_of_all(build_index(vectors, pivots), usable(queries), footrule_search(pivots, k), k, "double",
                          largest=False, length="size")


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth vector."""
    vectors = read(spark, source_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
