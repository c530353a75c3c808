"""Exact search for the largest inner products, dimension block by block.

Vectors are held in columns.  For each query the products are added up over one
block of dimensions after another.  What the remaining dimensions can still add
is bounded by the norms of the rest of both vectors; candidates whose best case
falls short of the k-th best worst case leave, and the others move together
before the next block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.common import read
from starloom.llm.vectors import best, finite, matrices, nearest_of_all

#: Dimensions that are added up between two compactions.
DIMENSIONS = 16
#: Largest sum of absolute products that double precision adds exactly, and the largest score.
EXACT, LARGEST = 2.0 ** 53, 2 ** 63 - 1


def remaining_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each vector's dimensions from every block's end onwards: ``[block, vector]``."""
    squares = [(vectors[:, i:] ** 2).sum(axis=1) for i in range(DIMENSIONS, vectors.shape[1] + DIMENSIONS, DIMENSIONS)]
    return np.sqrt(np.stack(squares))


def product_search(k: int) -> Callable:
    def search(query_ids: np.ndarray, queries: np.ndarray) -> Callable:
        queries = np.floor(1024 * queries)
        query_rest = remaining_norms(queries).T
        floors = np.full(len(queries), -np.inf)

        def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            least = floors.copy()
            for rows, matrix in matrices(batches):
                ids = rows["vec_id"].to_numpy()
                matrix = np.floor(1024 * matrix)
                columns, rest = np.ascontiguousarray(matrix.T), remaining_norms(matrix)
                widest = np.abs(matrix).max(initial=0) * matrix.shape[1]
                found = []
                for q, (query_id, query, own_rest) in enumerate(zip(query_ids, queries, query_rest)):
                    alive = np.flatnonzero(ids != query_id)
                    scores = np.zeros(len(alive))
                    exact = widest * np.abs(query).max(initial=0) < EXACT
                    for block, query_norm in enumerate(own_rest):
                        part = slice(block * DIMENSIONS, (block + 1) * DIMENSIONS)
                        scores += query[part] @ columns[part][:, alive]
                        if len(alive) > k:
                            # The margin covers the rounding of the norms.
                            slack = rest[block][alive] * query_norm * (1 + 1e-9)
                            margin = 0 if exact else np.abs(scores).max() * 1e-9
                            worst = np.partition(scores - slack, len(alive) - k)[len(alive) - k] - margin
                            stay = scores + slack >= min(max(worst, least[q] - margin), LARGEST - margin)
                            alive, scores = alive[stay], scores[stay]
                    if not exact:
                        whole = [int(x) for x in query]
                        scores = np.array([max(-LARGEST, min(LARGEST, sum(a * int(b) for a, b in zip(whole, matrix[i]))))
                                           for i in alive], object)
                        top = sorted(range(len(alive)), key=lambda i: (-scores[i], ids[alive[i]]))[:k]
                    else:
                        top = best(ids[alive], -scores, k)
                        if len(top) == k:
                            least[q] = max(least[q], scores[top[-1]])
                    found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[alive][top],
                                               "score": np.array(scores[top], np.int64)}))
                yield pd.concat(found)
        return find
    return search


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` ``vectors`` with the largest inner product with each of ``queries``, both (vec_id, embedding).

    Components x count as the integer floor(1024 x), so scores are exact; those
    beyond 64 bits count as the largest or smallest such number.  Returns query_id, rank, vec_id and score.  The row with
    the query's own id is no candidate.  Vectors that are NULL, empty or hold
    NULL or non-finite numbers take no part, and only vectors of one length
    are compared.
    """
    vectors, queries = (x.where(finite("embedding")).select("vec_id", "embedding") for x in (vectors, queries))
    return nearest_of_all(vectors, queries, product_search(k), k, "long", largest=True)


def best_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten largest inner products of every hundredth vector."""
    vectors = read(spark, source_dir, "embeddings")
    return largest_products(vectors, vectors.where(F.col("vec_id") % 100 == 0))
