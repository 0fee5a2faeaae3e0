"""Exact nearest-neighbour search by inner product with a pivot table.

The distances of every vector to some pivots are computed once. For a query,
the triangle inequality turns them into a lower bound of its distance to each
vector, and so into an upper bound of their inner product. Vectors are
evaluated in the order of that bound until it falls below the k-th best score;
the rest can't be among the results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from churnwise.llm.tables import stored

RESULT = "query_id bigint, vec_id bigint, score bigint"


def scaled(embedding: Column, scale: int) -> Column:
    """Components as whole numbers, floor(scale * x)."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return embedding.isNotNull() & ~F.exists(embedding, broken)


def matrix(column: pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles, exact for whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def best_in_block(ids: np.ndarray, vectors: np.ndarray, to_pivots: np.ndarray, queries: tuple[np.ndarray, np.ndarray, np.ndarray], k: int, step: int = 256) -> Iterator[tuple[int, int, int]]:
    """Each query's k best vectors of a block, ties to the smaller id."""
    square = (vectors**2).sum(axis=1)
    for query_id, query, query_to_pivots in zip(*queries, strict=True):
        nearest = np.abs(to_pivots - query_to_pivots).max(axis=1) if to_pivots.shape[1] else np.zeros(len(ids))
        bound = (square + (query**2).sum() - np.maximum(nearest - 1e-6 * (1 + nearest), 0) ** 2) / 2 + 1e-3
        order = np.argsort(-bound, kind="stable")
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for lo in range(0, len(order), step):
            if len(best) == k and bound[order[lo]] < best[-1]:
                break
            at = order[lo : lo + step]
            at = at[ids[at] != query_id]
            all_ids, scores = np.concatenate([best_ids, ids[at]]), np.concatenate([best, vectors[at] @ query])
            top = np.lexsort((all_ids, -scores))[:k]
            best_ids, best = all_ids[top], scores[top]
        yield from ((int(query_id), int(i), int(s)) for i, s in zip(best_ids, best, strict=True))


def top_k(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, pivots: int = 24, query_block: int = 2000) -> DataFrame:
    """The ``k`` vectors with the highest inner products for every query vector.

    ``vectors`` has vec_id and embedding; ``is_query`` says which rows are
    queries. Components are rounded down to floor(scale * x), so scores are
    whole numbers and exact. Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, and a query isn't its own result.

    Queries are sent to all tasks in blocks of ``query_block``. Vectors that
    are null or hold null or non-finite components take no part, and neither
    do those whose length differs from a query's. Rows that share a vec_id
    count as one vector each. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    whole = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    whole = whole.select(F.col("vec_id").cast("bigint"), scaled(F.col("embedding"), scale).alias("v"), F.size("embedding").alias("n"), is_query.alias("is_query"))
    sizes = [r[0] for r in whole.where("is_query").select("n").distinct().orderBy("n").collect()]
    parts = []
    for n in sizes:
        own = whole.where(F.col("n") == n)
        centres = own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).select("v").collect()
        centres = np.array([r[0] for r in centres], np.float64).reshape(len(centres), n)
        table = stored(own.withColumn("to_pivots", F.array(*[distance(F.col("v"), c) for c in centres.tolist()])), "pivot-table")
        queries = table.where("is_query")
        blocks = -(-queries.count() // query_block)
        numbers = [F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b for b in range(blocks)]
        parts += [search_block(table, queries.where(own_block), k) for own_block in numbers]
    if not parts:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    ranked = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def distance(vector: Column, to: list[float]) -> Column:
    """Euclidean distance to a fixed point."""
    squares = F.zip_with(vector, F.array(*map(F.lit, to)), lambda a, b: (a - b) * (a - b))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b))


def search_block(table: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each task's best vectors for one block of queries."""
    rows = queries.select("vec_id", "v", "to_pivots").orderBy("vec_id").toArrow().combine_chunks()
    if not len(rows):
        return table.sparkSession.createDataFrame([], RESULT)
    sent = table.sparkSession.sparkContext.broadcast(tuple(
        f(rows[name].chunk(0)) for name, f in (("vec_id", lambda c: c.to_numpy()), ("v", matrix), ("to_pivots", matrix))
    ))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = list(best_in_block(batch.column("vec_id").to_numpy(), matrix(batch.column("v")), matrix(batch.column("to_pivots")), sent.value, k))
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], pa.int64()) for i in range(3)], names=["query_id", "vec_id", "score"])

    return table.select("vec_id", "v", "to_pivots").mapInArrow(search, RESULT)
