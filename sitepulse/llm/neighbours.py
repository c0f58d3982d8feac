"""Nearest neighbours by cosine from randomly rotated one-bit codes.

Vectors are scaled to length one, turned by one random rotation, and only the signs are kept:
one bit a dimension.  The inner product of a turned query with the signs, divided by the
vector's own inner product with its signs, estimates the cosine, and the same number bounds
the error.  The vectors of the highest estimates are compared exactly, in double precision.  Then
only those whose upper bound reaches the k-th best cosine so found are compared too.

Queries and vectors meet block by block: a task holds one block of each, and the few best of
each block are ranked again for the result.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sitepulse.llm.corpus import read_corpus_table, staged

NEAREST = 5
QUERY_EVERY = 50
BLOCK_ROWS = 16_384
SEED = 5
#: Width of the error bound in standard deviations: a neighbour is missed if its estimate errs by more.
BOUND = 2.0
#: So many vectors of the highest estimates set the mark that the others have to reach.
FIRST_LOOK = 40
FOUND = "query_row long, query_id long, vec_id long, row long, score double"


@lru_cache(maxsize=4)
def rotation(size: int) -> np.ndarray:
    """The random rotation for vectors of this size: the same on every machine."""
    turned, upper = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return (turned * np.sign(np.diag(upper))).astype(np.float32)


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed sign bits of the turned vectors, and each one's inner product with its signs (above 0 to 1)."""
    unit = vectors / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    turned = unit.astype(np.float32) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(queries: np.ndarray, bits: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of each query (a row) with each coded vector, and each vector's error bound."""
    size = queries.shape[1]
    signs = np.unpackbits(bits, axis=1, count=size).astype(np.float32) * 2 - 1
    unit = queries / np.linalg.norm(queries.astype(np.float64), axis=1, keepdims=True)
    guess = (unit.astype(np.float32) @ rotation(size)) @ signs.T / np.sqrt(size) / own
    return guess, BOUND * np.sqrt(np.maximum(1 - own**2, 0)) / own / np.sqrt(max(size - 1, 1)) + 1e-5


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``a`` with those of ``b`` in double precision.

    Summed one dimension after the other, so equal vectors have equal scores wherever they lie.
    """
    product = np.zeros(len(a))
    for x, y in zip(a.T, b.T, strict=True):
        product += x.astype(np.float64) * y
    return product


def exact_cosines(a: np.ndarray, b: np.ndarray, rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Cosines of the vectors at ``rows`` of ``a`` with those at ``others`` of ``b``."""
    left, right = (np.sqrt(inner_products(side, side)) for side in (a, b))
    products = [inner_products(a[rows[i:i + 16_384]], b[others[i:i + 16_384]]) for i in range(0, len(rows), 16_384)]
    return np.concatenate([np.empty(0), *products]) / (left[rows] * right[others])


def to_compare(queries: np.ndarray, vectors: np.ndarray, guess: np.ndarray, error: np.ndarray, nearest: int) -> np.ndarray:
    """Which vectors each query is to be compared with, from their estimated cosines and the estimates' bounds."""
    look = min(max(FIRST_LOOK, nearest), guess.shape[1])
    first = np.argpartition(-guess, look - 1, axis=1)[:, :look]
    score = exact_cosines(queries, vectors, np.repeat(np.arange(len(queries)), look), first.ravel()).reshape(first.shape)
    score[np.isneginf(np.take_along_axis(guess, first, axis=1))] = -np.inf
    reached = np.partition(score, -min(nearest, look), axis=1)[:, -min(nearest, look)]
    chosen = guess + error >= reached[:, None]
    np.put_along_axis(chosen, first, True, axis=1)
    return chosen


def best_in_block(queries: np.ndarray, query_rows: np.ndarray, vectors: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                  nearest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query its nearest vectors of the block: places of queries, places of vectors, cosines."""
    bits, own = encode(vectors)
    found = []
    for start in range(0, len(queries), 256):
        guess, error = estimate(queries[start:start + 256], bits, own)
        same = query_rows[start:start + 256, None] == rows[None, :]
        guess[same] = -np.inf
        q, v = np.nonzero(to_compare(queries[start:start + 256], vectors, guess, error, nearest) & ~same)
        score = exact_cosines(queries, vectors, start + q, v)
        order = np.lexsort((rows[v], ids[v], -score, q))
        q, v, score = q[order], v[order], score[order]
        first = np.searchsorted(q, q)  # where each query's vectors begin
        top = np.arange(len(q)) - first < nearest
        found.append((start + q[top], v[top], score[top]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or zero, without null, infinite or undefined components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(table: DataFrame, is_query: Column, nearest: int = NEAREST, vec_id: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest rows of ``table`` to each of its rows for which ``is_query`` holds.

    A row is no neighbour of itself, but a repeated row is.  Ties go to the smaller id.  Vectors
    without a direction take no part, and vectors are compared with those of the same length only.
    """
    rows = staged(table.where(usable(F.col(vector))).select(
        F.col(vec_id).cast("long").alias("vec_id"), F.col(vector).cast("array<float>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("query")).withColumn("row", F.monotonically_increasing_id()), "vectors")
    blocks, chunks = (max(1, -(-n // BLOCK_ROWS)) for n in rows.agg(F.count("*"), F.count_if("query")).first())
    # Each block of vectors meets each chunk of queries in one group.
    at = lambda parts, salt: F.pmod(F.xxhash64("row", F.lit(salt)), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    vectors = rows.select("row", "vec_id", "vector", F.size("vector").alias("size"), at(blocks, 1).alias("block"), every(chunks).alias("chunk"))
    queries = rows.where("query").select("row", "vec_id", "vector", F.size("vector").alias("size"), at(chunks, 2).alias("chunk"),
                                         every(blocks).alias("block"))

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        names = [column.split(" ")[0] for column in FOUND.split(", ")]
        parts = [(t["row"].to_numpy(), t["vec_id"].fill_null(np.iinfo(np.int64).max).to_numpy(), t["vec_id"],
                  t["vector"].combine_chunks().flatten().to_numpy().reshape(len(t), -1) if len(t) else None) for t in (asked, block)]
        (query_rows, _, query_ids, wanted), (vector_rows, order, ids, known) = parts
        if wanted is None or known is None:
            q = v = np.empty(0, np.int64)
            score = np.empty(0)
        else:
            q, v, score = best_in_block(wanted, query_rows, known, vector_rows, order, nearest)
        return pa.table([pa.array(query_rows[q]), query_ids.take(pa.array(q)), ids.take(pa.array(v)), pa.array(vector_rows[v]),
                         pa.array(score)], names=names)

    keys = ["size", "block", "chunk"]
    found = queries.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings to every one whose id is divisible by 50."""
    return nearest_vectors(read_corpus_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
