"""Exact top-k search by inner product, with multi-resolution segment statistics.

A vector is cut into segments. With the means m and deviations s of two vectors' segments of
length n, their squared distance is at least ``sum(n * ((m1 - m2)^2 + (s1 - s2)^2))``; since
``2 * score = |x|^2 + |y|^2 - distance^2``, the score is at most ``sum(n * (m1*m2 + s1*s2))``.
Each query drops the vectors whose bound is below its k-th best score so far, first with few
long segments, then with many short ones, and computes exact scores for what is left.

Queries and vectors meet in blocks of bounded size, one task per pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedforge.llm.runtime import prepare

LEVELS = (4, 16)  # segments per vector, coarse to fine
VECTORS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Per vector, the scaled means and deviations of its segments, side by side.

    The inner product of two such rows bounds the vectors' inner product from above.
    """
    rows, width = vectors.shape
    length = max(1, -(-width // segments))
    padded = np.zeros((rows, length * segments))
    padded[:, :width] = vectors
    cut = padded.reshape(rows, segments, length)
    return np.hstack([cut.mean(axis=2), cut.std(axis=2)]) * np.sqrt(length)


def best_scores(query_ids, queries, ids, vectors, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query index, vector index, score)`` of each query's k best vectors but its own.

    Ties go to smaller ids. All arrays hold integers; scores are exact.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    levels = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in LEVELS]
    slack = 1e-9 * np.sqrt((vectors.astype(float) ** 2).sum(axis=1)).max(initial=0.0)
    out = []
    for q in range(len(queries)):
        margin = 1 + slack * float(np.sqrt((queries[q].astype(float) ** 2).sum()))
        bound = levels[0][1] @ levels[0][0][q] + margin
        left = np.flatnonzero(ids != query_ids[q])
        if len(left) > 4 * k:
            # Scores of the most promising vectors give a threshold that the answer must reach.
            first = left[np.argpartition(-bound[left], 4 * k - 1)[: 4 * k]]
            least = np.partition(vectors[first] @ queries[q], len(first) - k)[len(first) - k]
            left = left[bound[left] >= least]
            for of_queries, of_vectors in levels[1:]:
                left = left[of_vectors[left] @ of_queries[q] + margin >= least]
        score = vectors[left] @ queries[q]
        best = np.lexsort((left, -score))[:k]
        out.append((np.full(len(best), q), order[left[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def top_scores(spark: SparkSession, vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k vectors of highest inner product per query.

    Both tables hold ``vec_id long, vector array<long>``; a query meets only vectors of its
    own length. A row with the query's id is the query's own and never in its answer; other
    repeated rows count each. Queries that meet no vector have no rows.
    """
    prepare(spark)
    n_blocks = max(1, -(-vectors.count() // VECTORS_PER_BLOCK))
    q_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(frame: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return frame.select(  # with new names, as both sides may come from one table
            F.col("vec_id").alias("id"),
            F.col("vector").alias("values"),
            F.size("vector").alias("width"),
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other),
        )

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(asked) or not len(given):
            return pa.table([pa.array([], pa.int64())] * 3, names)
        query_ids, ids = asked["id"].to_numpy(), given["id"].to_numpy()
        q, v, score = best_scores(query_ids, _matrix(asked["values"]), ids, _matrix(given["values"]), k)
        return pa.table([query_ids[q], ids[v], score], names)

    keys = ["width", "v_block", "q_block"]
    found = (
        dealt(queries, "q_block", q_blocks, "v_block", n_blocks)
        .groupBy(*keys)
        .cogroup(dealt(vectors, "v_block", n_blocks, "q_block", q_blocks).groupBy(*keys))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_vectors(table: DataFrame, scale: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector array<long>``: components times ``scale``, rounded down.

    Rows without an id, without a vector, or with a null or non-finite component are left out.
    """
    value = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    usable = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    scaled = F.transform(value, lambda x: F.floor(x * scale).cast("long"))
    return table.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(
        F.col(id_col).cast("long").alias("vec_id"), scaled.alias("vector")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best matches of every hundredth embedding among all others."""
    vectors = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), 1024)
    return top_scores(spark, vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


EMBEDDING_NEIGHBOURS_SQL = """
WITH whole AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM whole q JOIN whole v ON q.vec_id % 100 = 0 AND q.vec_id <> v.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 10
"""
