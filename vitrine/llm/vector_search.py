"""Exact search for the largest inner products with a vector-approximation file.

Vectors fall into blocks.  Within a block each vector is approximated by one byte per component,
the number of a cell between the component's least and greatest value.  A scan of the cells bounds
every score from both sides; exact vectors are then read in the order of their upper bounds until
no bound left can reach the kth best score.  Queries meet every block, and the best of all blocks
are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 256
VECTORS_PER_BLOCK = 32768
QUERIES_PER_BLOCK = 8192
# Exact vectors read at a time for one query.
READ = 64


class ApproximationFile:
    """Cells of the rows of ``vectors`` (integers as float64), and bounds of their scores."""

    def __init__(self, vectors: np.ndarray, cells: int = CELLS):
        self.vectors = vectors
        self.low = vectors.min(axis=0)
        # A cell starts at a whole number, so bounds are exact integers.
        self.step = np.ceil((vectors.max(axis=0) - self.low + 1) / cells)
        self.cells = ((vectors - self.low) // self.step).astype(np.uint8)

    def bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(least, greatest) possible score of each query (row) with each vector (column)."""
        corner = queries @ self.low
        corners = (queries * self.step) @ self.cells.T.astype(np.float64) + corner[:, None]
        spread = queries * (self.step - 1)
        return corners + np.minimum(spread, 0).sum(1)[:, None], corners + np.maximum(spread, 0).sum(1)[:, None]

    def search(self, query: np.ndarray, least: np.ndarray, greatest: np.ndarray, ids: np.ndarray, k: int):
        """Positions and scores of the ``k`` best vectors, ties to the smaller id."""
        if len(ids) > k:
            certain = np.partition(least, len(least) - k)[len(least) - k]
            order = np.nonzero(greatest >= certain)[0]
        else:
            order = np.arange(len(ids))
        order = order[np.argsort(-greatest[order], kind="stable")]
        best, scores = np.empty(0, np.int64), np.empty(0)
        at, read = 0, READ
        while at < len(order) and (len(best) < k or greatest[order[at]] >= scores[-1]):
            part = order[at : at + read]
            best = np.concatenate([best, part])
            scores = np.concatenate([scores, self.vectors[part] @ query])
            keep = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[keep], scores[keep]
            at, read = at + read, read * 2
        return best, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _searcher(k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            ids, wanted = vectors["id"].to_numpy(), queries["id"].to_numpy()
            file, asked = ApproximationFile(_matrix(vectors["vector"])), _matrix(queries["vector"])
            for begin in range(0, len(asked), 64):
                least, greatest = file.bounds(asked[begin : begin + 64])
                for i, (low, high) in enumerate(zip(least, greatest, strict=True), begin):
                    own = ids == wanted[i]
                    low[own] = high[own] = -np.inf
                    best, scores = file.search(asked[i], low, high, ids, k + int(own.sum()))
                    other = ids[best] != wanted[i]
                    best, scores = best[other][:k], scores[other][:k]
                    out["query_id"] += [wanted[i]] * len(best)
                    out["vec_id"] += ids[best].tolist()
                    out["score"] += scores.astype(np.int64).tolist()
        return pa.table({name: pa.array(values, pa.int64()) for name, values in out.items()})

    return search


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding",
    scale: int = 256, vectors_per_block: int = VECTORS_PER_BLOCK, queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` rows of ``vectors`` with the highest inner product
    for each row of ``queries``, best first, ties to the smaller id; fewer if there are fewer.

    Components x count as the whole number floor(``scale`` * x), so scores are exact.  A row does
    not find rows with its own id.  Rows take no part if the id or vector is null or the vector is
    empty or holds a null or non-finite component.  An id names one vector: of repeated ids the
    least vector counts.  Vectors only meet vectors of their own length.
    """

    def whole(table: DataFrame) -> DataFrame:
        x = F.col(vector)
        good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return (
            table.where(F.col(key).isNotNull() & (F.size(x) > 0) & good)
            .select(
                F.col(key).cast("long").alias("id"),
                F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double")).alias("vector"),
            )
            .groupBy("id").agg(F.min("vector").alias("vector"))
            .withColumn("length", F.size("vector"))
        )

    vectors, queries = whole(vectors), whole(queries)
    cores = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    v_blocks = max(cores, -(-vectors.count() // vectors_per_block))
    q_blocks = max(1, -(-queries.count() // queries_per_block))

    def numbers(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    placed = vectors.withColumn("v", F.pmod(F.xxhash64("id"), F.lit(v_blocks)).cast("int")).withColumn("q", numbers(q_blocks))
    asked = queries.withColumn("q", F.pmod(F.xxhash64("id"), F.lit(q_blocks)).cast("int")).withColumn("v", numbers(v_blocks))
    found = (
        placed.groupBy("length", "v", "q").cogroup(asked.groupBy("length", "v", "q"))
        .applyInArrow(_searcher(k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
