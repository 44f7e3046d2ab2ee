"""Hard negatives for contrastive training, found with the threshold algorithm.

For each anchor, rows of its own label with the highest inner products are its positives; rows of
other labels whose score lies in a window below a positive's score are hard negatives.  Candidates
fall into blocks.  A block keeps one list per dimension, sorted by component.  An anchor reads all
lists at the same pace, each from the end that its component's sign makes the better one, and scores
every row it meets.  The components last read bound the score of all rows not met yet; once that
bound is below a window's kth best score, or below the window, nothing is missing from it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BLOCK = 8192
ANCHORS_PER_BLOCK = 8192
# Places read from each list before the bound is checked for the first time; doubled every time.
READ = 32


class SortedLists:
    """The rows of ``vectors`` (whole numbers as float64), sorted by each component."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").astype(np.int32)

    def best(self, anchor: np.ndarray, ids: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int):
        """For each window from ``low`` to ``high``, positions and scores of the ``k`` best of the
        ``allowed`` rows whose score lies in it, ties to the smaller id."""
        count = len(self.vectors)
        # An anchor of zeros gives every row the score 0; any one list then leads to all rows.
        lists = np.flatnonzero(anchor) if anchor.any() else np.zeros(1, np.int64)
        signed = anchor[lists]
        met = np.zeros(count, bool)
        rows, scores = np.empty(0, np.int64), np.empty(0)
        begin, read = 0, READ
        while begin < count:
            end = min(begin + read, count)
            places = np.arange(begin, end)[:, None]
            fresh = np.zeros(count, bool)
            fresh[self.order[np.where(signed > 0, count - 1 - places, places), lists]] = True
            fresh &= ~met
            met |= fresh
            new = np.flatnonzero(fresh & allowed)
            found = self.vectors[new] @ anchor
            useful = found >= low.min()
            rows, scores = np.concatenate([rows, new[useful]]), np.concatenate([scores, found[useful]])
            last = self.order[np.where(signed > 0, count - end, end - 1), lists]
            if self._settled(self.vectors[last, lists] @ signed, scores, low, high, k):
                break
            begin, read = end, read * 2
        order = np.lexsort((ids[rows], -scores))
        rows, scores = rows[order], scores[order]
        for least, most in zip(low, high, strict=True):
            inside = np.flatnonzero((scores >= least) & (scores <= most))[:k]
            yield rows[inside], scores[inside]

    @staticmethod
    def _settled(bound: float, scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> bool:
        above = scores[scores > bound]
        return all(bound < least or np.count_nonzero((above >= least) & (above <= most)) >= k for least, most in zip(low, high, strict=True))


def _matrix(column: pa.ChunkedArray, scale: int) -> np.ndarray:
    flat = column.combine_chunks()
    return np.floor(flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1).astype(np.float64) * scale)


def _positives(k: int, scale: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            ids, lists = rows["id"].to_numpy(), SortedLists(_matrix(rows["vector"], scale))
            everything = np.array([-np.inf]), np.array([np.inf])
            for anchor, vector in zip(anchors["id"].to_pylist(), _matrix(anchors["vector"], scale), strict=True):
                for best, scores in lists.best(vector, ids, ids != anchor, *everything, k):
                    out += [(anchor, i, s) for i, s in zip(ids[best].tolist(), scores.tolist(), strict=True)]
        return _table(out, ("anchor_id", "positive_id", "positive_score"))

    return search


def _negatives(k: int, scale: int, least: int, most: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out = []
        if len(rows) and len(anchors):
            ids, lists = rows["id"].to_numpy(), SortedLists(_matrix(rows["vector"], scale))
            labels = np.array(rows["label"].to_pylist())
            for anchor, vector in zip(anchors.drop(["vector"]).to_pylist(), _matrix(anchors["vector"], scale), strict=True):
                positives = anchor["positives"]
                # Whole scores within the shares of the positive's score, in exact integers.
                low = np.array([-(-least * p["positive_score"] // 100) for p in positives], np.float64)
                high = np.array([most * p["positive_score"] // 100 for p in positives], np.float64)
                found = lists.best(vector, ids, labels != anchor["label"], low, high, k)
                for positive, (best, scores) in zip(positives, found, strict=True):
                    known = anchor["id"], positive["positive_id"], positive["positive_score"]
                    out += [(*known, i, s) for i, s in zip(ids[best].tolist(), scores.tolist(), strict=True)]
        return _table(out, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    return search


def _table(rows: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.table({name: pa.array([int(x) for x in values], pa.int64()) for name, values in zip(names, columns, strict=True)})


def _blocks(rows: Column, most: int) -> Column:
    return F.ceil(rows / most)


def _dealt(table: DataFrame, own_blocks: str, other_blocks: str, own: str, other: str) -> DataFrame:
    """Each row in one block of its own side, repeated for every block of the other side."""
    place = F.pmod(F.xxhash64("id"), F.col(own_blocks)).cast("int")
    repeated = F.explode(F.sequence(F.lit(0), (F.col(other_blocks) - 1).cast("int")))
    return table.withColumn(own, place).withColumn(other, repeated).drop(own_blocks, other_blocks)


def _best(found: DataFrame, keys: list[str], k: int, score: str, row: str) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc(score), row))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: int = 256,
    rows_per_block: int = ROWS_PER_BLOCK, anchors_per_block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score): for each row of
    ``anchors`` and each of its ``positives`` best rows of the same label, the ``negatives`` best
    rows of another label that score ``least`` to ``most`` hundredths of the positive's score.

    Scores are inner products of whole numbers, floor(``scale`` * x) for a component x; higher ones
    come first, ties go to the smaller id.  A row is never its own positive.  Rows take no part if
    the id, label or vector is null or the vector is empty or holds a null or non-finite component.
    An id names one row: of repeated ids the least (vector, label) counts.  Vectors only meet
    vectors of their own length.  Anchors without a positive or negative have no row.
    """

    def usable(table: DataFrame) -> DataFrame:
        x = F.col(vector)
        good = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        one = F.min(F.struct(x.alias("vector"), F.col(label).alias("label"))).alias("one")
        return (
            table.where(F.col(key).isNotNull() & F.col(label).isNotNull() & (F.size(x) > 0) & good)
            .groupBy(F.col(key).cast("long").alias("id")).agg(one)
            .select("id", "one.*", F.size("one.vector").alias("length"))
            .checkpoint()
        )

    rows, anchors = usable(rows), usable(anchors)

    # Positives: an anchor meets the blocks of its own label, as many as the label's size asks for.
    own = ["label", "length"]
    grid = rows.groupBy(*own).agg(_blocks(F.count("*"), rows_per_block).alias("row_blocks")).join(
        anchors.groupBy(*own).agg(_blocks(F.count("*"), anchors_per_block).alias("anchor_blocks")), own
    )
    found = (
        _dealt(rows.join(grid, own), "row_blocks", "anchor_blocks", "row_block", "anchor_block").groupBy(*own, "row_block", "anchor_block")
        .cogroup(_dealt(anchors.join(grid, own), "anchor_blocks", "row_blocks", "anchor_block", "row_block").groupBy(*own, "row_block", "anchor_block"))
        .applyInArrow(_positives(positives, scale), "anchor_id long, positive_id long, positive_score long")
    )
    chosen = _best(found, ["anchor_id"], positives, "positive_score", "positive_id")
    chosen = chosen.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    # Negatives: every anchor that has positives meets all blocks.
    grid = {
        "row_blocks": F.lit(max(1, -(-rows.count() // rows_per_block))),
        "anchor_blocks": F.lit(max(1, -(-anchors.count() // anchors_per_block))),
    }
    found = (
        _dealt(rows.withColumns(grid), "row_blocks", "anchor_blocks", "row_block", "anchor_block").groupBy("length", "row_block", "anchor_block")
        .cogroup(
            _dealt(anchors.join(chosen, "id").withColumns(grid), "anchor_blocks", "row_blocks", "anchor_block", "row_block")
            .groupBy("length", "row_block", "anchor_block")
        )
        .applyInArrow(
            _negatives(negatives, scale, least, most),
            "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
        )
    )
    best = _best(found, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id")
    return best.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
