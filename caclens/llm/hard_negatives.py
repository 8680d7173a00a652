"""Hard negatives: vectors of another label that are almost as near to an anchor as its own label's.

The search is exact.  Vectors lie in buckets of similar length with one sorted
list per coordinate.  A wanted score bounds the angle to the anchor, and with
it the values that a near vector can have in the anchor's largest coordinates;
only vectors within all these ranges are compared in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caclens.llm.common import settle

#: Vectors, and anchors, of one group; vectors of one bucket; coordinates that are looked up.
GROUP_ROWS, BUCKET_ROWS, FOCUS = 4096, 2048, 4


def whole_steps(vector: Column, scale: int = 256) -> Column:
    """Each component as the whole number of steps of 1 / ``scale`` at or below it, so that scores are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


class Buckets:
    """Vectors by falling length, cut into buckets with one sorted list for each coordinate."""

    def __init__(self, vectors: np.ndarray):
        length = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-length, kind="stable")
        self.parts = []
        for start in range(0, len(order), BUCKET_ROWS):
            rows = order[start:start + BUCKET_ROWS]
            unit = vectors[rows] / np.where(length[rows] > 0, length[rows], 1)[:, None]
            by = np.argsort(unit, axis=0, kind="stable")
            self.parts.append((length[rows[0]], length[rows[-1]], rows, vectors[rows], unit, by, np.take_along_axis(unit, by, axis=0)))

    def scores(self, anchors: np.ndarray, least):
        """Bucket by bucket, each anchor's place, rows that can score ``least(place)`` or more with it, and their scores.

        An anchor whose ranges leave most of a bucket is compared with all of it.
        """
        size = np.sqrt((anchors * anchors).sum(axis=1))
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        q = np.take_along_axis(anchors, focus, axis=1) / np.where(size > 0, size, 1)[:, None]
        for longest, shortest, rows, vectors, unit, by, values in self.parts:
            wanted = np.array([least(a) for a in range(len(anchors))])
            active = wanted <= size * longest * (1 + 1e-9)
            # the cosine to the anchor that a vector of this bucket needs at least
            span = size * np.where(wanted > 0, longest, shortest)
            near = np.clip(np.divide(wanted, span, out=np.full(len(span), -1.0), where=(span > 0) & np.isfinite(wanted)), -1, 1)[:, None]
            spread = np.sqrt((1 - near * near) * np.maximum(0, 1 - q * q))
            low = np.where(q <= -near, -1.0, q * near - spread) - 1e-9
            high = np.where(q >= near, 1.0, q * near + spread) + 1e-9
            first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
            for f in np.unique(focus):
                at = focus == f
                first[at], last[at] = np.searchsorted(values[:, f], low[at]), np.searchsorted(values[:, f], high[at], side="right")
            narrow = np.argmin(last - first, axis=1)
            few = (last - first).min(axis=1) < len(rows) // 4
            whole = np.flatnonzero(active & ~few)
            for a, found in zip(whole.tolist(), anchors[whole] @ vectors.T):
                yield a, rows, found
            for a in np.flatnonzero(active & few).tolist():
                n = narrow[a]
                found = by[first[a, n]:last[a, n], focus[a, n]]
                inside = unit[found[:, None], focus[a]]
                found = found[((inside >= low[a]) & (inside <= high[a])).all(axis=1)]
                yield a, rows[found], vectors[found] @ anchors[a]


def _column(table: pa.Table, name: str) -> np.ndarray:
    return table.column(name).to_numpy()


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("vector").combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties by smaller id."""
    return np.lexsort([ids, -scores])[:k]


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    """Rows of (anchor, other columns..., score) as a table."""
    columns = list(zip(*found)) or [[] for _ in names]
    return pa.table([*(pa.array(c, pa.int64()) for c in columns[:-1]), pa.array(columns[-1], pa.float64())], names)


def _positives(group: pa.Table, k: int) -> pa.Table:
    """The ``k`` best rows of the anchor's own label within one group."""
    asks = _column(group, "ask")
    ids, labels, x = _column(group, "id"), _column(group, "label"), _matrix(group)
    found = []
    for label in np.unique(labels[asks]):
        rows, anchors = np.flatnonzero(~asks & (labels == label)), np.flatnonzero(asks & (labels == label))
        best = [(np.zeros(0, np.int64), np.zeros(0)) for _ in anchors]
        worst = np.full(len(anchors), -np.inf)
        for a, part, scores in Buckets(x[rows]).scores(x[anchors], worst.item):
            own = ids[rows[part]]
            fits = (scores >= worst[a]) & (own != ids[anchors[a]])
            own, scores = np.append(best[a][0], own[fits]), np.append(best[a][1], scores[fits])
            keep = _first(own, scores, k)
            best[a] = own[keep], scores[keep]
            if len(keep) == k:
                worst[a] = scores[keep[-1]]
        found += [(ids[a], *row) for a, own in zip(anchors, best) for row in zip(*own)]
    return _table(found, ["anchor_id", "positive_id", "positive_score"])


def _negatives(group: pa.Table, k: int, low: int, high: int) -> pa.Table:
    """For each positive of an anchor, the ``k`` best rows of other labels within one group that score ``low`` to ``high`` per cent of it."""
    asks = _column(group, "ask")
    ids, labels, x = _column(group, "id"), _column(group, "label"), _matrix(group)
    rows, anchors = np.flatnonzero(~asks), np.flatnonzero(asks)
    positives = [[(p["positive_id"], p["positive_score"]) for p in own] for own in group.column("positives").filter(pa.array(asks)).to_pylist()]
    best = [[(np.zeros(0, np.int64), np.zeros(0)) for _ in own] for own in positives]
    worst = np.array([min((low * p / 100 for _, p in own), default=np.inf) for own in positives])
    for a, part, scores in Buckets(x[rows]).scores(x[anchors], worst.item):
        near = np.flatnonzero(scores >= worst[a] - 1e-6 * abs(worst[a]))
        part, scores = rows[part[near]], scores[near]
        other = labels[part] != labels[anchors[a]]
        part, scores = ids[part[other]], scores[other]
        for i, (_, p) in enumerate(positives[a]):
            fits = (low * p <= 100 * scores) & (100 * scores <= high * p)
            own, own_scores = np.append(best[a][i][0], part[fits]), np.append(best[a][i][1], scores[fits])
            keep = _first(own, own_scores, k)
            best[a][i] = own[keep], own_scores[keep]
        worst[a] = min(s[-1] if len(s) == k else low * p / 100 for (_, p), (_, s) in zip(positives[a], best[a]))
    return _table([(ids[a], positive, *row) for a, wanted, own in zip(anchors, positives, best)
                   for (positive, _), rows_of in zip(wanted, own) for row in zip(*rows_of)],
                  ["anchor_id", "positive_id", "negative_id", "negative_score"])


def _dealt(rows: DataFrame, anchors: DataFrame):
    """All rows and all anchors in groups of bounded size, so that each anchor meets each row in one group."""
    blocks = [max(1, -(-df.count() // GROUP_ROWS)) for df in (rows, anchors)]
    own = lambda i: F.pmod(F.xxhash64("id"), F.lit(blocks[i])).cast("int")
    every = lambda i: F.explode(F.sequence(F.lit(0), F.lit(blocks[i] - 1)))
    rows = rows.withColumn("ask", F.lit(False)).withColumn("i", own(0)).withColumn("j", every(1))
    anchors = anchors.withColumn("ask", F.lit(True)).withColumn("j", own(1)).withColumn("i", every(0))
    return rows.unionByName(anchors, allowMissingColumns=True).groupBy("dims", "i", "j")


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector",
                   positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Scores are inner products; they are exact for whole numbers (below 2**53).
    An anchor's positives are the ``positives`` rows of its label that score
    highest with it; each positive's negatives are the highest rows of other
    labels with ``low`` to ``high`` per cent of its score.  Ties go to the
    smaller id.  Rows without id or label, and vectors that are NULL or not
    finite, take no part; rows repeated in full count once; vectors of
    different length never meet; a positive without negatives has no row.
    """
    finite = F.coalesce(F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = settle(vectors.where(finite & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col).alias("label"),
        F.transform(vector_col, lambda x: x.cast("double")).alias("vector"), F.size(vector_col).alias("dims"), is_anchor.alias("anchor")).distinct())
    anchors, rows = rows.where("anchor").drop("anchor"), rows.drop("anchor")

    found = _dealt(rows, anchors).applyInArrow(lambda g: _positives(g, positives), "anchor_id long, positive_id long, positive_score double")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= positives)
    found = found.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    anchors = settle(anchors.join(found, "id"))

    found = _dealt(rows, anchors).applyInArrow(lambda g: _negatives(g, negatives, low, high),
                                               "anchor_id long, positive_id long, negative_id long, negative_score double")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    scores = anchors.select(F.col("id").alias("anchor_id"), F.inline("positives"))
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
