"""Approximate nearest neighbours by cross-polytope hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caclens.llm.common import read, settle

TABLES, PROBES = 8, 10
#: Vectors, and queries, of one bucket that are compared in one group.
GROUP_ROWS = 512


def usable(vector: Column) -> Column:
    """True for a vector of finite numbers that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rotate(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """A pseudo-random rotation: three rounds of random signs and a fast Hadamard transform."""
    rows, size = x.shape
    for _ in range(3):
        x = x * rng.choice([-1.0, 1.0], size)
        half = 1
        while half < size:
            pairs = x.reshape(rows, -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows, size)
            half *= 2
    return x


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` signed axes nearest to each rotated vector, nearest first."""
    dims = vectors.shape[1]
    padded = np.zeros((len(vectors), 1 << (dims - 1).bit_length()))
    padded[:, :dims] = vectors
    turned = _rotate(padded, np.random.default_rng([table, dims]))
    return np.argsort(-np.concatenate([turned, -turned], axis=1), axis=1, kind="stable")[:, :probes]


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def hashed(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row of ``rows`` (id, vector, dims) for each table and bucket it is listed in."""
    def run(batches):
        for batch in batches:
            for dims in np.unique(batch.column(2).to_numpy()).tolist():
                part = batch.filter(pa.array(batch.column(2).to_numpy() == dims))
                for table in range(tables):
                    axes = nearest_axes(_matrix(part.column(1)), table, probes)
                    own = part.take(pa.array(np.repeat(np.arange(part.num_rows), axes.shape[1])))
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, pa.array(np.full(axes.size, table, np.int32)), pa.array(axes.ravel().astype(np.int32))],
                        ["id", "vector", "dims", "table", "bucket"])

    return rows.mapInArrow(run, "id long, vector array<double>, dims int, table int, bucket int")


def _best(group: pa.Table, k: int) -> pa.Table:
    """The k nearest vectors to each query of one group, by exact cosine."""
    asks = group.column("ask").to_numpy()
    ids, x = group.column("id").to_numpy(), _matrix(group.column("vector"))
    length = np.sqrt((x * x).sum(axis=1))
    queries, rows = np.flatnonzero(asks), np.flatnonzero(~asks)
    found = []
    if len(queries) and len(rows):
        unit = x / length[:, None]
        near = unit[queries] @ unit[rows].T
        near[ids[queries][:, None] == ids[rows][None, :]] = -9
        least = np.partition(near, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(queries), -2.0)
        q, r = np.nonzero((near >= least[:, None] - 1e-9) & (near > -5))
        q, r = queries[q], rows[r]
        # again in one fixed order of summing, so that equal vectors get equal scores
        score = (x[q] * x[r]).sum(axis=1) / (length[q] * length[r])
        order = np.lexsort([ids[r], -score, ids[q]])
        q, r, score = q[order], r[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(ids[q], ids[q])
        found = [ids[q][place < k], ids[r][place < k], score[place < k]]
    return pa.table(found or [pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())],
                    ["query_id", "vec_id", "score"])


def _search(vectors: DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """Pairs of queries and near vectors that share a bucket, with repeats over tables removed.

    A bucket's vectors and queries are dealt into groups of bounded size, and
    every group of vectors meets every group of queries.
    """
    at = ["dims", "table", "bucket"]
    listed, asked = hashed(vectors, tables, 1), hashed(queries, tables, probes)
    parts = lambda df, name: df.groupBy(*at).agg(F.ceil(F.count("*") / GROUP_ROWS).cast("int").alias(name))
    sizes = settle(parts(listed, "rows").join(parts(asked, "asks"), at))  # at most two buckets for each dimension and table
    deal = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    listed = listed.join(F.broadcast(sizes), at).withColumn("i", deal("rows")).withColumn("j", every("asks"))
    asked = asked.join(F.broadcast(sizes), at).withColumn("j", deal("asks")).withColumn("i", every("rows"))
    both = listed.withColumn("ask", F.lit(False)).unionByName(asked.withColumn("ask", F.lit(True)))
    return both.select("id", "vector", "ask", *at, "i", "j").groupBy(*at, "i", "j") \
        .applyInArrow(lambda group: _best(group, k), "query_id long, vec_id long, score double").distinct()


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest other vectors to each query: query_id, rank, vec_id and score (cosine).

    Ties go to the smaller id.  Vectors that are NULL, all zero or not finite
    take no part, nor do rows without an id; vectors of different length are
    never compared; repeated rows count once.  A query whose buckets hold
    fewer than ``k`` vectors is searched again over all buckets, so it gets
    all there are.
    """
    vector = F.transform(vector_col, lambda x: x.cast("double"))
    rows = vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.size(vector_col).alias("dims"), is_query.alias("q"))
    asked, rows = rows.where("q").drop("q"), rows.drop("q")
    found = settle(_search(rows, asked, k, tables, probes))
    full = found.groupBy("query_id").count().where(F.col("count") >= k)
    short = asked.join(full, asked.id == full.query_id, "left_anti")
    if not short.isEmpty():
        found = found.unionByName(_search(rows, short, k, 1, 1 << 30)).distinct()
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors to every fiftieth embedding."""
    return nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
