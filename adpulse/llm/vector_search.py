"""Approximate nearest neighbours by counting collisions.

Vectors are projected on a few dozen random directions, and each direction's values are
sorted. A query opens a window around its own value in each; the windows widen step by step
(virtual rehashing), and a vector that falls into enough of them is compared exactly.

The largest inner product becomes the nearest point by one more coordinate, which gives all
vectors the same length. Queries meet the vectors in blocks of bounded size; each pair of
blocks is one group of work and keeps the best few for each query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import read_table

NEAREST = 20
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096

#: Queries whose windows are laid out, and whose products are computed, at once.
WINDOW_QUERIES = 128

PROJECTIONS = 96
COLLISIONS = 0.6  # share of the directions in which a vector must be near a query
WIDEN = 1.3

#: Vectors that are compared exactly before the windows stop widening: a share of the block, and at least so many.
VERIFY_SHARE = 0.1
VERIFY_LEAST = 400

#: Vectors of a block, at most, by which the width is guessed that a query needs.
GUESS_VECTORS = 64


class CollisionIndex:
    """Sorted projections of one block of vectors, and each vector's place in them."""

    def __init__(self, vectors: np.ndarray, largest: float):
        self.vectors = vectors
        points = vectors / largest
        points = np.hstack([points, np.sqrt(np.maximum(0, 1 - (points ** 2).sum(axis=1)))[:, None]])
        self.directions = np.random.default_rng(7).standard_normal((points.shape[1], PROJECTIONS))
        values = points @ self.directions
        self.few = values[::-(-len(values) // GUESS_VECTORS)].copy()
        self.sorted = np.sort(values, axis=0).T.copy()
        order = np.argsort(values, axis=0, kind="stable").T
        self.place = np.empty(order.shape, np.min_scalar_type(len(vectors)))
        np.put_along_axis(self.place, order, np.arange(len(vectors), dtype=self.place.dtype)[None], axis=1)
        self.width = float(np.median(self.sorted[:, -1] - self.sorted[:, 0])) / 50 + 1e-9

    def windows(self, at: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
        """First entries and sizes, by query and direction, of the windows of one ``width`` around the projections ``at``."""
        low, high = np.empty(at.shape, np.int64), np.empty(at.shape, np.int64)
        for k, values in enumerate(self.sorted):
            low[:, k] = np.searchsorted(values, at[:, k] - width)
            high[:, k] = np.searchsorted(values, at[:, k] + width, side="right")
        return low.astype(self.place.dtype), (high - low).astype(self.place.dtype)

    def candidates(self, queries: np.ndarray) -> Iterator[np.ndarray]:
        """For each query, the rows near it in enough directions: its windows widen until there are enough of them."""
        n = len(self.vectors)
        wanted, need = min(n, max(VERIFY_LEAST, int(VERIFY_SHARE * n))), math.ceil(COLLISIONS * PROJECTIONS)
        at = queries / np.sqrt((queries ** 2).sum(axis=1))[:, None] @ self.directions[:-1]
        farthest = max(np.abs(at - self.sorted[:, end]).max() for end in (0, -1))
        widths = self.width * WIDEN ** np.arange(2 + max(0, math.ceil(math.log(farthest / self.width, WIDEN))))
        windows = cache(lambda w: self.windows(at, widths[w]))

        def near(q: int, w: int) -> np.ndarray:
            low, size = windows(w)
            # A place below the window wraps around to a large number.
            inside = self.place - low[q][:, None] < size[q][:, None]
            return inside.view(np.uint8).sum(axis=0, dtype=np.uint8) >= need

        for q in range(len(queries)):
            # The widths from which a few vectors are near tell where to begin. All vectors tell which width is
            # the first that is enough; the last one reaches over everything.
            reach = np.sort(np.partition(np.abs(self.few - at[q]), need - 1)[:, need - 1])
            w = min(int(np.searchsorted(widths, reach[(len(reach) - 1) * wanted // n])), len(widths) - 1)
            found = near(q, w)
            if np.count_nonzero(found) >= wanted:
                while w and np.count_nonzero(narrower := near(q, w - 1)) >= wanted:
                    w, found = w - 1, narrower
            while np.count_nonzero(found) < wanted:
                w += 1
                found = near(q, w)
            yield np.flatnonzero(found)


def nearest_rows(index: CollisionIndex, ids: np.ndarray, rows: np.ndarray, query: np.ndarray, rough: np.ndarray, own: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the best ``most`` of ``rows``, ties to smaller ids, without the query's own.
    ``rough`` has the products of all rows, as a fast product rounds them."""
    rows = rows[ids[rows] != own]
    if len(rows) > most:  # those that the rough products leave in doubt
        rough = rough[rows]
        least = np.partition(rough, -most)[-most]
        rows = rows[rough >= least - 1e-9 * np.abs(rough).max()]
    scores = (index.vectors[rows] * query).sum(axis=1)  # row by row, so that equal vectors score equally
    best = np.lexsort((ids[rows], -scores))[:most]
    return ids[rows][best], scores[best]


def search(vectors: DataFrame, queries: DataFrame, most: int = NEAREST) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``most`` nearest found for each query.

    Both tables have ``vec_id`` and ``embedding`` (of one length); other columns are ignored.
    Rows without id, and vectors that are null, empty, zero or hold null or non-finite
    components, take no part. Repeated rows are candidates each; a query never finds rows of
    its own id. Empty tables give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    column = F.col("embedding").cast("array<double>").alias("embedding")
    vectors, queries = (t.where(usable).select(F.col("vec_id").cast("long"), column) for t in (vectors, queries))
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    n, largest = vectors.agg(F.count("*"), F.max(length)).first()
    v_blocks, q_blocks = n // BLOCK_VECTORS + 1, queries.count() // BLOCK_QUERIES + 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int, asks: bool) -> DataFrame:
        return table.select("vec_id", "embedding", F.lit(asks).alias("asks"), F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def each(table: pa.Table) -> pa.Table:
        asks = table["asks"].to_numpy()
        ids = table["vec_id"].to_numpy()
        points = table["embedding"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        out = []
        if not asks.all():
            index, known = CollisionIndex(points[~asks], largest), ids[~asks]
            for part in np.array_split(np.flatnonzero(asks), -(-int(asks.sum()) // WINDOW_QUERIES) or 1):
                products = points[part] @ index.vectors.T
                for k, rows, rough in zip(part.tolist(), index.candidates(points[part]), products, strict=True) if len(part) else ():
                    near, scores = nearest_rows(index, known, rows, points[k], rough, ids[k], most)
                    out.append((np.full(len(near), ids[k]), near, scores))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    both = (dealt(vectors, "v_block", v_blocks, "q_block", q_blocks, False)
            .unionByName(dealt(queries.distinct(), "q_block", q_blocks, "v_block", v_blocks, True)))
    found = both.groupBy("v_block", "q_block").applyInArrow(each, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest vectors of every twentieth embedding, among all."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return search(vectors, vectors.where(F.col("vec_id") % 20 == 0))
