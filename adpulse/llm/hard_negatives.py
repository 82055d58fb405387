"""Hard negatives for contrastive training: rows of another label that score almost as high as
an anchor's own positives.

Scores are exact integers. Vectors are scaled to whole numbers, and their inner products are
taken modulo several small primes as float32 matrix products, which stay exact because residues
are small. The Chinese remainder theorem gives the signed scores back.

Anchors meet all rows in blocks of bounded size. The first pass finds each anchor's positives,
the second the negatives within a window below each positive's score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored

POSITIVES = 5
NEGATIVES = 5
LOW_PERCENT = 80
SCALE = 256

BLOCK_ROWS = 4096
BLOCK_ANCHORS = 2048

#: Moduli are primes below this. Their centred residues stay below half of it, so that this
#: many products of two sum up exactly in the 24 bits of a float32.
LARGEST_MODULUS = 512
EXACT_COLUMNS = (1 << 24) // (LARGEST_MODULUS // 2) ** 2

#: Anchors that are scored at once within a block.
SCORED_ANCHORS = 256

#: Vectors of a larger squared length could have scores beyond 64 bits.
LARGEST_SQUARE = 2.0 ** 61


def moduli(bound: int) -> list[int]:
    """Primes below ``LARGEST_MODULUS``, largest first, whose product tells numbers from -bound to bound apart."""
    chosen, product = [], 1
    for p in range(LARGEST_MODULUS - 1, 2, -1):
        if product > 2 * bound + 1:
            break
        if all(p % d for d in range(2, int(p ** 0.5) + 1)):
            chosen.append(p)
            product *= p
    return chosen


def _centred(values: np.ndarray, p: int) -> np.ndarray:
    """Residues between -p/2 and p/2."""
    rest = np.mod(values, p)
    return np.where(rest > p // 2, rest - p, rest)


def inner_products(left: np.ndarray, right: np.ndarray, primes: list[int]) -> np.ndarray:
    """Exact inner products of all rows of two matrices of whole numbers, as 64-bit integers."""
    total, product = np.zeros((len(left), len(right)), np.int64), 1
    for p in primes:
        a, b = (_centred(x, p).astype(np.float32) for x in (left, right))
        residue = np.zeros(total.shape, np.int64)
        for k in range(0, left.shape[1], EXACT_COLUMNS):
            residue += (a[:, k:k + EXACT_COLUMNS] @ b[:, k:k + EXACT_COLUMNS].T).astype(np.int64)
        # The next digit in the mixed base of the primes; centred digits make signed numbers.
        digit = _centred((residue - total) % p * pow(product, -1, p), p)
        total += digit * np.array(product % (1 << 64), np.uint64).view(np.int64)
        product *= p
    return total


def _in_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int) -> DataFrame:
    """Every row with every anchor of its vector length, once, in groups of bounded size."""
    row_blocks, anchor_blocks = n_rows // BLOCK_ROWS + 1, n_anchors // BLOCK_ANCHORS + 1

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), "size": F.size("vector"),
                                  other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long")))})

    plain = rows.withColumns({"is_anchor": F.lit(False), "positives": F.lit(None).cast("array<struct<id: long, score: long>>")})
    return (dealt(plain, "row_block", row_blocks, "anchor_block", anchor_blocks)
            .unionByName(dealt(anchors.withColumn("is_anchor", F.lit(True)), "anchor_block", anchor_blocks, "row_block", row_blocks))
            .groupBy("size", "row_block", "anchor_block"))


def _matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _scored(table: pa.Table, primes: list[int]):
    """Each anchor of a block with the ids, labels and scores of the block's rows in ascending order of id."""
    rows, anchors = table.filter(pc.invert(table["is_anchor"])).sort_by("vec_id"), table.filter(table["is_anchor"])
    if not len(rows) or not len(anchors):
        return
    ids, labels, vectors = rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows)
    for first in range(0, len(anchors), SCORED_ANCHORS):
        part = anchors.slice(first, SCORED_ANCHORS)
        for anchor, scores in zip(part.select(["vec_id", "label", "positives"]).to_pylist(), inner_products(_matrix(part), vectors, primes), strict=True):
            yield anchor, ids, labels, scores


def _ranked(found: DataFrame, by: list[str], score: str, then: str, most: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc(score), then)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
         low_percent: int = LOW_PERCENT, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best
    ``negatives`` rows of other labels that score from ``low_percent`` of the positive's score up to it.

    ``vectors`` has ``vec_id``, ``label`` (whole numbers) and ``embedding``; other columns are
    ignored. Components are multiplied by ``scale`` and rounded down. Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``; ties go to
    smaller ids.

    Rows take no part if id, label or vector is null, a component is null or not finite, or the
    scaled vector is so long that scores wouldn't fit 64 bits. Only vectors of equal length are
    compared. Rows that share an id count as one, the smallest by label and components. An
    empty table, and an anchor without positives or negatives, give no rows.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    one = (known.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector")).alias("row"), is_anchor.alias("chosen"))
           .groupBy("vec_id").agg(F.min("row").alias("row"), F.max("chosen").alias("chosen")).select("vec_id", "row.*", "chosen"))
    square = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    rows = stored(one.withColumn("square", square).where(F.col("square") <= LARGEST_SQUARE), "scaled-vectors")
    n_rows, n_anchors, largest = rows.agg(F.count("*"), F.count_if("chosen"), F.max("square")).first()
    primes = moduli(int((largest or 0) * 1.001) + 1)
    rows, anchors = rows.select("vec_id", "label", "vector"), rows.where("chosen").select("vec_id", "label", "vector")

    def own_label(table: pa.Table) -> pa.Table:
        out = []
        for anchor, ids, labels, scores in _scored(table, primes):
            same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
            best = same[np.argsort(-scores[same], kind="stable")[:positives]]
            out += [(anchor["vec_id"], i, s) for i, s in zip(ids[best].tolist(), scores[best].tolist(), strict=True)]
        return pa.table(dict(zip(("vec_id", "id", "score"), [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 3, strict=True)))

    def other_labels(table: pa.Table) -> pa.Table:
        out = []
        for anchor, ids, labels, scores in _scored(table, primes):
            other = np.flatnonzero(labels != anchor["label"])
            other = other[np.argsort(-scores[other], kind="stable")]
            falling = -scores[other]
            for positive in anchor["positives"]:
                first = int(np.searchsorted(falling, -positive["score"]))
                for k in other[first:first + negatives].tolist():
                    if low_percent * positive["score"] <= 100 * int(scores[k]):
                        out.append((anchor["vec_id"], positive["id"], int(ids[k]), positive["score"], int(scores[k])))
        names = ("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score")
        return pa.table(dict(zip(names, [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 5, strict=True)))

    alone = anchors.withColumn("positives", F.lit(None).cast("array<struct<id: long, score: long>>"))
    near = _in_blocks(rows, alone, n_rows, n_anchors).applyInArrow(own_label, "vec_id long, id long, score long")
    best = _ranked(near, ["vec_id"], "score", "id", positives).groupBy("vec_id").agg(F.collect_list(F.struct("id", "score")).alias("positives"))
    found = (_in_blocks(rows, anchors.join(stored(best, "positives"), "vec_id"), n_rows, n_anchors)
             .applyInArrow(other_labels, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"))
    return (_ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
