"""Near-duplicate documents: links between texts whose sets of word n-grams are alike.

Documents by n-grams form a sparse 0/1 matrix; its product with its own transpose holds the
size of every overlap. The product is taken in blocks of columns, and a pair is discarded as
soon as its count can't reach the bound that its two sizes set:

1. Equal rows are taken once. The first block holds each row's ``LEADS`` n-grams of the
   smallest hashes, a uniform sample of its set (or all of it). How many of them two linked
   rows share at least follows from their sizes, but for a chance below one in a million million.
2. Counts from n-grams in few rows are summed over all pairs of these rows.
3. Pairs that are left get their exact overlap from all columns.
4. N-grams in many rows would give a number of pairs that grows with the square. A pair
   that shares only such n-grams has two rows made up mostly of them. These are compared
   with the fullest row of each n-gram first. Rows that this links need no comparison with
   each other. Components that still meet in such an n-gram form a family. A family's rows are
   dealt into blocks of bounded size, and each pair of blocks is multiplied within a task,
   which returns only the links that join something.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_texts, text_bytes
from .components import components
from .perfect_hash import mix
from ..session import stored

WORDS = 5
MIN_PERCENT = 75
LEADS = 64

#: Standard deviations below its mean that a sample's share of common n-grams may lie.
DEVIATIONS = 8

#: Rows that hold an n-gram up to which all their pairs are counted.
FEW_ROWS = 64

#: Bytes of text that are cut into n-grams at once: each takes some forty bytes meanwhile.
HASHED_BYTES = 1 << 20

#: The most rows and n-grams, on average, in one block of a family, and the columns that are multiplied at once.
BLOCK_ROWS = 512
BLOCK_GRAMS = 1 << 18
COLUMNS = 2048

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def word_ngrams(texts: pa.Array, words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams in ascending order, and where each text's end.

    Words are separated by ASCII white space, and A-Z count as a-z. A text of fewer words is
    one n-gram; one without words has none.
    """
    data, starts = text_bytes(texts)
    n = len(starts) - 1
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(n, np.int64)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1] | False
    first[starts[:-1][starts[:-1] < len(data)]] = ~space[starts[:-1][starts[:-1] < len(data)]]
    last = ~space
    last[:-1] &= space[1:]
    inner = starts[1:][starts[1:] > 0] - 1
    last[inner] = ~space[inner]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    # A word's hash is its polynomial, read off running sums and shifted to its start.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER[data].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, len(data) - 1)[:len(data)], out=sums[1:])
    word = mix((sums[end] - sums[begin]) * _powers(_INVERSE, len(data))[begin], 1)
    count = np.diff(np.searchsorted(begin, starts))  # words of each text
    grams = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    text = np.repeat(np.arange(n), grams)
    at = np.arange(len(text)) + np.repeat(np.cumsum(count) - count - (np.cumsum(grams) - grams), grams)
    length = np.minimum(count, words)[text]
    value = np.zeros(len(text), np.uint64)
    for k in range(words):
        more = length > k
        value[more] = mix(value[more] + word[at[more] + k], k + 2)
    order = np.lexsort((value, text))
    value, text = value[order], text[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (text[1:] != text[:-1])
    return value[new], np.cumsum(np.bincount(text[new], minlength=n))


def _lists(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(values.view(np.int64)))


def _set_hash(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One number for each whole set of n-grams."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values, 9))])
    return mix(sums[ends] - sums[np.concatenate([[0], ends[:-1]]).astype(np.int64)], 10).view(np.int64)


def ngram_rows(docs: DataFrame, leads: int | None, words: int = WORDS) -> DataFrame:
    """``doc_id``, ``row`` (a number for the set), ``n`` (its size) and ``grams``: the ``leads``
    n-grams of the smallest hashes, or all of them."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        values, ends = word_ngrams(batch["text"], words)
        sizes, row = np.diff(ends, prepend=0), _set_hash(values, ends) if len(ends) else np.zeros(0, np.int64)
        if leads:
            rank = np.arange(len(values)) - np.repeat(ends - sizes, sizes)
            values, ends = values[rank < leads], np.cumsum(np.minimum(sizes, leads))
        return pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(row), pa.array(sizes), _lists(values, ends)],
                                          names=["doc_id", "row", "n", "grams"])

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), each, "doc_id long, row long, n long, grams array<long>", most=HASHED_BYTES)


def _sizes_allow(a: Column, b: Column, percent: int) -> Column:
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _least_shared(n: Column, percent: int) -> Column:
    """Leading n-grams that a row of ``n`` shares at least with any row it links to.

    Linked rows share ``percent`` of either. Of a sample of ``LEADS`` the share varies like
    draws without replacement; the sample that ends first counts, so the partner's size matters.
    """
    share = percent / 100

    def sampled(size: Column) -> Column:
        taken = F.least(size, F.lit(float(LEADS)))
        return share * taken - DEVIATIONS * F.sqrt(share * (1 - share) * taken * (1 - taken / size))

    size = n.cast("double")
    return F.greatest(F.lit(1), F.ceil(F.least(sampled(size), sampled(size / share)) - 1e-6))


def _pairs(left: DataFrame, right: DataFrame, condition: Column, percent: int) -> DataFrame:
    """Pairs of rows that share n-grams, and how many: a block of the product."""
    a = left.select("gram", *(F.col(c).alias(f"{c}_a") for c in left.columns if c != "gram"))
    b = right.select("gram", *(F.col(c).alias(f"{c}_b") for c in right.columns if c != "gram"))
    both = a.join(b, "gram").where(condition & _sizes_allow(F.col("n_a"), F.col("n_b"), percent))
    return both.groupBy("row_a", "row_b", "n_a", "n_b").agg(F.count("*").alias("shared"))


def ngram_links(docs: DataFrame, rows: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """Links ``a``, ``b`` between ``rows`` that connect all rows which alike pairs connect."""
    entries = rows.select("row", "n", F.explode("grams").alias("gram"))
    common = entries.groupBy("gram").agg(F.count("*").alias("held")).where("held > 1")
    shared = stored(entries.join(common, "gram"), "shared-ngrams")
    few, many = shared.where(F.col("held") <= FEW_ROWS), shared.where(F.col("held") > FEW_ROWS)
    # A row's leading n-grams that are in many rows, the rarest first: ``LEADS`` at most.
    full = stored(many.groupBy("row", "n").agg(F.sort_array(F.collect_list(F.struct("held", "gram"))).alias("common"))
                  .withColumn("full", F.size("common")), "common-ngrams")
    least = F.least(_least_shared(F.col("n_a"), percent), _least_shared(F.col("n_b"), percent))

    one = few.select("gram", "row", "n")
    rest = full.select("row", "full")
    counted = (_pairs(one, one, F.col("row_a") < F.col("row_b"), percent)
               .join(rest.toDF("row_a", "full_a"), "row_a", "left").join(rest.toDF("row_b", "full_b"), "row_b", "left")
               .where(F.col("shared") + F.least(F.coalesce("full_a", F.lit(0)), F.coalesce("full_b", F.lit(0))) >= least))

    # Rows that may link through such n-grams alone, with the rarest of these: of two rows that
    # share ``least`` of them, each has one of the shared ones among its first.
    first = F.slice("common", F.lit(1), (F.col("full") - _least_shared(F.col("n"), percent) + 1).cast("int"))
    heavy = (full.where(F.col("full") >= _least_shared(F.col("n"), percent))
             .select("row", "n", "full", F.explode(first.getField("gram")).alias("gram")))
    fullest = heavy.groupBy("gram").agg(F.max(F.struct("full", "n", "row")).alias("top")).select("gram", "top.row", "top.n")
    hubs = _pairs(heavy.select("gram", "row", "n"), fullest, F.col("row_a") != F.col("row_b"), percent)
    links = stored(alike(docs, rows, counted.select("row_a", "row_b").union(hubs.select("row_a", "row_b")), percent), "links")

    return links.union(family_links(docs, rows, heavy, components(links), percent))


def family_links(docs: DataFrame, rows: DataFrame, heavy: DataFrame, parts: DataFrame, percent: int) -> DataFrame:
    """Links between rows of different ``parts`` that meet in an n-gram of ``heavy``.

    Each family's largest part needs no comparison within itself, so its blocks meet only those
    of the other parts.
    """
    placed = stored(heavy.join(parts, F.col("row") == F.col("node"), "left")
                    .select("gram", "row", "n", F.coalesce("component", "row").alias("part")), "placed-ngrams")
    meeting = placed.groupBy("gram").agg(F.min("part").alias("b"), F.max("part").alias("last")).where("b < last").drop("last")
    families = components(placed.join(meeting, "gram").select(F.col("part").alias("a"), "b")).toDF("part", "family")
    members = stored(placed.select("row", "n", "part").distinct().join(families, "part"), "families")

    blocks = F.greatest(F.sum("n") / BLOCK_GRAMS, F.count("*") / BLOCK_ROWS).alias("blocks")
    dealt = (members.groupBy("family", "part").agg(blocks).groupBy("family")
             .agg(F.max(F.struct("blocks", "part")).alias("top"), F.sum("blocks").alias("all"))
             .select("family", F.col("top.part").alias("main"), F.ceil("top.blocks").alias("mains"),
                     F.greatest(F.ceil(F.col("all") - F.col("top.blocks")), F.lit(1)).alias("others")))
    own = F.col("part") == F.col("main")
    block = F.when(own, F.col("others") + F.pmod(F.xxhash64("row"), F.col("mains"))).otherwise(F.pmod(F.xxhash64("row"), F.col("others")))
    met = F.sequence(F.lit(0).cast("long"), F.col("others") - 1 + F.when(own, 0).otherwise(F.col("mains")))
    pairs = (members.drop("n").join(dealt, "family").select("row", "part", "family", block.alias("block"), F.explode(met).alias("other"))
             .select("row", "part", "family", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    sets = whole_sets(docs, rows, members.select("row"))
    return (pairs.join(sets, "row").groupBy("family", "low", "high")
            .applyInArrow(lambda table: block_links(table, percent), "a long, b long"))


def block_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between the rows of blocks ``low`` and ``high`` that lie in different parts.

    The product is summed over groups of columns. Of the links, those are returned that
    connect what all of them connect.
    """
    row, part, block, n = (table[c].to_numpy() for c in ("row", "part", "block", "n"))
    left, right = np.flatnonzero(block == table["low"][0].as_py()), np.flatnonzero(block == table["high"][0].as_py())
    _, column, held = np.unique(table["grams"].combine_chunks().flatten().to_numpy(), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(row)), n)
    several = held > 1
    owner, column = owner[several[column]], (np.cumsum(several) - 1)[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(several.sum()), COLUMNS):
        here = slice(*np.searchsorted(column, [first, first + COLUMNS]))
        entries = np.zeros((len(row), COLUMNS), np.float32)
        entries[owner[here], column[here] - first] = 1
        shared += entries[left] @ entries[right].T
    linked = np.zeros((len(row), len(row)), bool)
    linked[np.ix_(left, right)] = ((100 * shared >= percent * (n[left][:, None] + n[right] - shared))
                                   & (part[left][:, None] != part[right]))
    a, b = spanning_links(linked | linked.T)
    return pa.table({"a": row[a], "b": row[b]})


def spanning_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As few of the links of a symmetric matrix as connect the same rows."""
    new, a, b = np.ones(len(linked), bool), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for start in range(len(linked)):
        reached = [start] if new[start] else []
        new[start] = False
        while reached:
            at = reached.pop()
            near = np.flatnonzero(linked[at] & new)
            new[near] = False
            a.append(np.full(len(near), at))
            b.append(near)
            reached += near.tolist()
    return np.concatenate(a), np.concatenate(b)


def whole_sets(docs: DataFrame, rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``row``, ``n`` and all ``grams`` of the ``wanted`` rows."""
    some = rows.join(wanted, "row", "left_semi").select(F.col("first_id").alias("doc_id")).distinct()
    sets = ngram_rows(docs.join(some, "doc_id", "left_semi"), None)
    return stored(sets.groupBy("row").agg(F.first("n").alias("n"), F.first("grams").alias("grams")), "ngram-sets")


def alike(docs: DataFrame, rows: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose whole sets of n-grams are alike: the product's last blocks, which only pairs
    reach whose first one holds enough."""
    pairs = stored(pairs.select(F.least("row_a", "row_b").alias("a"), F.greatest("row_a", "row_b").alias("b")).distinct(), "pairs")
    leads = rows.select("row", "n", "grams")
    likely = (pairs.join(leads.toDF("a", "n_a", "grams_a"), "a").join(leads.toDF("b", "n_b", "grams_b"), "b")
              .where(F.size(F.array_intersect("grams_a", "grams_b"))
                     >= F.least(_least_shared(F.col("n_a"), percent), _least_shared(F.col("n_b"), percent))))
    pairs = stored(likely.select("a", "b"), "pairs")
    sets = whole_sets(docs, rows, pairs.select(F.col("a").alias("row")).union(pairs.select("b")))
    both = (pairs.join(sets.toDF("a", "n_a", "grams_a"), "a").join(sets.toDF("b", "n_b", "grams_b"), "b")
            .withColumn("both", F.size(F.array_intersect("grams_a", "grams_b"))))
    return both.where(100 * F.col("both") >= percent * (F.col("n_a") + F.col("n_b") - F.col("both"))).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = MIN_PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents link when the overlap of their sets of 5-word n-grams is at least ``percent``
    of the union; a component holds what links connect, and its id is its smallest ``doc_id``.
    A text without words links with nothing. Repeated rows each get their row, other columns
    are ignored, an empty table gives no rows. A null ``doc_id`` is kept and never names a
    component, unless all of its documents have none.
    """
    leads = stored(ngram_rows(docs, LEADS), "leading-ngrams")
    rows = stored(leads.where("n > 0 and doc_id is not null").groupBy("row", "n")
                  .agg(F.min("doc_id").alias("first_id"), F.first("grams").alias("grams")), "ngram-rows")
    parts = components(ngram_links(docs, rows))
    named = rows.join(parts, F.col("row") == F.col("node"), "left").select("row", "first_id", F.coalesce("component", "row").alias("part"))
    names = named.groupBy("part").agg(F.min("first_id").alias("component_id"))
    known = named.join(names, "part").select(F.col("row").alias("known"), F.col("component_id").alias("named"))
    return (leads.join(known, (F.col("row") == F.col("known")) & (F.col("n") > 0), "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("named", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
