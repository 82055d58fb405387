"""Removing long strings that occur more than once anywhere in a corpus, byte by byte.

Like prefix doubling, this ranks positions by the string that follows, with longer strings in each
round, and only positions whose string still occurs elsewhere go on. A rank is a fingerprint, and
Spark brings equal ones together. Three things keep the number of rows far below that of bytes:

1. Positions are sampled. Every string of the full length has an anchor: of the short strings in it,
   the one with the smallest fingerprint. Equal strings have equal anchors at the same distance, so
   neighbouring positions that share an anchor are one row, ranked by the anchor's short string.
2. What is left is ranked by the pair of that string and the whole stretch that the row's strings
   cover. Stretches that occur again are repeated as a whole and need one representative.
3. Stretches that share an anchor but differ are compared at every position, at the full length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from ..sources.tables import read_table
from .batches import map_texts, text_bytes
from .perfect_hash import mix

LENGTH = 200
ANCHOR = 32

#: Differing stretches around one anchor that are compared within a task. Larger groups are spread by string.
GROUP_STRETCHES = 1 << 14

#: Bytes of text that are fingerprinted at once: each takes some hundred bytes meanwhile.
HASHED_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_PLACE = np.uint64(0xFFFFFFFF)
_STRETCH = ("doc", "body", "start", "size")


@lru_cache(maxsize=4)
def _powers(base: int, bits: int) -> np.ndarray:
    out = np.full(1 << bits, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Fingerprints:
    """Fingerprints of any substrings of ``data``: polynomials, read off running sums."""

    def __init__(self, data: np.ndarray):
        bits = max(10, len(data).bit_length())
        self.shift = _powers(pow(_BASE, -1, 1 << 64), bits)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, bits)[:len(data)], out=self.sums[1:])

    def between(self, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[begin]) * self.shift[begin], 1)

    def all_of(self, length: int) -> np.ndarray:
        """Those of the strings of ``length`` bytes at every place where one fits."""
        n = max(0, len(self.sums) - length)
        return self.between(slice(0, n), slice(length, length + n))


def _smallest(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest of each ``window`` consecutive values."""
    n = len(values) - window + 1
    rows = np.concatenate([values, np.full(-len(values) % window, np.iinfo(np.uint64).max, np.uint64)]).reshape(-1, window)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[window - 1:window - 1 + n])


def stretches(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Neighbouring strings of ``length`` bytes with one anchor: the text, where the first of them
    starts in it, how many there are, and the fingerprints of the anchor and of the whole stretch."""
    data, edges = text_bytes(texts)
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.int64),) * 2
    prints = Fingerprints(data)
    short = prints.all_of(ANCHOR)
    # The fingerprint's upper half with the place below it: of equal ones, the first wins.
    anchor = _smallest((short & ~_PLACE) | np.arange(len(short), dtype=np.uint64), length - ANCHOR + 1) & _PLACE
    text = np.repeat(np.arange(len(edges) - 1), np.diff(edges))[:len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= edges[1:][text])
    anchor, text = anchor[inside].astype(np.int64), text[inside]
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])[:len(inside)])
    start, anchor, text = inside[new], anchor[new], text[new]
    size = np.diff(new, append=len(inside))
    whole = mix(prints.between(start, start + size - 1 + length) + ((anchor - start) * (1 << 20) + size).astype(np.uint64), 2)
    return text, start - edges[text], size, short[anchor].view(np.int64), whole.view(np.int64)


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed texts, which take less room in shuffles."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        pack = zstandard.ZstdCompressor(level=1).compress
        texts = batch["text"].cast(pa.binary()).to_pylist()
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(map(pack, texts), pa.binary())], names=["doc_id", "doc", "body", "packed"])

    return map_texts(docs.select("doc_id", "doc", "body", "text"), each, "doc_id long, doc long, body long, packed binary")


def _repeated_stretches(docs: DataFrame, length: int) -> DataFrame:
    """Where strings stand that occur again: ``doc``, ``body``, the ``start`` of the first and their number ``size``."""
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, start, size, anchor, whole = stretches(batch["text"], length)
        own = [batch[c].take(pa.array(text)) for c in ("doc", "body")]
        return pa.RecordBatch.from_arrays([*own, *map(pa.array, (start, size, anchor, whole))], names=[*_STRETCH, "anchor", "whole"])

    found = map_texts(docs.select("doc", "body", "text"), each, "doc long, body long, start long, size long, anchor long, whole long", most=HASHED_BYTES)
    again = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(found.join(again, "anchor", "left_semi"), "shared-anchors")
    kinds = stored(shared.groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.min(F.struct(*_STRETCH)).alias("place")), "stretches")
    copied = shared.join(kinds.where("copies > 1"), ["anchor", "whole"], "left_semi").select(*_STRETCH)
    groups = stored(kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1"), "anchors")
    differing = kinds.join(groups, "anchor").select("anchor", "copies", "kinds", "place.*")

    small = _bytes_of(docs, differing.where(F.col("kinds") <= GROUP_STRETCHES), length)
    parts = copied.union(small.groupBy("anchor").applyInArrow(lambda table: _compared(table, length), "doc long, body long, start long, size long"))
    if groups.where(F.col("kinds") > GROUP_STRETCHES).isEmpty():
        return parts
    strings = stored(_single_strings(_bytes_of(docs, differing.where(F.col("kinds") > GROUP_STRETCHES), length), length), "strings")
    twice = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1")
    return parts.union(strings.join(twice, ["anchor", "string"], "left_semi").select("doc", "body", "start", F.lit(1).cast("long")))


def _bytes_of(docs: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """``wanted`` stretches with their ``bytes``, cut from the documents."""
    places = wanted.groupBy("doc", "body").agg(F.collect_list(F.struct("anchor", "copies", "start", "size")).alias("places"))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        unpack, rows = zstandard.ZstdDecompressor().decompress, []
        for doc, body, packed, own in zip(*(batch[c].to_pylist() for c in ("doc", "body", "packed", "places")), strict=True):
            text = unpack(packed)
            rows += [(doc, body, p["start"], p["anchor"], p["copies"], text[p["start"]:p["start"] + p["size"] - 1 + length]) for p in own]
        kinds = [pa.int64()] * 5 + [pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          names=["doc", "body", "start", "anchor", "copies", "bytes"])

    joined = _packed(docs).join(places, ["doc", "body"]).select("doc", "body", "packed", "places")
    return map_texts(joined, each, "doc long, body long, start long, anchor long, copies long, bytes binary", "packed", HASHED_BYTES)


def _strings(table: pa.Table | pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All strings of ``length`` in the table's ``bytes``: their row, place in it and fingerprint."""
    data = table["bytes"].to_pylist()
    edges = np.cumsum([0, *map(len, data)])
    prints = Fingerprints(np.frombuffer(b"".join(data), np.uint8)).all_of(length)
    row = np.repeat(np.arange(len(data)), np.diff(edges))[:len(prints)]
    at = np.flatnonzero(np.arange(len(prints)) + length <= edges[1:][row])
    return row[at], at - edges[row[at]], prints[at].view(np.int64)


def _compared(table: pa.Table, length: int) -> pa.Table:
    """The strings that several of the table's stretches hold, as stretches. Those with copies are known to be repeated."""
    row, at, prints = _strings(table, length)
    _, kind, times = np.unique(prints, return_inverse=True, return_counts=True)
    again = (times[kind] > 1) & (table["copies"].to_numpy()[row] == 1)
    row, at = row[again], at[again]
    new = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (at[1:] != at[:-1] + 1)])[:len(row)])
    own = table.select(["doc", "body", "start"]).take(pa.array(row[new]))
    return pa.table({"doc": own["doc"], "body": own["body"], "start": own["start"].to_numpy() + at[new], "size": np.diff(new, append=len(row))})


def _single_strings(found: DataFrame, length: int) -> DataFrame:
    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, at, prints = _strings(batch, length)
        doc, body, start, anchor = (batch[c].to_numpy()[row] for c in ("doc", "body", "start", "anchor"))
        return pa.RecordBatch.from_arrays(list(map(pa.array, (doc, body, start + at, anchor, prints))), names=["doc", "body", "start", "anchor", "string"])

    return map_texts(found, each, "doc long, body long, start long, anchor long, string long", "bytes", HASHED_BYTES)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """``text`` without the bytes that ``spans`` (start, end) cover, and how many stretches of bytes went."""
    kept, at, cuts = [], 0, 0
    for start, end in sorted(spans):
        if start > at or not cuts:
            kept.append(text[at:start])
            cuts += 1
        at = max(at, end)
    return b"".join([*kept, text[at:]]), cuts


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id`` and the bytes ``kept`` of each text when every byte goes that a string of ``length``
    bytes covers which starts anywhere else too; with ``n_bytes``, ``n_removed`` and ``n_spans``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. All occurrences go, the first
    included, and overlapping ones within a text count. Strings never cross texts. A cut may fall
    inside a character, so ``kept`` is binary. A null text counts as empty; shorter texts than
    ``length`` stay whole. Repeated rows are copies of each other, a null ``doc_id`` is kept, an empty
    table gives no rows. ``length`` is greater than 32.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    known = texts.select("doc_id", F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("body"), "text")
    spans = _repeated_stretches(known, length).groupBy("doc", "body").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def each(batch: pa.RecordBatch) -> pa.RecordBatch:
        unpack, rows = zstandard.ZstdDecompressor().decompress, []
        for packed, own in zip(batch["packed"].to_pylist(), batch["spans"].to_pylist(), strict=True):
            text = unpack(packed)
            kept, cuts = without_spans(text, [(s["start"], s["start"] + s["size"] - 1 + length) for s in own or ()])
            rows.append((len(text), len(text) - len(kept), cuts, kept))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))],
                                          names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    joined = _packed(known).join(spans, ["doc", "body"], "left").select("doc_id", "packed", "spans")
    return map_texts(joined, each, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", "packed")


def unrepeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document, as a checksum, and how much went."""
    left = drop_repeated_strings(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
