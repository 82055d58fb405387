"""Packing tokenised documents into training sequences of a fixed window.

Documents longer than the window are first cut into full windows. What is left of each
goes to the tightest open window it fits in, longest first (best-fit decreasing). A
segment tree over remaining capacities finds that window in a few steps.

Every task packs the documents that it reads, a bounded number of ids at a time: no
document is shuffled, and each group of ids leaves only its last windows partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .batches import map_text_stream
from .pieces import close_texts
from .tokens import KNOWN_WORDS, text_coder, vocabulary_text

WINDOW = 2048
END_ID = 1

#: Ids that are packed together. They and their pieces are what a task holds in memory.
GROUP_IDS = 1 << 21

#: Bits of a sequence number that count the sequences of one task.
_TASK_BITS = 40

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long"


class OpenWindows:
    """Open windows by remaining capacity: a segment tree whose nodes count the windows below."""

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.at: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, capacity: int, change: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, capacity: int, window: int) -> None:
        self.at[capacity].append(window)
        self._add(capacity, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """The open window with the least capacity of at least ``need``, with that capacity."""
        node = need + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: nothing larger below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node *= 2
            if not self.count[node]:
                node += 1
        capacity = node - self.leaves
        self._add(capacity, -1)
        return self.at[capacity].pop(), capacity


def best_fit(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the ids in each sequence. No piece exceeds ``window``."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    full = np.flatnonzero(lengths == window)
    sequence[full] = np.arange(len(full))
    filled = [window] * len(full)
    windows = OpenWindows(window)
    rest = np.flatnonzero(lengths < window)
    for i in rest[np.argsort(-lengths[rest], kind="stable")].tolist():
        need = int(lengths[i])
        at, capacity = windows.take(need) or (len(filled), window)
        if capacity == window:
            filled.append(0)
        sequence[i], offset[i] = at, filled[at]
        filled[at] += need
        if capacity > need:
            windows.put(capacity - need, at)
    return sequence, offset, np.array(filled, np.int64)


def _cut(ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut documents whose ids end at ``ends`` into windows and a rest: document, start and length."""
    lengths = np.diff(ends, prepend=0)
    pieces = -(-lengths // window)
    doc = np.repeat(np.arange(len(ends)), pieces)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
    return doc, start, np.minimum(window, lengths[doc] - start)


def pack_documents(docs: DataFrame, vocabulary: str, window: int = WINDOW, end_id: int = END_ID,
                   known_words: int = KNOWN_WORDS) -> DataFrame:
    """One row per piece of a document, with its ids and its place in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Each document is its
    text's ids and ``end_id``. A null or empty text is the end id alone, repeated rows are
    packed once each, a null ``doc_id`` is kept, an empty table gives no rows.

    ``ids`` holds little-endian unsigned 32-bit ids, ``start`` counts the document's ids
    before them. ``sequence_tokens`` is the length the sequence is padded to: the window,
    or its own length where that is a power of two. ``known_words`` bounds what a Python worker
    remembers, also for as long as it then serves other stages.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, context = text_coder(vocabulary, known_words), TaskContext.get()
        first = (context.partitionId() if context else 0) << _TASK_BITS
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            ids = np.concatenate([h[1] for h in held])
            ends = np.cumsum(np.concatenate([np.diff(h[2], prepend=0) for h in held]))
            keys = pa.concat_arrays([h[0] for h in held])
            doc, start, length = _cut(ends, window)
            sequence, offset, filled = best_fit(length, window)
            padded = np.where(filled & (filled - 1) == 0, filled, window)
            doc_start = np.concatenate([[0], ends[:-1]])
            edges = np.concatenate([[0], 4 * np.cumsum(length)]).astype(np.int32)  # pieces keep the order of ids
            yield pa.RecordBatch.from_arrays([
                keys.take(pa.array(doc)), pa.array(start),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(ids.astype("<u4"))]),
                pa.array((ends - doc_start)[doc]), pa.array(first + sequence), pa.array(offset), pa.array(padded[sequence]),
            ], names=["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens"])
            first += len(filled)

        for batch in batches:
            ids, ends = close_texts(*code(batch["text"]), end_id)
            held.append((batch["doc_id"], ids, ends))
            size += len(ids)
            if size >= GROUP_IDS:
                yield from packed()
                held, size = [], 0
        if held:
            yield from packed()

    return map_text_stream(docs.select(F.col("doc_id").cast("long"), "text"), run, PIECES)


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of ``documents`` packed into windows of 2,048 ids: each piece's place,
    length and checksum."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), vocabulary_text())
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "sequence_tokens")
