"""Token ids in binary files with constant-time access by document key.

Documents are written in ascending key order, in files of bounded size. A file holds its
raw ids, in two bytes each if they fit, and an index: a minimal perfect hash takes a document's key to a
slot with a fingerprint of the key and the document's place. A manifest table with one row
per file says which keys and how many ids it holds.

Layout of a file, little-endian: magic, length of the header; header (JSON: the dtype,
length and first byte of each section); the sections one after the other.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_folder
from ..sources.tables import read_table
from . import perfect_hash
from .batches import map_text_stream
from .pieces import close_texts
from .tokens import text_coder, vocabulary_text

MAGIC = b"IDFILE01"
END_ID = 0

#: Ids in a file before a new one begins, unless one document has more.
FILE_IDS = 1 << 21

#: Ids that are handed on at once when a file is read, unless one document has more.
READ_IDS = 1 << 19

#: Files are read by at most so many tasks for each core.
READ_TASKS = 4

MANIFEST = "task int, part int, file string, first_id long, last_id long, n_docs long, n_ids long"


def first_of_each(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    """The first document of each key. Equal keys stand together."""
    return np.flatnonzero(known & np.concatenate([[True], (keys[1:] != keys[:-1]) | ~known[:-1]]))


def file_bytes(keys: np.ndarray, known: np.ndarray, ids: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The parts of one file. ``known`` tells which documents have a key."""
    first = first_of_each(keys, known)
    levels = perfect_hash.build(keys[first])
    slot = perfect_hash.slots(levels, keys[first])
    place, fingerprint = np.zeros(len(first), "<u4"), np.zeros(len(first), "<u2")
    place[slot] = first
    fingerprint[slot] = perfect_hash.mix(keys[first], 0) >> np.uint64(48)
    sections = {"keys": keys.astype("<i8"), "known": np.packbits(known), "ends": ends.astype("<u8"),
                "place": place, "fingerprint": fingerprint,
                "level_sizes": np.array([len(x) for x in levels], "<u8"),
                "levels": np.packbits(np.concatenate([*levels, np.zeros(0, bool)])),
                "ids": ids.astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")}
    header, at = {}, 0
    for name, array in sections.items():
        header[name] = [array.dtype.str, len(array), at]
        at += array.nbytes
    text = json.dumps(header).encode()
    return [MAGIC, len(text).to_bytes(4, "little"), text, *(a.tobytes() for a in sections.values())]


class IdFile:
    """Reads one file; sections are fetched when they are first needed."""

    def __init__(self, path: str):
        system, at = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(at)
        start = self.file.read_at(12, 0)
        if start[:8] != MAGIC:
            raise ValueError(f"not a file of token ids: {path}")
        size = int.from_bytes(start[8:], "little")
        self.header, self.body = json.loads(self.file.read_at(size, 12)), 12 + size

    def section(self, name: str, first: int = 0, length: int | None = None) -> np.ndarray:
        kind, size, at = self.header[name]
        width = np.dtype(kind).itemsize
        length = size - first if length is None else length
        return np.frombuffer(self.file.read_at(length * width, self.body + at + first * width), kind)

    def levels(self) -> list[np.ndarray]:
        sizes = self.section("level_sizes").astype(np.int64)
        bits = np.unpackbits(self.section("levels"), count=int(sizes.sum())).astype(bool)
        return np.split(bits, np.cumsum(sizes)[:-1]) if len(sizes) else []

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Where the first document of each of ``keys`` stands, by way of the index; all must be in the file."""
        slot = perfect_hash.slots(self.levels(), keys)
        if len(keys) and (slot.min() < 0 or (self.section("fingerprint")[slot] != perfect_hash.mix(keys, 0) >> np.uint64(48)).any()):
            raise ValueError("the index of this file of token ids is damaged")
        return self.section("place")[slot].astype(np.int64)

    def document(self, key: int) -> np.ndarray | None:
        """The ids of the first document with this key, or None: one slot, one place, one read of ids."""
        slot = int(perfect_hash.slots(self.levels(), np.array([key], np.int64))[0])
        if slot < 0 or self.section("fingerprint", slot, 1)[0] != perfect_hash.mix(np.array([key]), 0)[0] >> np.uint64(48):
            return None
        place = int(self.section("place", slot, 1)[0])
        if self.section("keys", place, 1)[0] != key:
            return None
        ends = self.section("ends", max(0, place - 1), 2 if place else 1).astype(np.int64)
        start = int(ends[0]) if place else 0
        return self.section("ids", start, int(ends[-1]) - start)


def write_ids(docs: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID) -> DataFrame:
    """Write the ids of every document below ``folder`` and return the manifest.

    ``docs`` has ``doc_id`` (an integer) and ``text``; other columns are ignored. A null or
    empty text is the end id alone. Documents without ``doc_id`` come first and can be read
    in order, not by key. Documents that share one stand together, ordered by their texts;
    access by key gives the first. An empty table gives an empty manifest.

    A task that runs again writes files of new names; only those in the manifest count.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        code, context = text_coder(vocabulary), TaskContext.get()
        task = context.partitionId() if context else 0
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        size = part = 0

        def written() -> pa.RecordBatch:
            keys = pa.concat_arrays([h[0] for h in held])
            known = keys.is_valid().to_numpy(zero_copy_only=False)
            numbers = keys.fill_null(0).to_numpy()
            ends = np.cumsum(np.concatenate([np.diff(h[2], prepend=0) for h in held]))
            name = f"ids-{task:06}-{part:04}-{uuid.uuid4().hex[:8]}.bin"
            with system.open_output_stream(f"{root}/{name}") as out:
                for chunk in file_bytes(numbers, known, np.concatenate([h[1] for h in held]), ends):
                    out.write(chunk)
            low, high = (numbers[known][[0, -1]].tolist() if known.any() else (None, None))
            return pa.RecordBatch.from_pylist(
                [{"task": task, "part": part, "file": f"{folder}/{name}", "first_id": low, "last_id": high,
                  "n_docs": len(ends), "n_ids": int(ends[-1])}],
                pa.schema([("task", pa.int32()), ("part", pa.int32()), ("file", pa.string()), ("first_id", pa.int64()),
                           ("last_id", pa.int64()), ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

        for batch in batches:
            ids, ends = close_texts(*code(batch["text"]), end_id)
            held.append((batch["doc_id"], ids, ends))
            size += len(ids)
            if size >= FILE_IDS:
                yield written()
                held, size, part = [], 0, part + 1
        if held:
            yield written()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    rows = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    map_text_stream(rows, run, MANIFEST).write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_ids(manifest: DataFrame) -> DataFrame:
    """Every document of the manifest's files, found by its key in their indexes: ``doc_id``, the ids of all documents before it
    (``start``) and its own ``ids`` as little-endian unsigned 32-bit integers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch["file"].to_pylist(), batch["base"].to_pylist(), strict=True):
                file = IdFile(path)
                ends = file.section("ends").astype(np.int64)
                known = np.unpackbits(file.section("known"), count=len(ends)).astype(bool)
                keys, place = file.section("keys"), np.arange(len(ends))
                first = first_of_each(keys, known)
                place[first] = file.places(keys[first])
                edges = np.concatenate([[0], 4 * ends])
                ids = file.section("ids").astype("<u4")
                stored = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
                for at in np.array_split(place, -(-len(ids) // READ_IDS)):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys, mask=~known).take(pa.array(at)), pa.array(base + edges[at] // 4), stored.take(pa.array(at)).cast(pa.binary()),
                    ], names=["doc_id", "start", "ids"])

    # One row per file: the running total over them is small however large the files are.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    files = manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base"))
    tasks = min(manifest.count(), READ_TASKS * manifest.sparkSession.sparkContext.defaultParallelism)
    return files.repartition(max(1, tasks), "file").mapInArrow(run, "doc_id long, start long, ids binary")


def find_document(manifest: DataFrame, doc_id: int) -> np.ndarray | None:
    """The ids of one document, or None: the manifest names the file, its index the place."""
    rows = manifest.where(F.lit(doc_id).between(F.col("first_id"), F.col("last_id"))).orderBy("task", "part")
    for row in rows.select("file").toLocalIterator():
        if (ids := IdFile(row.file).document(doc_id)) is not None:
            return ids
    return None


def stored_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document's token ids to files, read them back, and describe each document
    from what the files hold: its place among all ids, its length and checksum."""
    manifest = write_ids(read_table(spark, tables_dir, "documents"), run_folder(spark, "token-ids"), vocabulary_text())
    return read_ids(manifest).select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                                     F.crc32("ids").alias("ids_crc32"))
