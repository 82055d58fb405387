"""Feeding texts to Arrow functions in batches of bounded size."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

#: Bytes of text that one call of a batch function gets, unless a single text is longer.
BATCH_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with at most ``most`` bytes in ``column``, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        base = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, base + most, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def release_memory() -> None:
    """Give freed memory back to the system: a worker lives on after its task and serves other operators."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def map_text_stream(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                    schema: str, column: str = "text", most: int = BATCH_BYTES) -> DataFrame:
    """``df`` mapped by ``run``, which gets each task's record batches, of bounded text size, in order.

    Spark itself bounds the batches that it hands over by
    ``spark.sql.execution.arrow.maxBytesPerBatch``.
    """
    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in run(part for batch in batches for part in slices(batch, column, most)):
            yield out
            del out
            pa.default_memory_pool().release_unused()
        release_memory()

    return df.mapInArrow(mapped, schema)


def map_texts(df: DataFrame, each: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str,
              column: str = "text", most: int = BATCH_BYTES) -> DataFrame:
    """``df`` mapped by ``each``, one record batch of bounded text size at a time."""
    return map_text_stream(df, lambda batches: map(each, batches), schema, column, most)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all ``texts`` in a row, and each text's first byte there (one more at the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[starts[0]:starts[-1]], starts - starts[0]
