"""Removing passages that occur again: overlapping windows of three lines, compared globally.

Every window of three consecutive lines is hashed. A window found in several places stays
where it is first, by document and position; the lines that its later occurrences cover go.
Within one text, an occurrence is a later one if it starts after the first one's lines.
A text of fewer lines is one window, so its later copies go too. Lines without visible
characters take no part: a window reaches over them, and they go with it.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WINDOW_LINES = 3

_VISIBLE = re.compile(r"\S", re.ASCII)


def line_windows(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``at`` and ``window`` (a 128-bit hash) of every window of lines."""
    lines = F.filter(F.split("text", "\n", -1), lambda line: line.rlike(r"\S"))
    hashed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.transform(lines, F.md5).alias("lines"))
    count = F.greatest(F.size("lines") - (WINDOW_LINES - 1), F.lit(1))
    windows = F.transform(F.sequence(F.lit(1), count), lambda i: F.unhex(F.md5(F.array_join(F.slice("lines", i, WINDOW_LINES), ""))))
    return hashed.where(F.size("lines") > 0).select("doc_id", "text_hash", F.posexplode(windows).alias("at", "window"))


def later_windows(docs: DataFrame) -> DataFrame:
    """Per document (``doc_id``, ``text_hash``) the places ``later`` of windows that occur earlier elsewhere."""
    windows = line_windows(docs)
    place = F.struct("doc_id", "text_hash", "at")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last")
    # In a text that repeats a line, windows overlap their own first occurrence; its lines stay.
    own = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash")) & (F.col("at") < F.col("first.at") + WINDOW_LINES)
    later = windows.join(first.drop("last"), "window").where((place > F.col("first")) & ~own)
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("later"))


def without_windows(text: str, later: list[int]) -> str:
    """``text`` without the lines that the windows starting at its visible lines ``later`` cover."""
    lines = text.split("\n")
    visible = [i for i, line in enumerate(lines) if _VISIBLE.search(line)]
    covered = {i for at in later for i in range(visible[at], visible[min(at + WINDOW_LINES, len(visible)) - 1] + 1)}
    kept = [line for i, line in enumerate(lines) if i not in covered]
    return "\n".join(kept) if len(visible) > sum(i in covered for i in visible) else ""


def _cleaned(text: Column, later: Column) -> Column:
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, places: pd.Series) -> pd.Series:
        return pd.Series([None if p is None else without_windows(t, p) for t, p in zip(texts, places, strict=True)], dtype=object)

    # Only texts that lose lines are handed to Python.
    return F.coalesce(cleaned(F.when(later.isNotNull(), text), later), text)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines of later occurrences of any window of three lines.

    All rows and columns stay, ``n_chars`` follows the text where there is one. A text that
    loses all visible lines becomes empty, as do later copies of a text of one or two; null
    texts and those without visible lines stay as they are. Rows that repeat both ``doc_id``
    and text count as one document and keep the same lines. A null ``doc_id`` comes before all
    others.
    """
    later = later_windows(docs).select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("later").alias("_later"))
    found = docs.join(later, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash")), "left")
    changed = {"text": _cleaned(F.col("text"), F.col("_later"))}
    out = found.withColumns(changed).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def unrepeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the text that is left of it, and its length in characters."""
    docs = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "text", F.length("text").cast("long").alias("n_chars"))
