"""Newline-delimited text files: writing captured lines per file and scanning them back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_line_files(lines: DataFrame, folder: str, file_col: str = "file_name", order_col: str = "line_no",
                     line_col: str = "line") -> None:
    """Write one text file per ``file_col`` value, its lines in ``order_col`` order.

    Each (file, line number) is written once. Lines of one file go to one task (a
    text file is written sequentially); files are spread over all tasks.
    """
    once = lines.select(file_col, order_col, line_col).dropDuplicates([file_col, order_col])
    (once.repartition(file_col).sortWithinPartitions(file_col, order_col)
     .select(F.col(file_col).alias("file"), F.col(line_col).alias("value"))
     .write.mode("errorifexists").partitionBy("file").option("lineSep", "\n").text(folder))


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files written by :func:`write_line_files`, with its file's name.

    A trailing carriage return is removed; blank lines are rows with empty text.
    """
    raw = spark.read.schema("value string, file string").option("lineSep", "\n").text(folder)
    return raw.select(F.col("file").alias("file_name"),
                      F.regexp_replace("value", "\r$", "").alias("line"))
