"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over DataFrames and the
job ``(spark, tables_dir) -> DataFrame`` that applies it to a whole stored table.
"""
