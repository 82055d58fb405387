"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; ``sf_dir`` is the folder of
stored tables. ``run`` writes every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.language_id import identify, labelled_sample, train_models
from adpulse.llm.ngram_join import near_duplicates
from adpulse.llm.packing import pack_documents
from adpulse.llm.personal_data import mask_personal_data
from adpulse.llm.repeated_lines import drop_repeated_lines
from adpulse.llm.tokens import vocabulary_text
from adpulse.session import stored
from adpulse.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the labelled languages, which ``lang`` names from then on."""
    found = identify(docs, train_models(labelled_sample(docs))).where("not rejected")
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat elsewhere; those with nothing else go."""
    return drop_repeated_lines(docs).where("text <> ''")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates. Those without an id stay."""
    groups = near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data masked."""
    return mask_personal_data(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids, packed into training sequences."""
    return pack_documents(docs, vocabulary_text(), known_words=50_000)


STAGES = [
    ("language", known_language),
    ("repeated lines", unrepeated_passages),
    ("near duplicates", one_of_each_group),
    ("personal data", without_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
