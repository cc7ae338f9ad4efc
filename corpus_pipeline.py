"""A training corpus from raw documents, stage by stage.

Each stage takes ``(spark, docs, folder)`` and returns a table that is written
before the next one reads it.  All but the last return documents with their
columns as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterline.llm import exact_duplicates, mixture, near_duplicates, packing, tables, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out toxic documents."""
    return toxicity.drop_toxic(spark, docs, folder)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with the same text."""
    return exact_duplicates.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents with similar texts."""
    return near_duplicates.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for."""
    return mixture.take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the mix and pack it, with its token ids, into training sequences."""
    return packing.pack_documents(docs, packing.default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.stage(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
