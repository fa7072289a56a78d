"""A corpus from raw documents to training tokens.

Each stage takes what the one before it kept: poor documents go, then exact
copies, then near copies; the sources are mixed to their target weights, and
the mix is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sediment.llm import document_quality, exact_copies, mixing, near_copies, tokens
from sediment.llm.common import documents, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    return document_quality.drop_poor(docs, folder)


def keep_first_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_copies.mark_exact_copies(docs).where("kept").select(docs.columns)


def keep_one_of_alike(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document of the mix, and the text they decode to."""
    return tokens.encode_documents(docs, tokens.tokenizer_file()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_first_copies),
    ("near dedup", keep_one_of_alike),
    ("mixing", mix),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each to the stored result of the one before."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
