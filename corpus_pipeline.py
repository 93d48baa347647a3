"""From raw documents to token ids, in stages.

Every stage takes all documents that the stage before it kept and is written
as Parquet before the next one reads it, so a lost executor or a later failure
never repeats finished stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from textloom.llm import byte_pairs, near_duplicates, quality_classifier, secrets, source_mixing
from textloom.llm.tables import Workspace, documents
from textloom.sources.tables import load_table


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out what the quality classifier rejects."""
    return quality_classifier.accepted(docs, load_table(spark, data_dir, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def safe_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts."""
    return secrets.redacted(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its weight."""
    return source_mixing.mixed(docs).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn every text into token ids, with digests of the ids and of the bytes they decode to."""
    return byte_pairs.digests(docs, byte_pairs.default_ranks(), keep_ids=True)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", safe_documents),
    ("source mixing", mixed_documents),
    ("token ids", encoded_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded corpus."""
    space = Workspace(spark, "corpus_pipeline")
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = space.keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
