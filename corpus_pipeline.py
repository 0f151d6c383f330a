"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame, which is written
as Parquet and is the next one's `docs`.  All but the last return the columns of
`docs`; the last adds the token ids of every text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import bpe, exact_dedup, jobs, mixing, simhash, toxicity
from tillroll.llm.storage import stored


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return toxicity.drop_toxic(docs, jobs.read(spark, folder, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's target weight asks."""
    return mixing.mixed(docs)


def with_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token ids, their number and the bytes they decode to."""
    ranks = bpe.read_ranks(spark, jobs.tokenizer(os.environ["TOKENIZER_DIR"], jobs.BYTE_RANKS))
    return bpe.round_trip(docs, ranks, keep=docs.columns)


STAGES = [
    ("toxicity", without_toxic),
    ("exact deduplication", without_exact_copies),
    ("near-duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("tokens", with_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in `folder`."""
    docs = jobs.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "pipeline-" + name.replace(" ", "-"))
    return docs
