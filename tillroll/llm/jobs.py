"""Ready-to-run jobs: each takes (spark, folder) and returns a DataFrame.

`folder` holds the tables `documents`, `embeddings`, `pages` and `labels` as
`<table>.parquet`; tokenizer files lie in the folder TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    alignment, bpe, byte_level, embeddings, exact_dedup, mixing, packing, pii, repeats, simhash, token_counts, toxicity, warc, whitening,
)
from tillroll.llm.storage import run_dir

BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The table `folder`/`table`.parquet."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def tokenizer(folder: str, name: str) -> str:
    """The address of a tokenizer file in a local folder."""
    return "file://" + os.path.join(os.path.abspath(folder), name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of several equal texts stays, for every document."""
    found = exact_dedup.exact_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of each document so that sources reach their target weights."""
    return mixing.mix(read(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken", "copies")


def near_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    ranks = bpe.read_ranks(spark, tokenizer(os.environ["TOKENIZER_DIR"], BYTE_RANKS))
    return bpe.round_trip(read(spark, folder, "documents"), ranks, keep=["doc_id"], digests=True)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2,048 tokens."""
    words = token_counts.read_tokenizer(spark, tokenizer(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))
    counts = token_counts.count_tokens(read(spark, folder, "documents"), words, keep=["doc_id"])
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    out = toxicity.held_out(F.col("doc_id"))
    model = toxicity.fit(docs, labels.where(~out))
    scores = toxicity.score(docs, model, keep=["doc_id"])
    return scores.select(
        "doc_id", out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        F.size("spans").cast("long").alias("toxic_words"), "spans",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those in repeated passages, and a digest of the rest."""
    found = repeats.without_repeats(read(spark, folder, "documents"), keep=["doc_id"], digests=True)
    return found.withColumnRenamed("kept", "kept_sha256")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return embeddings.near_duplicates(read(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The capture index of all pages, read back from the archives they were written to."""
    index = warc.archive_pages(read(spark, folder, "pages"), run_dir(spark, "archives"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured", "archive", "offset")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = read(spark, folder, "documents")
    found = pii.find(docs, pii.fit(docs), keep=["doc_id"])
    fixed = F.filter("spans", lambda s: s.fixed)

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def count(kind: str):
        return F.size(F.filter(fixed, lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(joined(fixed), 256).alias("base_sha256"), joined("spans").alias("spans"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1,024 tokens."""
    tokens = byte_level.byte_level_tokens(token_counts.read_tokenizer(spark, tokenizer(os.environ["TOKENIZER_DIR"], BYTE_TOKENIZER)))
    return packing.pack(read(spark, folder, "documents"), tokens, keep=["doc_id"], digests=True)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per embedding and leading principal component, with the whitened coordinate."""
    white = whitening.whiten(read(spark, folder, "embeddings"), keep=["vec_id"])
    return white.select("*", F.posexplode("whitened").alias("place", "coordinate")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        F.col("coordinate").alias("whitened"), F.get("explained", "place").alias("explained"), "identity_error",
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    files = os.environ["TOKENIZER_DIR"]
    tokens = byte_level.byte_level_tokens(token_counts.read_tokenizer(spark, tokenizer(files, BYTE_TOKENIZER)))
    pieces = alignment.read_pieces(spark, tokenizer(files, PIECE_MODEL))
    return alignment.align(read(spark, folder, "documents"), tokens, pieces, keep=["doc_id"], digests=True)
