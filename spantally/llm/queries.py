"""The operators of this package applied to the stored tables ``documents``, ``labels`` and ``embeddings``.

Every function takes a session and the folder of the tables and returns one row
for each document, piece or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.llm.bpe_chunks import encode_decode
from spantally.llm.exact_copies import exact_copies
from spantally.llm.language_model import score_texts
from spantally.llm.long_repeats import without_repeats
from spantally.llm.near_copies import near_copies
from spantally.llm.near_vectors import near_vectors
from spantally.llm.packing import pack
from spantally.llm.passage_copies import repeated_passages
from spantally.llm.resharding import reshard
from spantally.llm.rows import documents
from spantally.llm.token_counts import token_counts as count_tokens
from spantally.llm.tokens import tokenizer_path
from spantally.llm.toxicity import fit, held_out, toxicity
from spantally.sources.storage import fresh_dir

SHARDS = 8


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text and decode it again; digests of the ids and of the decoded text."""
    return encode_decode(documents(spark, data_dir), tokenizer_path())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(documents(spark, data_dir), tokenizer_path())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document with its offending sentences; every fifth document is held out from learning."""
    docs = documents(spark, data_dir)
    scored = toxicity(docs, fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def long_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return without_repeats(documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place for every document in as few sequences of 1024 tokens as can be."""
    return pack(documents(spark, data_dir), tokenizer_path())


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document the one that stays of its exact copies."""
    return exact_copies(documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of documents whose five-word sequences agree to 80 % or more."""
    return near_copies(documents(spark, data_dir))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of embeddings with a cosine of 0.9 or more."""
    return near_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def repeated_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of every document that a document with a smaller id holds too."""
    return repeated_passages(documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Even out documents that were sharded by source: shards of nearly equal bytes, moving as few as can be."""
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(SHARDS))
    placed = reshard(documents(spark, data_dir), by_source, [1.0] * SHARDS, fresh_dir(spark, "shards"))
    return placed.select("row.doc_id", "size", F.crc32(F.coalesce("row.text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"),
                         F.col("shard").cast("int"), F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"), "previous_shard")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every text by an attention model and by word frequencies; every fifth document is held out from learning."""
    fifth = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    scores = score_texts(documents(spark, data_dir), ~fifth, tokenizer_path())
    return scores.select("doc_id", fifth.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
