"""Exact copies of documents: group by a 128-bit content hash, compare the bytes, keep the smallest id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantally.llm.rows import id_of, original_id, text_of


def one_spaced(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def exact_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when :func:`one_spaced` makes them byte for byte the same.
    Rows are grouped by ``content_hash`` and, inside a hash, by the text itself,
    so texts whose hashes collide stay apart.  The copies within a task are
    merged before the shuffle, however many there are.  A null text is empty, and a null doc_id is the
    smallest id.  Rows that share their text and their doc_id are one document:
    all of them are kept or none.
    """
    rows = (docs.select(id_of().alias("id"), one_spaced(text_of()).alias("text"))
            .withColumn("hash", content_hash(F.col("text")).cast("binary")))
    groups = (rows.groupBy("hash", "text").agg(F.min("id").alias("keep"), F.count("*").alias("group_size"))
              .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep", "group_size"))
    return (rows.select("id", "hash", F.sha2("text", 256).alias("text_sha256"))
            .join(groups, ["hash", "text_sha256"])
            .select(original_id("id").alias("doc_id"), original_id("keep").alias("keep_id"), "group_size",
                    (F.col("id") == F.col("keep")).alias("kept"), "text_sha256"))


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    first = exact_copies(docs).where("kept").select(id_of().alias("keep"), "text_sha256").distinct()
    rows = docs.select(F.struct("*").alias("row"), id_of().alias("keep"),
                       F.sha2(one_spaced(text_of()), 256).alias("text_sha256"))
    return rows.join(first, ["keep", "text_sha256"], "left_semi").select("row.*")
