"""Near copies of documents: a Jaccard join on word n-grams by MinHash banding.

A document's signature has a label in each tree, a row of minimum hashes.
Documents meet in a tree if their labels agree in a prefix.  Its length is the same for all: the
longest at which pairs at the similarity threshold meet with the target recall.  Documents that meet in any tree form
blocks, and within blocks the exact similarity of the n-gram sets decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.bytehash import FACTOR, WHOLE, Substrings, mixed
from spantally.llm.links import components, links
from spantally.llm.rows import id_of, original_id, text_of
from spantally.sources.storage import ensure_checkpoint_dir

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def ngrams(text: str, words: int) -> np.ndarray:
    """Sorted distinct hashes of each ``words`` successive words; a shorter text is one n-gram, one without words has none."""
    data = np.frombuffer(text.encode(), np.uint8)
    border = np.flatnonzero(np.diff(np.concatenate([[True], SPACES[data], [True]]).astype(np.int8)))
    word = Substrings(data).hashes(border[::2], border[1::2])
    if not len(word):
        return word
    size = min(words, len(word))
    total = np.zeros(len(word) - size + 1, np.uint64)
    for i in range(size):
        total = total * np.uint64(FACTOR) + word[i:len(word) - size + 1 + i]
    return np.unique(mixed(total))


def prefix_length(longest: int, trees: int, threshold: float, recall: float) -> int:
    """Shorten the matched prefix until a pair at ``threshold`` meets in some tree with probability ``recall``."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


def tree_keys(grams: np.ndarray, trees: int, length: int) -> np.ndarray:
    """One key for each tree: the tree and the first ``length`` minimum hashes of its label."""
    odd = np.random.default_rng(11).integers(0, 2**63, trees * length, np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(len(odd), WHOLE - 1, np.uint64)
    for start in range(0, len(grams), 4096):
        part = grams[start:start + 4096, None] * odd
        least = np.minimum(least, part.min(0))
    keys = np.arange(1, trees + 1, dtype=np.uint64)
    for column in least.reshape(trees, length).T:
        keys = mixed(keys * np.uint64(FACTOR) + column)
    return keys


def jaccard(threshold: float):
    """Links between n-gram sets, given as bytes, whose exact Jaccard similarity is ``threshold`` or more."""
    def similar(values: list[bytes]) -> np.ndarray:
        sets = [np.frombuffer(v, np.uint64) for v in values]
        sizes = np.array([len(s) for s in sets])
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count[column] > 1
        row, column = np.repeat(np.arange(len(sets)), sizes)[shared], (np.cumsum(count > 1) - 1)[column[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        columns = int(column[-1]) + 1 if len(column) else 0
        width = min(columns, 4096)
        for start in range(0, columns, width or 1):
            a, b = np.searchsorted(column, [start, start + width])
            holds = np.zeros((len(sets), width), np.float32)
            holds[row[a:b], column[a:b] - start] = 1
            both += holds @ holds.T
        return both >= threshold * (sizes[:, None] + sizes - both.astype(float)) - 1e-9
    return similar


def near_copies(docs: DataFrame, words: int = 5, threshold: float = 0.8, trees: int = 20, recall: float = 0.999) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id, n_links, kept.

    ``n_links`` counts the other documents whose sets of ``words``-word n-grams
    have a Jaccard similarity of ``threshold`` or more; ``class_id`` is the
    smallest doc_id reachable by links and ``kept`` marks that document.  Documents with equal
    sets are compared once for all.  Words are what white space separates.
    Texts without words (null, empty, blank) link with nothing.  A null doc_id
    is the smallest id; rows that share a doc_id are in one class.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    length = prefix_length(8, trees, threshold, recall)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngrams(t, words) for t in batch["text"].to_pylist()]
            names = [np.array([s.sum(), mixed(s).sum(), len(s)], np.uint64).tobytes() if len(s) else None for s in sets]
            keys = [tree_keys(s, trees, length).view(np.int64) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(names, pa.binary()), pa.array(keys, pa.list_(pa.int64()))], names=["id", "name", "keys"])

    texts = docs.select(id_of().alias("id"), text_of().alias("text"))
    signed = texts.mapInArrow(sign, "id long, name binary, keys array<long>").checkpoint()
    distinct = (signed.where("name IS NOT NULL").groupBy("name")
                .agg(F.min(F.struct("id", "keys")).alias("first"), F.count("*").alias("weight"))
                .select("name", "first.*", "weight"))
    places = distinct.select("id", F.explode("keys").alias("key"))
    leaders = places.groupBy("key").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1").select("key", "b")
    blocks = components(places.join(leaders, "key").select(F.col("id").alias("a"), "b"))

    @F.udf("binary", useArrow=True)
    def grams(text: str) -> bytes:
        return ngrams(text, words).tobytes()

    members = blocks.withColumnRenamed("component", "group").join(distinct.select("id", "name", "weight"), "id")
    # Rows that share a doc_id may differ in text; each set is compared under the id that names it.
    sets = (texts.join(members.select("id", "group", "weight"), "id").select("id", "group", "weight", grams("text").alias("value")).distinct())
    found = links(sets, members, jaccard(threshold)).checkpoint()
    parts = components(found.select(F.col("id").alias("a"), F.col("reaches").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = (distinct.select("name", "id", "weight").join(parts, "id", "left").join(counts, "id", "left")
               .select("name", F.coalesce("component", "id").alias("class"),
                       (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    known = signed.where("name IS NOT NULL").join(classes, "name").select("id", "class", "n_links")
    alone = signed.where("name IS NULL").select("id", F.col("id"), F.lit(0).cast("long"))
    return known.union(alone).select(original_id("id").alias("doc_id"), original_id("class").alias("class_id"), "n_links",
                                     (F.col("id") == F.col("class")).alias("kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`near_copies` keeps, one document of each class, with all their columns."""
    kept = near_copies(docs).where("kept").select(id_of().alias("id")).distinct()
    return docs.select(F.struct("*").alias("row"), id_of().alias("id")).join(kept, "id", "left_semi").select("row.*")
