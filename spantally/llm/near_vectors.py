"""Near-duplicate vectors by cross-polytope hashing.

A table rotates the unit vectors at random (sign flips and fast Hadamard
transforms) and names the axis nearest to each vector; two such names make a
bucket.  Vectors near a border also enter the buckets of their second nearest
axes.  Within buckets the cosine is checked in double precision, and the links
found there join vectors into components.  All links of a vector lie in its
component, where they are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.links import components, links
from spantally.llm.rows import id_of, original_id
from spantally.sources.storage import ensure_checkpoint_dir


def hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row; the row length is a power of two."""
    size = 1
    while size < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, size)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
        size *= 2
    return x


def buckets(vectors: np.ndarray, tables: int, seed: int = 7) -> np.ndarray:
    """Three bucket keys for each vector (row) and table: both nearest axes, and either one replaced by the second nearest."""
    size = 1 << max(1, vectors.shape[1] - 1).bit_length()
    padded = np.zeros((len(vectors), size))
    padded[:, :vectors.shape[1]] = vectors
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 2, 3, size))
    keys = []
    for table, both in enumerate(signs):
        axes = []
        for flips in both:
            x = padded
            for flip in flips:
                x = hadamard(x * flip)
            best = np.argsort(-np.abs(x), axis=1)[:, :2]
            axes.append(2 * best + (np.take_along_axis(x, best, 1) < 0))
        (a, a2), (b, b2) = (n.T for n in axes)
        keys += [(table * 2 * size + p) * 2 * size + q for p, q in ((a, b), (a2, b), (a, b2))]
    return np.stack(keys, axis=1)


def alike(threshold: float):
    def similar(values: list[list[float]]) -> np.ndarray:
        x = np.array(values, float)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        return x @ x.T >= threshold
    return similar


def near_vectors(table: DataFrame, threshold: float = 0.9, tables: int = 8) -> DataFrame:
    """One row per row of ``table`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    ``n_links`` counts the other vectors with a cosine of ``threshold`` or more,
    ``component_id`` is the smallest vec_id reachable by links.  Vectors that
    are null, empty, zero or hold null or non-finite components link with
    nothing.  Equal vectors are compared once for all.  A null vec_id is the smallest id; vectors
    of different length never link.
    """
    ensure_checkpoint_dir(table.sparkSession)
    rows = table.select(id_of("vec_id").alias("vec"), F.col("embedding").cast("array<double>").alias("value"))
    usable = (F.exists("value", lambda v: v != 0)
              & F.forall("value", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    rows = rows.withColumn("value", F.when(usable, F.col("value")))
    distinct = (rows.where("value IS NOT NULL").groupBy("value")
                .agg(F.min("vec").alias("id"), F.count("*").alias("weight")).checkpoint())

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size in np.unique(batch["size"].to_numpy()).tolist():
                part = batch.filter(pc.equal(batch["size"], size))
                x = np.array(part["value"].to_pylist())
                keys = buckets(x / np.linalg.norm(x, axis=1, keepdims=True), tables)
                yield pa.RecordBatch.from_arrays([part["id"], pa.array((keys * 65536 + size).tolist(), pa.list_(pa.int64()))], names=["id", "keys"])

    keys = distinct.select("id", "value", F.size("value").alias("size")).mapInArrow(keyed, "id long, keys array<long>")
    met = keys.select("id", F.explode("keys").alias("group"))
    found = links(met.join(distinct, "id"), met, alike(threshold)).select(F.col("id").alias("a"), F.col("reaches").alias("b"))
    parts = components(found)
    inside = parts.withColumnRenamed("component", "group")
    counts = links(inside.join(distinct, "id"), inside, alike(threshold)).groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = (distinct.join(parts, "id", "left").join(counts, "id", "left")
               .select("value", F.coalesce("component", "id").alias("component"),
                       (F.coalesce("n_links", F.lit(0)) + F.col("weight") - 1).alias("n_links")))
    known = rows.where("value IS NOT NULL").join(classes, "value").select("vec", "n_links", "component")
    alone = rows.where("value IS NULL").select("vec", F.lit(0).cast("long"), F.col("vec"))
    return known.union(alone).select(original_id("vec").alias("vec_id"), "n_links", original_id("component").alias("component_id"),
                                     (F.col("vec") == F.col("component")).alias("kept"))
