"""Links between similar rows: connected components, and counts of links within groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.rows import slices
from spantally.sources.storage import ensure_checkpoint_dir

#: Rows compared at once; larger groups are dealt into tiles, and each pair of tiles is a unit of work.
TILE = 1024


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each end of ``edges`` (a, b) can reach: id, component.

    Every round hangs the larger neighbours of an id below its smallest one, and
    then the smaller ones too, until each edge leads from an id to the smallest of its component.  The number of
    rounds grows with the logarithm of the longest chain.  Each round is written
    to the shared checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = small.union(least).distinct().checkpoint()
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            break
        before = state
    return edges.union(edges.select("b", "b").distinct()).toDF("id", "component")


def tiled(rows: DataFrame, members: DataFrame) -> DataFrame:
    """Deal ``rows`` (group, id, ...) into pairs of tiles (group, one, other) that hold each two rows of a group together.

    ``tile`` says which of the two a row belongs to.  ``members`` has the groups of all rows, from which they
    are counted.  Groups of one row are left out.
    """
    sizes = members.groupBy("group").count().where("count > 1")
    tiles = F.ceil(F.col("count") / TILE).cast("int")
    return (rows.join(sizes, "group").withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumns({"one": F.least("tile", "with").cast("int"), "other": F.greatest("tile", "with").cast("int")})
            .drop("count", "tiles", "with"))


def units(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Cut sorted batches where ``keys`` change."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
        changes = np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1
        if held and any(held[-1][k][-1] != batch[k][0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        start = 0
        for end in changes.tolist():
            yield pa.Table.from_batches([*held, batch.slice(start, end - start)])
            held, start = [], end
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def to_least(keys: np.ndarray, names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The least name of each distinct key, and an edge to it from every other name of that key."""
    order = np.lexsort((names, keys))
    keys, names = keys[order], names[order]
    first = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
    least = names[first][np.cumsum(first) - 1]
    other = names != least
    return keys[first], names[first], names[other], least[other]


def meetings(places: DataFrame, keys: list[str]) -> DataFrame:
    """Edges (a, b) that join all names sharing a value in one of the columns ``keys``: b is the least name.

    Each task first joins the names it holds, and sends on one name for each
    key, so frequent keys stay small.  The pairs travel once, packed by slices of the keys.
    """
    parts = slices(places.sparkSession)

    def packed(first: np.ndarray, second: np.ndarray) -> list[pa.Array]:
        part = (first.view(np.uint64) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        ends = np.searchsorted(part[order], np.arange(parts + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(ends), pa.array(v[order])) for v in (first, second)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def send(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            values = np.concatenate([table[k].to_numpy() for k in keys])
            key, name, a, b = to_least(values, np.tile(table["name"].to_numpy(), len(keys)))
            return pa.RecordBatch.from_arrays([pa.array(np.arange(parts)), *packed(key, name), *packed(a, b)],
                                              names=["part", "key", "name", "a", "b"])
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if len(held) == 50:
                yield send(held)
                held = []
        if held:
            yield send(held)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit in units(batches, ["part"]):
            key, name, a, b = (unit[c].combine_chunks().flatten().to_numpy() for c in ("key", "name", "a", "b"))
            _, _, more, least = to_least(key, name)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(a, more)), pa.array(np.append(b, least))], names=["a", "b"])

    return (places.select("name", *keys).mapInArrow(deal, "part long, key array<long>, name array<long>, a array<long>, b array<long>")
            .repartition("part").sortWithinPartitions("part").mapInArrow(meet, "a long, b long"))


def joined(linked: np.ndarray) -> np.ndarray:
    """The first row that each row reaches in a symmetric matrix of links."""
    label = np.arange(len(linked))
    while True:
        new = np.minimum(label, np.where(linked, label, len(label)).min(1))
        new = np.minimum(new, new[new])
        if (new == label).all():
            return label
        label = new


def links(rows: DataFrame, members: DataFrame, similar: Callable[[list], np.ndarray]) -> DataFrame:
    """Compare all rows (group, id, weight, value) of a group: id, n_links, reaches.

    ``members`` repeats the column ``group`` of ``rows`` without their values.
    ``similar`` gets the values of some rows and returns their matrix of links.
    ``n_links`` sums the weights of the rows linked to a row; a row comes back
    once for each pair of tiles it was in.  ``reaches`` is an id of its component.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, counts, firsts = [], [], []
        for unit in units(batches, ["group", "one", "other"]):
            order = np.argsort(unit["id"].to_numpy(), kind="stable")
            unit = unit.take(order)
            linked = similar(unit["value"].to_pylist())
            np.fill_diagonal(linked, False)
            if unit["one"][0] != unit["other"][0]:
                tile = unit["tile"].to_numpy()
                linked &= tile[:, None] != tile
            some = np.flatnonzero(linked.any(1))
            if len(some):
                found = unit["id"].to_numpy()
                ids.append(found[some])
                counts.append((linked @ unit["weight"].to_numpy())[some])
                firsts.append(found[joined(linked)[some]])
            if len(ids) > 1000:
                yield pa.RecordBatch.from_pydict({"id": np.concatenate(ids), "n_links": np.concatenate(counts), "reaches": np.concatenate(firsts)})
                ids, counts, firsts = [], [], []
        if ids:
            yield pa.RecordBatch.from_pydict({"id": np.concatenate(ids), "n_links": np.concatenate(counts), "reaches": np.concatenate(firsts)})

    return (tiled(rows, members).select("group", "one", "other", "tile", "id", "weight", "value")
            .repartition("group", "one", "other").sortWithinPartitions("group", "one", "other")
            .mapInArrow(compare, "id long, n_links long, reaches long"))
