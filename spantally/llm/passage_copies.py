"""Passages that repeat across documents, by the least hashes of overlapping windows and an exact comparison.

Of each window of words the ten-word sequence with the least hash is its key, so
equal windows share a key wherever they stand.  Few keys stand in several documents; the windows
of those are followed one by one, each to the first document that holds the whole window.
From there the match is extended word by word to both
sides and across changed words, and the Jaccard similarity of the whole passage decides.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.bytehash import FACTOR, Substrings, mixed, sliding_min
from spantally.llm.near_copies import SPACES
from spantally.llm.rows import id_of, text_of
from spantally.sources.storage import fresh_dir

#: Words of a key.
SEED = 10
#: Texts are compared in pieces of so many words.
PIECE = 64
#: Documents whose windows or passages are held at once.
BLOCK = 200


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, at most ``BLOCK`` at a time: what is made of a text is much larger than the text."""
    return (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK))


def split(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end (in UTF-8 bytes) of each word."""
    data = np.frombuffer(text.encode(), np.uint8)
    border = np.flatnonzero(np.diff(np.concatenate([[True], SPACES[data], [True]]).astype(np.int8)))
    begins, ends = border[::2], border[1::2]
    return Substrings(data).hashes(begins, ends).astype(np.uint32), begins, ends


def sequences(word: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` successive words."""
    total = np.zeros(max(len(word) - size + 1, 0), np.uint64)
    for i in range(size):
        total = total * np.uint64(FACTOR) + word[i:len(total) + i]
    return mixed(total)


def window_keys(word: np.ndarray, window: int) -> np.ndarray:
    """The key of each window of ``window`` words, by where it starts."""
    size = min(SEED, window)
    return sliding_min(sequences(word, size), window - size + 1) if len(word) >= window else np.empty(0, np.uint64)


def around(pieces: list[int]) -> list[int]:
    """``pieces``, where equal windows start, and one more than their number to both sides of each.

    At a similarity of 0.8 the rest of a passage, where no window is equal, has fewer words than its equal windows, so it lies within them.
    """
    at, reach = np.array(pieces), len(pieces) + 1
    border = np.zeros(at.max() + reach + 2, np.int64)
    np.add.at(border, np.maximum(at - reach, 0), 1)
    np.add.at(border, at + reach + 1, -1)
    return np.flatnonzero(np.cumsum(border)).tolist()


def equal_runs(order: np.ndarray, ranked: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int]]:
    """Longest runs of equal sequences (length, place here, place in ``other``), longest first; ``ranked`` has those here sorted by ``order``."""
    low, high = np.searchsorted(ranked, other), np.searchsorted(ranked, other, "right")
    count = high - low
    # Texts that repeat a phrase have very many pairs of equal sequences, so each pair is one number: how far apart its places are, then the place there.
    pairs = np.repeat(low - np.cumsum(count) + count, count)
    pairs += np.arange(len(pairs))
    pairs = order[pairs]
    pairs <<= 32
    there = np.arange(len(other))
    pairs += np.repeat((len(other) - there << 32) + there, count)
    pairs.sort()
    starts = np.flatnonzero(np.append(True, np.diff(pairs) != 1)[:len(pairs)])
    size, first = np.diff(np.append(starts, len(pairs))), pairs[starts]
    there = first & 0xFFFFFFFF
    here = (first >> 32) - len(other) + there
    by = np.lexsort((there, here, -size))
    return list(zip(size[by].tolist(), here[by].tolist(), there[by].tolist()))


def in_line(runs: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Runs (place here, place there, length) in the same order on both sides: longest first, others cut to what fits between."""
    kept: list[tuple[int, int, int]] = []
    for size, here, there in runs:
        at = bisect(kept, (here, there, size))
        low = high = 0
        if at:
            a, b, n = kept[at - 1]
            low = max(0, a + n - here, b + n - there)
        if at < len(kept):
            a, b, _ = kept[at]
            high = max(0, here + size - a, there + size - b)
        if low + high < size:
            kept.insert(at, (here + low, there + low, size - low - high))
    return kept


def similar_stretches(line: list[tuple[int, int, int]], threshold: float) -> Iterator[tuple[int, int]]:
    """The longest stretches here, from run to run, whose Jaccard similarity to their counterpart is ``threshold`` or more."""
    here, there, size = np.array(line).T
    shared = np.cumsum(size)
    # With m shared of a and b sequences, m / (a + b - m) >= t means (1 + t) m - t (a + b) >= 0, a difference of two ends.
    end = (1 + threshold) * shared - threshold * (here + there + 2 * size)
    start = (1 + threshold) * (shared - size) - threshold * (here + there)
    todo = [(0, len(line))]
    while todo:
        low, high = todo.pop()
        if low == high:
            continue
        # The farthest end for each start: from there on back, the greatest end to come only grows.
        to_come = np.maximum.accumulate(end[low:high][::-1])
        last = high - 1 - np.searchsorted(to_come, start[low:high] - 1e-9)
        a = low + int((here[last] + size[last] - here[low:high]).argmax())
        b = int(last[a - low])
        yield int(here[a]), int(here[b] + size[b])
        todo += [(low, a), (b + 1, high)]


def common_passages(word: np.ndarray, others: list[tuple[int, np.ndarray]], words: int, threshold: float, least_words: int) -> list[tuple[int, int, int]]:
    """Stretches of ``word`` (first, last, id) that one of ``others`` (id, words) holds too; those that overlap are one, with the id of the longest."""
    grams, least = sequences(word, words), least_words - words + 1
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    found = []
    for keep, other in others:
        runs = equal_runs(order, ranked, sequences(other, words))
        free = np.ones(len(grams), bool)
        # A passage may stand here several times, so what is left over is put in line again.
        while runs and runs[0][0] >= least:
            new = [(a, b) for a, b in similar_stretches(in_line(runs), threshold) if b - a >= least]
            found += [(a, b + words - 1, keep) for a, b in new]
            for a, b in new:
                free[a:b] = False
            left = np.append(0, np.cumsum(free)).tolist()
            runs = [r for r in runs[1:] if left[r[1] + r[0]] - left[r[1]] >= min(r[0], least)]
    out: list[list[int]] = []
    for first, last, keep in sorted(found):
        if out and first < out[-1][1]:
            if last - first > out[-1][3]:
                out[-1][2:] = keep, last - first
            out[-1][1] = max(out[-1][1], last)
        else:
            out.append([first, last, keep, last - first])
    return [(first, last, keep) for first, last, keep, _ in out]


class Bits:
    """Tells, without a join, which 64-bit hashes may be among those in the only column of ``hashes``; none of these is missed.

    One bit stands for all hashes with the same last digits.  There are at least 16 bits for each hash, up to 128 MB in all.
    """

    def __init__(self, hashes: DataFrame):
        self.size = 1 << min(30, max(15, (16 * hashes.count()).bit_length()))
        bit = F.col(hashes.columns[0]).bitwiseAND(F.lit(self.size - 1))
        rows = (hashes.select(F.shiftright(bit, 15).alias("part"), bit.bitwiseAND(F.lit(32767)).alias("bit")).repartition("part")
                .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
        held = np.zeros((self.size >> 15, 4096), np.uint8)
        for part, bits in rows:
            held[part] = np.frombuffer(bits, np.uint8)
        self.held = hashes.sparkSession.sparkContext.broadcast(held.ravel())

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes.astype(np.uint64) & np.uint64(self.size - 1)
        return (self.held.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def only(texts: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``texts`` (id, text) whose id is in ``chosen``, and few others: what a join with ``chosen`` need not move is left out."""
    bits = Bits(chosen.select(F.xxhash64("id")))

    @F.arrow_udf("boolean")
    def may_hold(hashes: pa.Array) -> pa.Array:
        return pa.array(bits.may_hold(hashes.to_numpy()))

    # Only the hashes go to Python, not the texts.
    return texts.where(may_hold(F.xxhash64("id")))


def repeated_passages(docs: DataFrame, words: int = 5, threshold: float = 0.8, least_words: int = 20) -> DataFrame:
    """One row per document id with text: doc_id, n_passages, n_removed, passages.

    ``passages`` lists stretches (start, end in UTF-8 bytes, keep_id) of at least ``least_words`` words that a
    document with a smaller id holds too: they start and end with the same ``words`` words there, and the Jaccard similarity of
    all their ``words``-word sequences, each counted as often as it stands, is ``threshold`` or more.  At 0.8 such a passage has
    20 equal words in a row.  Every such run is found, however many documents hold it or parts of it, and leads to the first document
    that holds it: ``keep_id``.  So all documents that share a run are linked through that one.  ``n_removed`` is the
    bytes of all stretches.  Repeats inside one document are left alone.
    A null doc_id is the smallest id; rows that share one are one document.
    """
    spark = docs.sparkSession
    texts = docs.select(id_of().alias("id"), text_of().alias("text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = [np.unique(window_keys(split(t)[0], least_words)) for t in batch["text"].to_pylist()]
            ids = np.repeat(batch["id"].to_numpy(), [len(k) for k in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)], names=["key", "id"])

    def stored(rows: DataFrame, name: str) -> DataFrame:
        folder = fresh_dir(spark, name)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    keys = (texts.mapInArrow(sign, "key long, id long").groupBy("key").agg(F.min("id").alias("least"), F.max("id").alias("most"))
            .where("least < most").select("key"))
    repeated = Bits(stored(keys, "passage_keys"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            windows, places = [], []
            for text in batch["text"].to_pylist():
                word = split(text)[0]
                at = np.flatnonzero(repeated.may_hold(window_keys(word, least_words)))
                values, first = np.unique(sequences(word, least_words)[at], return_index=True)
                windows.append(values.view(np.int64))
                places.append(at[first] // PIECE)
            ids = np.repeat(batch["id"].to_numpy(), [len(w) for w in windows])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(windows)), pa.array(ids), pa.array(np.concatenate(places), pa.int32())],
                                             names=["window", "id", "piece"])

    windows = stored(texts.mapInArrow(follow, "window long, id long, piece int"), "passage_windows")
    first = (windows.groupBy("window").agg(F.min("id").alias("keep"), F.max("id").alias("most"), F.min_by("piece", "id").alias("piece"))
             .where("keep < most").drop("most"))
    near = F.udf(around, "array<int>", useArrow=True)
    asked = stored(windows.select("window", "id").join(first, "window").where("id > keep").select("id", "keep", "piece").distinct()
                   .groupBy("id", "keep").agg(F.collect_list("piece").alias("pieces"))
                   .select("id", "keep", F.explode(near("pieces")).alias("piece")), "passage_pairs")
    wanted = stored(asked.select("keep", "piece").distinct().groupBy(F.col("keep").alias("id")).agg(F.collect_list("piece").alias("wanted")), "passage_sources")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            rows = []
            for keep, text, pieces in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["wanted"].to_pylist()):
                word = split(text)[0]
                name = int(word.sum(dtype=np.int64))  # tells apart the texts that share an id
                rows += [(keep, name, p, word[p * PIECE:(p + 1) * PIECE].tobytes()) for p in pieces if p * PIECE < len(word)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                                                 names=["keep", "name", "piece", "value"])

    pieces = only(texts, wanted).join(wanted, "id").select("id", "text", "wanted").mapInArrow(cut, "keep long, name long, piece int, value binary")
    sources = stored(asked.join(pieces, ["keep", "piece"]).groupBy("id").agg(F.collect_list(F.struct("keep", "name", "piece", "value")).alias("sources")),
                     "passage_texts")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            ids, found = [], []
            for doc, text, held in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), batch["sources"]):
                word, begins, ends = split(text)
                parts = sorted((s["keep"], s["name"], s["piece"], s["value"]) for s in held.as_py())
                # Successive pieces of one text are one stretch.
                others = [(k[0], np.frombuffer(b"".join(p[3] for _, p in group), np.uint32))
                          for k, group in groupby(enumerate(parts), lambda p: (*p[1][:2], p[1][2] - p[0]))]
                ids.append(doc)
                found.append([{"start": int(begins[a]), "end": int(ends[b - 1]), "keep_id": k}
                              for a, b, k in common_passages(word, others, words, threshold, least_words)])
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, kind)], names=["id", "passages"])

    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "end", "keep_id")]))
    schema = "array<struct<start: long, end: long, keep_id: long>>"
    found = (only(texts, sources).join(sources, "id").select("id", "text", "sources").mapInArrow(compare, f"id long, passages {schema}")
             .groupBy("id").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("passages")))).alias("passages")))
    return (docs.select("doc_id", id_of().alias("id")).distinct().join(found, "id", "left")
            .withColumn("passages", F.coalesce("passages", F.array().cast(schema)))
            .select("doc_id", F.size("passages").alias("n_passages"),
                    F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["start"]).alias("n_removed"), "passages"))
