"""Removal of long strings that occur earlier in the corpus, with a family of suffix indexes.

Every string of ``length`` bytes belongs to an anchor: the place in it whose
next bytes have the smallest hash.  Equal strings have their anchors at equal
places, so only the suffixes at anchors need an index, about one for 36 bytes
of text.  Neighbouring strings with one anchor form a run.

The index is dealt out by the anchors' hashes.  A task keeps a family of sorted
levels: a new batch is sorted, scanned against each level for entries seen
before, and becomes a level, and levels of like size are merged.  An entry
stays only with its earliest place, so a passage with any number of copies takes one.  Runs
that are repeated as a whole are settled by this.  Runs that share an anchor but
differ elsewhere are compared string by string in a second pass of the same kind.

Suffixes are ordered by a hash of the bytes that matter instead of by letters:
only matches of at least ``length`` bytes count, and equality is all that is asked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.bytehash import Substrings, gram_hashes, sliding_min
from spantally.llm.rows import id_of, slices, text_of
from spantally.sources.storage import ensure_checkpoint_dir

#: Bytes hashed at an anchor.
GRAM = 32
#: Strings that start in one block of a text are handled together.
BLOCK = 1 << 20
#: A place is start << 32 | version << 8 | strings in the run; the version tells rows with one id but other texts apart.
VERSION_BITS = 24
SIGN = np.uint64(1 << 63)
#: From the place of a string to that of the next one.
STRING = np.uint64(1 << 32)
#: Entries that a task deals out together.
GATHERED = 1 << 19
PACKED = "slice int, first binary, second binary, doc binary, place binary"


def place(start: np.ndarray, version: int, count: np.ndarray) -> np.ndarray:
    return (start.astype(np.uint64) << np.uint64(32)) | np.uint64(version << 8) | count.astype(np.uint64)


def runs(text: bytes, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash at the anchor, hash of the run's bytes, first start and number of strings of each run."""
    for begin in range(0, len(text) - length + 1, BLOCK):
        data = np.frombuffer(text[begin:begin + BLOCK + length - 1], np.uint8)
        grams = gram_hashes(data, GRAM)
        low = np.uint64(2 * BLOCK - 1)
        least = sliding_min(grams & ~low | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
        starts = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        ends = np.append(starts[1:], len(least))
        yield (grams[(least[starts] & low).astype(np.int64)], Substrings(data).hashes(starts, ends + length - 1),
               starts + begin, ends - starts)


class IndexFamily:
    """Sorted levels of entries (key, first hash, second hash, document, place), each with its earliest place."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, first: np.ndarray, second: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Take in a batch; returns document and place of all entries that occur earlier elsewhere."""
        new = np.stack([first * np.uint64(0xD6E8FEB86659FD93) ^ second, first, second, doc, place])
        new = new[:, np.lexsort((place, doc, new[0]))]
        same = (new[:3, 1:] == new[:3, :-1]).all(0)
        twice = np.append(False, same & (new[3:, 1:] == new[3:, :-1]).all(0))
        again = np.append(False, same) & ~twice
        repeats, new = [new[3:, again]], new[:, ~again & ~twice]
        for level in self.levels:
            at = np.minimum(np.searchsorted(level[0], new[0]), level.shape[1] - 1)
            known = (level[:3, at] == new[:3]).all(0)
            here, there = np.flatnonzero(known), at[known]
            a, b = new[3:, here], level[3:, there]
            earlier = (a[0] < b[0]) | (a[0] == b[0]) & (a[1] < b[1])
            level[3:, there[earlier]] = a[:, earlier]
            repeats.append(np.where(earlier, b, a)[:, (a != b).any(0)])
            new = new[:, ~known]
        if new.shape[1]:
            self.levels.append(new)
        while len(self.levels) > 1 and 2 * self.levels[-1].shape[1] >= self.levels[-2].shape[1]:
            self.merge(2)
        return np.concatenate(repeats, axis=1)

    def merge(self, last: int) -> None:
        together = np.concatenate(self.levels[-last:], axis=1)
        self.levels[-last:] = [together[:, np.argsort(together[0], kind="stable")]]

    def alike(self) -> np.ndarray:
        """Document and place of entries that share their first hash with other entries."""
        if not self.levels:
            return np.empty((2, 0), np.uint64)
        self.merge(len(self.levels))
        entries = self.levels[0][:, np.argsort(self.levels[0][1], kind="stable")]
        next_same = entries[1, 1:] == entries[1, :-1]
        return entries[3:, np.append(next_same, False) | np.append(False, next_same)]


def packed(values: np.ndarray) -> bytes:
    """Equal bytes of all values together, which compress well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def dealt(entries: list[tuple[np.ndarray, ...]], parts: int, whole_runs: bool) -> Iterator[pa.RecordBatch]:
    """Pack a task's entries by slice of the index.

    Repeats within the task are settled here and travel without hashes.  Single
    strings that follow each other in a run share a place, so most of them travel as their second hash alone.
    """
    if not entries:
        return
    family = IndexFamily()
    doc, at = family.add(*(np.concatenate(c) for c in zip(*entries)))
    none = np.empty(0, np.uint64)
    rows = [(i, none, none, doc[i::parts], at[i::parts]) for i in range(min(parts, len(doc)))]
    _, first, second, doc, at = np.concatenate([np.empty((5, 0), np.uint64), *family.levels], axis=1)
    part = first % np.uint64(parts)
    order = np.lexsort((at, doc, part))
    part, first, second, doc, at = (c[order] for c in (part, first, second, doc, at))
    follows = (not whole_runs) & (first[1:] == first[:-1]) & (doc[1:] == doc[:-1]) & (at[1:] == at[:-1] + STRING)
    heads = np.flatnonzero(np.append(True, ~follows)) if len(at) else np.empty(0, np.int64)
    at = at[heads] + np.diff(np.append(heads, len(second))).astype(np.uint64) - np.uint64(1)
    borders = np.searchsorted(part[heads], np.arange(parts + 1).astype(np.uint64))
    ends = np.append(heads, len(second))[borders]
    rows += [(i, first[heads[a:b]], second[c:d], doc[heads[a:b]], at[a:b])
             for i, (a, b, c, d) in enumerate(zip(borders, borders[1:], ends, ends[1:])) if a < b]
    yield pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([packed(np.ascontiguousarray(r[c])) for r in rows], pa.binary()) for c in range(1, 5))],
        names=["slice", "first", "second", "doc", "place"])


def scanned(dealt_out: DataFrame, whole_runs: bool) -> DataFrame:
    """Run the slices through their index families: id, place, repeated.

    For whole runs, those that share an anchor with others come back too, as not repeated.
    """
    def found(pairs: np.ndarray, repeated: bool) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"id": (pairs[0] ^ SIGN).view(np.int64), "place": pairs[1].view(np.int64),
                                           "repeated": np.full(pairs.shape[1], repeated)})

    def strings(first: np.ndarray, second: np.ndarray, doc: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Give each string of a run its own place again."""
        count = (at & np.uint64(255)).astype(np.int64)
        nth = (np.arange(len(second)) - np.repeat(np.cumsum(count) - count, count)).astype(np.uint64)
        at = np.repeat(at & ~np.uint64(255) | np.uint64(1), count) + nth * STRING
        return np.repeat(first, count), second, np.repeat(doc, count), at

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Entries of different slices never match, so each slice has its own family and only one is held.
        family, current = IndexFamily(), None
        for batch in batches:
            number = batch["slice"].to_numpy()
            borders = [0, *(np.flatnonzero(number[1:] != number[:-1]) + 1).tolist(), len(number)]
            for start, end in zip(borders, borders[1:]):
                if start < end and number[start] != current:
                    if whole_runs:
                        yield found(family.alike(), False)
                    family, current = IndexFamily(), number[start]
                entries, settled = [], []
                for row in zip(*(batch[c][start:end] for c in ("first", "second", "doc", "place"))):
                    arrays = tuple(map(unpacked, row))
                    if len(arrays[0]):
                        entries.append(arrays if whole_runs else strings(*arrays))
                    else:
                        settled.append(arrays[2:])
                if settled:
                    yield found(np.stack([np.concatenate(c) for c in zip(*settled)]), True)
                if entries:
                    yield found(family.add(*(np.concatenate(c) for c in zip(*entries))), True)
        if whole_runs:
            yield found(family.alike(), False)

    return dealt_out.repartition("slice").sortWithinPartitions("slice").mapInArrow(scan, "id long, place long, repeated boolean")


def repeated_places(texts: DataFrame, length: int) -> DataFrame:
    """For texts (id, version, row with a text) with repeated strings: id, version, places of all runs whose strings occur earlier."""
    parts = slices(texts.sparkSession)

    def rows(batch: pa.RecordBatch, *more: str) -> Iterator[tuple]:
        column = pc.struct_field(batch["row"], "text")
        return zip(*(c.to_pylist() for c in (batch["id"], batch["version"], column, *(batch[m] for m in more))))

    def all_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, size = [], 0
            for doc, version, text in rows(batch):
                for first, second, start, count in runs((text or "").encode(), length):
                    entries.append((first, second, np.full(len(start), doc, np.int64).view(np.uint64) ^ SIGN, place(start, version, count)))
                    size += len(start)
                if size > GATHERED:
                    yield from dealt(entries, parts, True)
                    entries, size = [], 0
            yield from dealt(entries, parts, True)

    def single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, size = [], 0
            for doc, version, text, places in rows(batch, "alike"):
                wanted = np.array(places, np.int64).view(np.uint64) >> np.uint64(32)
                strings = gram_hashes(np.frombuffer(text.encode(), np.uint8), length)
                for first, _, start, count in runs(text.encode(), length):
                    chosen = np.isin(start, wanted.astype(np.int64))
                    first, start, count = first[chosen], start[chosen], count[chosen]
                    each = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
                    entries.append((np.repeat(first, count), strings[each], np.full(len(each), doc, np.int64).view(np.uint64) ^ SIGN,
                                    place(each, version, np.ones(len(each)))))
                    size += len(each)
                    if size > GATHERED:
                        yield from dealt(entries, parts, False)
                        entries, size = [], 0
            yield from dealt(entries, parts, False)

    version = (F.shiftright("place", 8).bitwiseAND(2**VERSION_BITS - 1)).cast("int").alias("version")
    marked = (scanned(texts.mapInArrow(all_runs, PACKED), True).groupBy("id", version)
              .agg(F.collect_list(F.when(F.col("repeated"), F.col("place"))).alias("places"),
                   F.collect_list(F.when(~F.col("repeated"), F.col("place"))).alias("alike")).checkpoint())
    unsure = texts.join(marked.where(F.size("alike") > 0).select("id", "version", "alike"), ["id", "version"])
    strings = (scanned(unsure.mapInArrow(single_strings, PACKED), False)
               .groupBy("id", version).agg(F.collect_list("place").alias("places")))
    return (marked.select("id", "version", "places").union(strings)
            .groupBy("id", "version").agg(F.flatten(F.collect_list("places")).alias("places")))


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` as a column ``row`` beside ``kept`` (the remaining UTF-8 bytes), n_bytes, n_removed and n_spans.

    A byte goes if a string of ``length`` bytes (33 to 160) that covers it also
    starts earlier: in a document with a smaller id, or further ahead in the same one.  Strings are judged on
    the input, and matches never cross documents.  A null text is empty, a null
    id the smallest; rows equal in id and text are one document and do not count
    as copies of each other.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    version = F.xxhash64(text_of()).bitwiseAND(2**VERSION_BITS - 1).cast("int").alias("version")
    # Both joins read the same columns, so that texts are shuffled once.
    texts = docs.select(id_of().alias("id"), version, F.struct("*").alias("row"))
    places = repeated_places(texts, length)

    @F.udf("struct<kept: binary, n_bytes: long, n_removed: long, n_spans: long>", useArrow=True)
    def cut(text: str, places: list[int] | None) -> tuple[bytes, int, int, int]:
        data = text.encode()
        if not places:
            return data, len(data), 0, 0
        at = np.array(places, np.int64).view(np.uint64)
        start = (at >> np.uint64(32)).astype(np.int64)
        change = np.bincount(start, minlength=len(data) + 1)
        change -= np.bincount(start + (at & np.uint64(255)).astype(np.int64) + length - 1, minlength=len(data) + 1)
        gone = np.cumsum(change)[:-1] > 0
        spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
        return np.frombuffer(data, np.uint8)[~gone].tobytes(), len(data), int(gone.sum()), spans

    return (texts.join(places, ["id", "version"], "left")
            .select("row", cut(text_of("row.text"), "places").alias("cut")).select("row", "cut.*"))
