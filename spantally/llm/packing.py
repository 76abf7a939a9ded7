"""Packing of tokenized documents into training sequences by minimum bin slack.

A sequence is filled by a subset-sum search over the lengths that are still
available: a bitset holds every total that can be reached, and the fullest
feasible combination is taken out.  Documents of equal length are
interchangeable, so the search runs on the number of documents of each length (at most
``capacity`` numbers, whatever the corpus) and uses each combination as often
as its lengths allow.  Spark then numbers the documents of each length and
gives every number its place.
"""

from __future__ import annotations

import bisect
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.numbering import numbered
from spantally.llm.rows import id_of, original_id, text_of
from spantally.llm.tokens import encoder
from spantally.sources.storage import ensure_checkpoint_dir


def fullest(available: dict[int, int], capacity: int) -> dict[int, int]:
    """The combination with the largest total up to ``capacity`` that holds the longest available length.

    Returns how often each length is used.  Longer lengths are tried first, and
    the search ends as soon as the capacity can be met exactly.
    """
    longest = max(available)
    room, used = capacity - longest, {longest: 1}
    mask, reach, steps = (1 << room + 1) - 1, 1, []
    for length in sorted((n for n in available if n <= room), reverse=True):
        left, take = min(available[length] - (length == longest), room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, reach))
            reach |= reach << length * take & mask
            left, take = left - take, take * 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used[length] = used.get(length, 0) + take
    return used


def plan_sequences(available: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for documents by length: (length, first number, uses in a sequence, first sequence, first offset).

    A row holds from its first number on, up to that of the next row of its length.
    """
    left, given, places, sequence = dict(available), dict.fromkeys(available, 0), [], 0
    while left:
        used = fullest(left, capacity)
        times = min(left[n] // k for n, k in used.items())
        offset = 0
        for length, k in used.items():
            places.append((length, given[length], k, sequence, offset))
            given[length] += k * times
            left[length] -= k * times
            offset += length * k
            if not left[length]:
                del left[length]
        sequence += times
    return places


def pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Documents as token stretches of at most ``capacity``: id, piece, start, length, ids_crc32."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(model.encode(text), np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = ["id", "piece", "start", "length", "ids_crc32"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(id_of().alias("id"), text_of().alias("text")).mapInArrow(
        cut, "id long, piece int, start long, length long, ids_crc32 long")


def pack(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Place every document in a sequence of at most ``capacity`` tokens.

    A document is its ids followed by ``end_id``; null and empty texts are the
    ``end_id`` alone.  Only documents longer than ``capacity`` are cut, into
    full pieces of which the first may be shorter.  Returns one row per piece:
    doc_id, piece, start (the document's ids before it), length, ids_crc32,
    sequence_id and offset (its place in the sequence).  Repeated rows are
    packed as often as they occur.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    stored = pieces(docs, tokenizer, end_id, capacity).checkpoint()
    counts = {r["length"]: r["count"] for r in stored.groupBy("length").count().collect()}
    plan = {n: [p[1:] for p in places]
            for n, places in groupby(sorted(plan_sequences(counts, capacity)), key=lambda p: p[0])}
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    @F.udf("struct<sequence_id: long, offset: long>", useArrow=True)
    def placed(length: int, number: int) -> tuple[int, int]:
        places = plan[length]
        first, uses, sequence, offset = places[bisect.bisect_right(places, number, key=lambda p: p[0]) - 1]
        turn, nth = divmod(number - first, uses)
        return sequence + turn, offset + nth * length

    return (numbered(stored, "length", ["id", "piece", "ids_crc32"], "number", parts)
            .withColumn("place", placed("length", "number"))
            .select(original_id("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "place.*"))
