"""BPE encoding that encodes chunks shared by many documents once, and decoding.

Texts are cut where a rolling hash of the last bytes says so, so that equal
passages give equal chunks wherever they stand.  The chunks that save most work
are encoded once and sent to every task; everything between them is encoded in
place.  Where two stretches meet, the tokens around the join are encoded again, from the last
place before it to the first place after it at which any encoding must put a
border, so the result is that of the whole text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.bytehash import gram_hashes
from spantally.llm.rows import text_of
from spantally.llm.tokens import Encoder, encoder

#: Bytes that the rolling hash sees.
WINDOW = 32


def chunks(text: bytes, mean: int = 512) -> list[bytes]:
    """Cut ``text`` at characters whose :data:`WINDOW` bytes before them have a hash divisible by ``mean``."""
    if len(text) <= WINDOW:
        return [text] if text else []
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(gram_hashes(data, WINDOW)[:-1] >> np.uint64(20) & np.uint64(mean - 1) == 0) + WINDOW
    cuts = [0, *ends[data[ends] & 0xC0 != 0x80].tolist(), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:])]


class Joiner:
    """Joins the ids of neighbouring stretches of one text."""

    def __init__(self, model: Encoder):
        self.model = model
        size = max(model.pieces) + 1
        self._spaced, self._solid = np.zeros(size, bool), np.zeros(size, bool)
        for i, piece in model.pieces.items():
            self._spaced[i], self._solid[i] = piece[:1] == b" ", 0x20 < piece[-1] < 0x7F

    def _borders(self, ids: np.ndarray) -> np.ndarray:
        """Places where a space follows a printable ASCII character: every encoding has a border there."""
        return np.flatnonzero(self._spaced[ids[1:]] & self._solid[ids[:-1]]) + 1

    def join(self, stretches: list[np.ndarray]) -> np.ndarray:
        done: list[np.ndarray] = []
        last = np.empty(0, "<u4")
        for ids in stretches:
            left, right = self._borders(last), self._borders(ids)
            a, b = left[-1] if len(left) else 0, right[0] if len(right) else len(ids)
            middle = self.model.encode(self.model.decode_bytes(np.concatenate([last[a:], ids[:b]])).decode())
            done.append(last[:a])
            last = np.concatenate([middle, ids[b:]])
        return np.concatenate([*done, last])


def shared_chunks(docs: DataFrame, tokenizer: str, most: int) -> dict[bytes, np.ndarray]:
    """The ``most`` chunks that occur in several documents and repeat the most bytes, each encoded once."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(int.from_bytes(hashlib.blake2b(c, digest_size=8).digest(), "little", signed=True), len(c))
                     for text in batch["text"].to_pylist() for c in set(chunks(text.encode()))]
            if found:
                keys, sizes = zip(*found)
                yield pa.RecordBatch.from_pydict({"hash": pa.array(keys, pa.int64()), "size": pa.array(sizes, pa.int64())})

    texts = docs.select(text_of().alias("text"))
    # A chunk's length is bounded here so that what is sent to every task is bounded too.
    repeated = (texts.mapInArrow(hashes, "hash long, size long").where("size <= 8192")
                .groupBy("hash").agg(F.count("*").alias("n"), F.max("size").alias("size"))
                .where("n > 1").orderBy(F.desc(F.col("size") * (F.col("n") - 1)), "hash").limit(most))
    wanted = {r["hash"] for r in repeated.collect()}

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            new = {c for text in batch["text"].to_pylist() for c in chunks(text.encode())
                   if int.from_bytes(hashlib.blake2b(c, digest_size=8).digest(), "little", signed=True) in wanted} - seen
            seen |= new
            yield pa.RecordBatch.from_pydict({"chunk": pa.array(new, pa.binary())})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        for batch in batches:
            ids = [model.encode(c.decode()).tobytes() for c in batch["chunk"].to_pylist()]
            yield batch.append_column("ids", pa.array(ids, pa.binary()))

    once = texts.mapInArrow(fetch, "chunk binary").distinct().mapInArrow(encode, "chunk binary, ids binary")
    return {bytes(r["chunk"]): np.frombuffer(r["ids"], "<u4") for r in once.collect()}


def encode_decode(docs: DataFrame, tokenizer: str, most_shared: int = 10_000, with_ids: bool = False) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, ids_sha256, decoded_sha256, shared_bytes[, ids].

    ``ids_sha256`` is of the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` of the text decoded from them, and ``shared_bytes`` counts the
    bytes whose ids came from a shared chunk.  Null texts are empty and have no
    ids.  ``with_ids`` adds the ids themselves.
    """
    shared = docs.sparkSession.sparkContext.broadcast(shared_chunks(docs, tokenizer, most_shared))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        known, joiner = shared.value, Joiner(model)
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                stretches, own, reused = [], [], 0
                for chunk in chunks(text.encode()):
                    if chunk in known:
                        if own:
                            stretches.append(model.encode(b"".join(own).decode()))
                            own = []
                        stretches.append(known[chunk])
                        reused += len(chunk)
                    else:
                        own.append(chunk)
                if own:
                    stretches.append(model.encode(b"".join(own).decode()))
                ids = joiner.join(stretches) if len(stretches) > 1 else stretches[0] if stretches else np.empty(0, "<u4")
                out.append((len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                            hashlib.sha256(model.decode(ids).encode()).hexdigest(), reused, ids if with_ids else None))
            if out:
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns[:len(names) - 1]], names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "shared_bytes", *["ids"] * with_ids]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.int32())]
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(
        encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, shared_bytes long" + ", ids array<int>" * with_ids)
