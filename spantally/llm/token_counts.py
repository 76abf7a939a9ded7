"""Token counts of documents from the counts of their distinct pre-tokens.

A tokenizer cuts a text into pre-tokens (words with the space before them,
numbers, punctuation, white space) and encodes each on its own, so a document's count is the sum
over its pre-tokens.  Those that several documents of a block hold are encoded in the block's task; each of the
others travels with the documents it stands in and is encoded where they meet.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.rows import text_of
from spantally.llm.tokens import SPLIT_PATTERN, encoder

#: Pre-tokens whose sizes a task keeps for its next blocks.
MAX_KEPT = 500_000
ROW = "row long, doc_id long, piece string, freq long, known long, n_bytes long"


class Splitter:
    """Counts the pre-tokens of texts; special strings of the tokenizer stand for themselves."""

    def __init__(self, special: dict[str, int]):
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self._pieces = regex.compile(SPLIT_PATTERN)

    def __call__(self, text: str) -> Counter[str]:
        if self._special and self._special.search(text):
            found = Counter(self._special.findall(text))
            for part in self._special.split(text):
                found.update(self._pieces.findall(part))
            return found
        return Counter(self._pieces.findall(text))


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Null and empty texts have no tokens.
    """
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer)
        pieces, sizes = Splitter(model.special), {}
        for batch in batches:
            texts = batch["text"].to_pylist()
            found = [pieces(t) for t in texts]
            holders = Counter(p for counts in found for p in counts)
            if len(sizes) > MAX_KEPT:
                sizes.clear()
            sizes.update((p, len(model.encode(p))) for p, n in holders.items() if n > 1 and p not in sizes)
            rows: list[tuple[int, int | None, str, int, int, int]] = []
            for row, doc, text, counts in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), texts, found):
                known = sum(n * sizes[p] for p, n in counts.items() if p in sizes)
                # The first row has what is known; where nothing is left, the number of the row stands in for a pre-token.
                (piece, freq), *others = [(p, n) for p, n in counts.items() if p not in sizes] or [(f"{row}", 0)]
                rows.append((row, doc, piece, freq, known, len(text.encode())))
                rows += [(row, doc, p, n, 0, 0) for p, n in others]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, last, size = encoder(tokenizer), None, 0
        for batch in batches:
            sizes = []
            for piece in batch["piece"].to_pylist():
                if piece != last:
                    last, size = piece, len(model.encode(piece))
                sizes.append(size)
            tokens = batch["known"].to_numpy() + batch["freq"].to_numpy() * np.array(sizes, np.int64)
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["n_bytes"], pa.array(tokens)],
                                             names=["row", "doc_id", "n_bytes", "n_tokens"])

    names = [c.split()[0] for c in ROW.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_of().alias("text"))
            .mapInArrow(split, ROW).repartition("piece").sortWithinPartitions("piece")
            .mapInArrow(measure, "row long, doc_id long, n_bytes long, n_tokens long")
            .groupBy("row", "doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")))
