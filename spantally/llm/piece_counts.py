"""How often subword ids follow each other inside the words of a corpus, and the probabilities that come of it."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.tokens import encoder

#: Bits of an id in a key; the id before the first one of a word is all ones.
BITS = 20
NO_ID = (1 << BITS) - 1
#: A key is level << 60 | id before last << 40 | last id << 20 | id; a level sees as many ids before as its number.
LEVELS = 3
#: Taken from every count and left to ids that were not counted in a place.
DISCOUNT = 0.75
SPACE = re.compile(r"\s")


def end_id(tokenizer: str) -> int:
    """The id that ends a text: the first special one."""
    return min(encoder(tokenizer).special.values(), default=0)


def word_ids(word: bytes, tokenizer: str) -> np.ndarray:
    """Ids of a word with a space in front; the empty word is the end of a text."""
    return encoder(tokenizer).encode(" " + word.decode()) if word else np.array([end_id(tokenizer)], "<u4")


def ids_of_words(words: list[bytes], tokenizer: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all ``words`` one after another, and how many each word has; as :func:`word_ids` gives them.

    Words are encoded as one text: a space between characters that are none always starts a new piece, so each word keeps
    its ids, and their lengths in bytes tell where it ends.  Ends of texts and words with other white space are encoded alone.
    """
    model = encoder(tokenizer)
    texts = [" " + w.decode() for w in words]
    alone = np.array([len(t) == 1 or SPACE.search(t, 1) is not None for t in texts], bool)
    if any(map(SPACE.search, model.special)):
        alone[:] = True
    ids = model.encode("".join([t for t, a in zip(texts, alone.tolist()) if not a]))
    sizes = np.array([len(w) + 1 for w in words], np.int64)
    ends = np.searchsorted(np.cumsum(model.lengths[ids]), np.cumsum(sizes[~alone])) + 1
    others = [word_ids(words[i], tokenizer) for i in np.flatnonzero(alone)]
    starts = np.empty(len(words), np.int64)
    starts[~alone], sizes[~alone] = np.append(0, ends)[:len(ends)], np.diff(ends, prepend=0)
    sizes[alone] = [len(i) for i in others]
    starts[alone] = len(ids) + np.cumsum(sizes[alone]) - sizes[alone]
    at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    return np.concatenate([ids, *others]).astype(np.int64)[at], sizes


def keys(ids: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Keys of all ``ids`` at each level; words begin at ``starts``."""
    ids = ids.astype(np.int64)
    before = np.append(NO_ID, ids[:-1])[:len(ids)]
    before[starts] = NO_ID
    second = np.append(NO_ID, before[:-1])[:len(ids)]
    second[starts] = NO_ID
    return [ids, 1 << 60 | before << BITS | ids, 2 << 60 | second << 2 * BITS | before << BITS | ids]


class PieceCounts:
    """Probability of each id of a word by the ids before it, backing off to fewer of them."""

    def __init__(self, entries: tuple[np.ndarray, np.ndarray], contexts: tuple[np.ndarray, np.ndarray, np.ndarray], ids: int):
        """``entries`` are sorted keys and their counts, ``contexts`` sorted keys without the id, their counts and the part of them in entries."""
        self.entries, self.contexts, self.ids = entries, contexts, ids

    @staticmethod
    def _find(sorted_keys: np.ndarray, wanted: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
        if not len(sorted_keys):
            return [np.zeros(len(wanted)) for _ in values]
        at = np.minimum(np.searchsorted(sorted_keys, wanted), len(sorted_keys) - 1)
        found = sorted_keys[at] == wanted
        return [np.where(found, v[at], 0.0) for v in values]

    def probabilities(self, ids: np.ndarray, starts: np.ndarray, seen: int = 0) -> np.ndarray:
        """``seen`` is how often these very words were counted before they are judged, and is taken off."""
        p = np.full(len(ids), 1 / self.ids)
        for key in keys(ids, starts):
            (count,) = self._find(self.entries[0], key, self.entries[1])
            total, left = self._find(self.contexts[0], key >> BITS, *self.contexts[1:])
            rest = np.maximum(count - seen - DISCOUNT, 0) + left * p
            p = np.where(total > seen, np.minimum(rest / np.maximum(total - seen, 1), 1), p)
        return p.astype(np.float32)


def count_pieces(words: DataFrame, tokenizer: str, total: int, most: int) -> PieceCounts:
    """Count the ids of all ``words`` (word, n).

    Each distinct word is encoded once.  Of each level, what makes up at least one in ``most`` of the ``total`` words comes
    to the driver, so there are at most some ``most`` times the ids of a long word; the rest counts in the contexts' totals.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sizes = ids_of_words(batch["word"].to_pylist(), tokenizer)
            key = np.concatenate(keys(ids, np.cumsum(sizes) - sizes))
            key, at = np.unique(key, return_inverse=True)
            n = np.bincount(at, np.tile(np.repeat(batch["n"].to_numpy(), sizes), LEVELS))
            yield pa.RecordBatch.from_pydict({"key": key, "n": n.astype(np.int64)})

    counted = words.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).checkpoint()
    kept = F.col("n") >= total / most
    contexts = (counted.groupBy(F.shiftright("key", BITS).alias("context"))
                .agg(F.sum("n").alias("n"), F.sum(F.when(kept, F.col("n") - DISCOUNT)).alias("kept")).where("kept is not null")
                .select("context", "n", (F.col("n") - F.col("kept")).alias("left")).toPandas().sort_values("context"))
    entries = counted.where(kept).toPandas().sort_values("key")
    return PieceCounts((entries["key"].to_numpy(), entries["n"].to_numpy()),
                       tuple(contexts[c].to_numpy() for c in ("context", "n", "left")), max(encoder(tokenizer).pieces) + 1)
