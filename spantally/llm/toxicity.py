"""Toxicity by multiple-instance learning: sentence scores, combined by noisy-or, learnt from document labels.

A sentence is toxic with probability ``sigmoid(bias + sum of its words' weights)``,
where beginnings of words count too;
a document is toxic unless all of its sentences are not.  Only documents carry
labels, yet the fit finds the words that make single sentences toxic, and those
sentences can then be pointed out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantally.llm.rows import text_of
from spantally.sources.storage import ensure_checkpoint_dir

SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*")
WORD = re.compile(r"[^\W\d_]+")


def features(sentence: str) -> set[str]:
    """The words of a sentence and their first four and five letters, which inflected forms share."""
    words = {*WORD.findall(sentence.lower())}
    return words | {w[:4] + "-" for w in words} | {w[:5] + "-" for w in words}


@dataclass(frozen=True)
class Model:
    """Word weights and the bias of the sentence scores."""

    weights: dict[str, float]
    bias: float

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and score of each sentence that holds a word with a weight."""
        out = []
        for s in SENTENCE.finditer(text):
            found = self.weights.keys() & features(s[0])
            if found:
                z = self.bias + sum(self.weights[w] for w in sorted(found))
                out.append((s.start(), s.end(), float(1 / (1 + np.exp(-z)))))
        return out

    def score(self, sentences: list[tuple[int, int, float]]) -> float:
        """Noisy-or over the sentences; those without weighted words have the score of the bias and count as none."""
        return float(1 - np.prod([1 - p for *_, p in sentences]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Every fifth document by a checksum of its id; its label is never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000, least: int = 10, steps: int = 150) -> Model:
    """Learn from at most ``sample`` labelled documents, half of them toxic where there are enough.

    The sample is drawn by a hash of the id from all labelled documents that are
    not held out.  Words in fewer than ``least`` sampled documents take no part.
    Without documents of both labels the model calls nothing toxic.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    usable = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    chosen = [usable.where(F.col("toxic") == t).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample // 2) for t in (0, 1)]
    # The chosen ids are at most ``sample`` rows.
    picked = (docs.select("doc_id", text_of().alias("text"))
              .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").select("toxic", "text").checkpoint())

    @F.udf("array<string>", useArrow=True)
    def words(text: str) -> list[str]:
        return list(features(text))

    common = picked.select(F.explode(words("text")).alias("word")).groupBy("word").count().where(F.col("count") >= least)
    number = {r["word"]: i for i, r in enumerate(common.orderBy("word").collect())}

    @F.udf("struct<sentence: binary, word: binary>", useArrow=True)
    def numbered(text: str) -> tuple[bytes, bytes]:
        """The words of the text as numbers, and the sentence each stands in."""
        found = [(i, number[w]) for i, s in enumerate(SENTENCE.findall(text)) for w in features(s) if w in number]
        return tuple(np.array(c, np.int32).tobytes() for c in zip(*found)) if found else (b"", b"")

    rows = picked.select("toxic", numbered("text").alias("found")).select("toxic", "found.*").collect()
    toxic = np.array([r["toxic"] for r in rows], float)
    if not number or not 0 < toxic.sum() < len(toxic):
        return Model({}, -20.0)
    inside, word = (np.concatenate([np.frombuffer(r[c], np.int32) for r in rows]) for c in ("sentence", "word"))
    owner = np.repeat(np.arange(len(rows), dtype=np.int32), [len(r["word"]) // 4 for r in rows])
    weights = train(owner, inside, word, toxic, len(number), steps)
    return Model({w: float(weights[i]) for w, i in number.items() if abs(weights[i]) > 0.05}, float(weights[-1]))


def train(owner: np.ndarray, inside: np.ndarray, word: np.ndarray, toxic: np.ndarray, words: int, steps: int) -> np.ndarray:
    """Word weights and bias that maximise the noisy-or likelihood of the labels, by Adam with a small penalty on weights.

    ``owner``, ``inside`` and ``word`` give the document, sentence and number of each word; a sentence's words follow each other.
    """
    starts = np.append(True, (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1]))
    sentence, n = np.cumsum(starts) - 1, int(starts.sum())
    owner = owner[starts]
    balance = np.where(toxic == 1, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    x, mean, square = np.append(np.zeros(words), -4.0), 0.0, 0.0
    for step in range(1, steps + 1):
        z = np.bincount(sentence, x[word], n) + x[-1]
        clean = np.exp(-np.bincount(owner, np.logaddexp(0, z), len(toxic)))  # probability that no sentence is toxic
        pull = np.where(toxic == 1, -clean / np.maximum(1 - clean, 1e-9), 1.0) * balance
        slope = pull[owner] / (1 + np.exp(-z))
        grad = np.append(np.bincount(word, slope[sentence], words), slope.sum())
        grad[:-1] += 1e-4 * np.sign(x[:-1])
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad**2
        x = x - 0.15 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return x


def toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` as a column ``row`` beside ``score`` (0 to 1) and ``offending``: start, end and score of toxic sentences.

    Places are in characters.  Null and empty texts have the score 0.
    """
    @F.udf("struct<score: double, offending: array<struct<start: int, end: int, score: double>>>", useArrow=True)
    def judged(text: str) -> tuple[float, list[tuple[int, int, float]]]:
        found = model.sentences(text)
        return model.score(found), [s for s in found if s[2] >= 0.5]

    return docs.select(F.struct("*").alias("row"), judged(text_of()).alias("judged")).select("row", "judged.*")
