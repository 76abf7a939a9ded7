"""Scores of texts by a causal self-attention model of subword ids, with corpus counts to lean on.

A text is its words, split at white space, with A to Z in lower case, and an
end.  Word counts are gathered from all documents to learn from; they give the
unigram score and, through the ids of each distinct word, the counted
probabilities that the attention model mixes with its own (see
:mod:`spantally.llm.attention`).  The weights of that small model start from a fit to some
documents, and are then fitted to every word of all of them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spantally.llm import attention
from spantally.llm.piece_counts import PieceCounts, count_pieces, end_id, ids_of_words, word_ids
from spantally.llm.rows import text_of
from spantally.sources.storage import ensure_checkpoint_dir

#: Distinct words a task gathers before it passes them on, or keeps with their ids.
MAX_GATHERED = 300_000
#: Documents whose new words are encoded together.
BLOCK = 200
#: Windows for one step of the fit to all words, and its rate.
STEP, RATE = 64, 0.003


def words(text: str) -> list[bytes]:
    """The words of a text and its end, an empty word."""
    return [*text.encode().lower().split(), b""]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs: word, n.  The empty word counts the texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update(words(text))
                if len(found) > MAX_GATHERED:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.binary()), "n": pa.array(found.values(), pa.int64())})

    return docs.select(text_of().alias("text")).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """What a task needs to score texts; ``common`` has the counts of the commonest words."""

    tokenizer: str
    pieces: PieceCounts
    unit: np.ndarray
    inside: np.ndarray
    weights: attention.Parameters
    common: dict[bytes, int]


def sample_ids(docs: DataFrame, tokenizer: str, texts: int, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of ``texts`` documents one after another, and where words start in them.

    The documents are chosen by a hash of their id.  Each gives at most ``longest`` words in a row, from anywhere in it.
    """
    chosen = docs.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, place in zip(batch["text"].to_pylist(), batch["place"].to_pylist()):
                found = words(text)
                start = place % max(1, len(found) - longest + 1)
                ids = [word_ids(w, tokenizer) for w in found[start:start + longest]]
                out.append((np.concatenate(ids).tolist(), [len(i) for i in ids]))
            if out:
                ids, sizes = zip(*out)
                yield pa.RecordBatch.from_pydict({"place": batch["place"], "ids": pa.array(ids, pa.list_(pa.int64())),
                                                  "sizes": pa.array(sizes, pa.list_(pa.int64()))})

    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1).alias("place")
    rows = (docs.join(F.broadcast(chosen), "doc_id").select(place, text_of().alias("text"))
            .mapInArrow(cut, "place long, ids array<long>, sizes array<long>").collect())
    parts = [([end_id(tokenizer)], [1]), *((r["ids"], r["sizes"]) for r in sorted(rows))]
    ids, sizes = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    return ids, np.cumsum(sizes) - sizes


def learn(docs: DataFrame, counts: DataFrame, total: int, tokenizer: str, units: int = 1024, outputs: int = 64, window: int = 32,
          sample: int = 3000, longest: int = 100, steps: int = 2000, most: int = 2_000_000, common: int = 1_000_000) -> LanguageModel:
    """Learn from ``docs``, whose ``total`` words are counted in ``counts``.

    The attention model is first trained on ``longest`` words of each of ``sample``
    documents, then on all words (:func:`fit_to_all`).  At most ``common`` words, those that make up one in ``common`` or more of all, are sent to every task.
    """
    pieces = count_pieces(counts, tokenizer, total, most)
    known = pieces.entries[0] < 1 << 60
    n = np.full(pieces.ids, 0.1)
    n[pieces.entries[0][known]] += pieces.entries[1][known]
    rank = np.argsort(np.argsort(-n, kind="stable"))
    rare = rank >= outputs - 1
    inside = np.where(rare, n / n[rare].sum(), 1).astype(np.float32)
    unit = np.minimum(rank, units - 1)

    ids, starts = sample_ids(docs, tokenizer, sample, longest)
    counted = pieces.probabilities(ids, starts, seen=1)
    size = max(len(ids), window + 1)
    ids, counted = np.resize(ids, size), np.resize(counted, size)
    rows = np.lib.stride_tricks.sliding_window_view(np.arange(len(ids)), window + 1)[::window]
    weights = attention.train(unit[ids[rows]], counted[rows[:, 1:]], inside[ids[rows[:, 1:]]], units, outputs, steps)
    frequent = counts.where(F.col("n") >= max(1, total / common)).toPandas()
    return fit_to_all(docs, LanguageModel(tokenizer, pieces, unit, inside, weights, dict(zip(map(bytes, frequent["word"]), frequent["n"]))))


class Texts:
    """Turns texts into the arrays that the attention model reads; the ids of words are kept for later texts."""

    def __init__(self, model: LanguageModel, seen: int = 0):
        """``seen`` is 1 for texts that the model's counts were taken from, to judge each word by the other ones."""
        self.model, self.seen, self.weights = model, seen, attention.folded(model.weights)
        self.clear()

    def clear(self) -> None:
        self.index: dict[bytes, int] = {}
        self.starts, self.sizes, self.known = (np.empty(0, np.int64) for _ in range(3))
        self.units, self.counted, self.inside = np.empty(0, np.int64), np.empty(0, np.float32), np.empty(0, np.float32)

    def take_in(self, new: list[bytes]) -> None:
        model = self.model
        self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
        ids, sizes = ids_of_words(new, model.tokenizer)
        starts = np.cumsum(sizes) - sizes
        self.counted = np.append(self.counted, model.pieces.probabilities(ids, starts, self.seen))
        self.starts, self.sizes = np.append(self.starts, starts + len(self.units)), np.append(self.sizes, sizes)
        self.known = np.append(self.known, [model.common.get(w, -1) for w in new])
        self.units, self.inside = np.append(self.units, model.unit[ids]), np.append(self.inside, model.inside[ids])

    def numbers(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """The numbers of the words of each text; new words are taken in."""
        if len(self.index) > MAX_GATHERED:
            self.clear()
        new = {w for ws in texts for w in ws} - self.index.keys()
        if new:
            self.take_in(sorted(new))
        return [np.array([self.index[w] for w in ws]) for ws in texts]

    def places(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of the words of all texts are kept, one after another, and where each word ends among them."""
        found = np.concatenate(texts)
        sizes = self.sizes[found]
        ends = np.cumsum(sizes)
        return np.arange(ends[-1]) + np.repeat(self.starts[found] - ends + sizes, sizes), ends

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Log10 probability of each text from the numbers of its words."""
        at, ends = self.places(texts)
        units = np.append(self.model.unit[end_id(self.model.tokenizer)], self.units[at])
        ends = ends[np.cumsum([len(t) for t in texts]) - 1]
        scores = attention.score(self.weights, units, self.counted[at], self.inside[at], np.diff(ends, prepend=0))
        return np.add.reduceat(scores, np.append(0, ends[:-1]), dtype=float)


def fit_to_all(docs: DataFrame, model: LanguageModel) -> LanguageModel:
    """The model with its weights fitted to every word of ``docs``.

    Each task sets out from the weights so far and goes once through its
    documents; the weights it ends with count by the ids it has seen.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention.keep_memory()
        model = shared.value
        texts, fit, total = Texts(model, seen=1), attention.Adam(model.weights), 0
        window, outputs = len(model.weights["distance"]), len(model.weights["output_bias"]) - 1
        rng = np.random.default_rng(0)
        # Columns: unit, counted probability and share of its output; an end stands before the first text.
        line = [np.array([model.unit[end_id(model.tokenizer)]]), np.zeros(1, np.float32), np.ones(1, np.float32)]

        def learn_windows(number: int) -> None:
            rows = np.lib.stride_tricks.sliding_window_view(np.arange(number * window + 1), window + 1)[::window]
            for part in np.array_split(rng.permutation(rows), -(-number // STEP)):
                units, counted, inside = line[0][part], line[1][part[:, 1:]], line[2][part[:, 1:]]
                fit.step(attention.gradient(fit.p, units, counted.ravel(), inside.ravel(), outputs), RATE)

        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            at, _ = texts.places(texts.numbers([words(t) for t in batch["text"].to_pylist()]))
            line = [np.append(old, new[at]) for old, new in zip(line, (texts.units, texts.counted, texts.inside))]
            total += len(at)
            number = (len(line[0]) - 1) // window
            if number:
                learn_windows(number)
                line = [column[number * window:] for column in line]
        if len(line[0]) > 1:
            # The last ids do not fill a window: they are repeated until they do.
            line = [np.resize(column, window + 1) for column in line]
            learn_windows(1)
        if total:
            yield pa.RecordBatch.from_pydict({"place": np.arange(len(fit.values)), "value": fit.values.astype(float) * total,
                                              "n": np.full(len(fit.values), total)})

    found = (docs.select(text_of().alias("text")).mapInArrow(follow, "place long, value double, n long")
             .groupBy("place").agg((F.sum("value") / F.sum("n")).alias("value")).toPandas().sort_values("place"))
    if found.empty:
        return model
    return replace(model, weights=attention.shaped(found["value"].to_numpy(np.float32), model.weights))


def scored(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score texts and list their words that are not common, one row each: row, doc_id, word, freq, n_tokens, n_known, base, score.

    The first row of a text has its sums; if all its words are common, the row names a word that does not exist.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = ["row", "doc_id", "word", "freq", "n_tokens", "n_known", "base", "score"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention.keep_memory()
        texts = Texts(shared.value)
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            found = [words(t) for t in batch["text"].to_pylist()]
            rows: list[tuple] = []
            numbered = texts.numbers(found)
            scores = texts.score(numbered).tolist()
            for row, doc, ws, numbers, score in zip(batch["row"].to_pylist(), batch["doc_id"].to_pylist(), found, numbered, scores):
                known = texts.known[numbers]
                common = known[known >= 0]
                rare = Counter(w for w, k in zip(ws, known.tolist()) if k < 0)
                first, *others = rare.items() or [(b" %d" % row, 0)]
                rows.append((row, doc, *first, len(ws), len(common), np.log10(common + 0.5).sum(), score))
                rows += [(row, doc, *pair, 0, 0, 0.0, 0.0) for pair in others]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), text_of().alias("text"))
            .mapInArrow(judge, "row long, doc_id long, word binary, freq long, n_tokens long, n_known long, base double, score double"))


def score_texts(docs: DataFrame, learnt: Column, tokenizer: str, **options: int) -> DataFrame:
    """Score every row of ``docs`` with a model of those for which ``learnt`` holds.

    Returns doc_id, n_tokens, n_known (tokens that occur in what was learnt),
    train_tokens, base_score (unigram log10 probability) and score (that of the
    model).  Null and empty texts are an end alone.  With nothing to learn from, all ids are about equally likely.
    ``options`` are those of :func:`learn`.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = docs.where(learnt).select("doc_id", "text")
    counts = word_counts(source).checkpoint()
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = learn(source, counts, total, tokenizer, **options)
    n = F.coalesce("n", F.lit(0))
    size = float(np.log10(total + 0.5 * (distinct + 1)))
    return (scored(docs, model).join(counts, "word", "left").groupBy("row", "doc_id")
            .agg(F.sum("n_tokens").alias("n_tokens"), F.sum(F.col("n_known") + F.when(n > 0, F.col("freq")).otherwise(0)).alias("n_known"),
                 F.sum(F.col("base") + F.col("freq") * F.log10(n + 0.5)).alias("base"), F.sum("score").alias("score"))
            .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                    (F.col("base") - F.col("n_tokens") * size).alias("base_score"), "score"))
