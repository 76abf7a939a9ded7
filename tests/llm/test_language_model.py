"""The attention model against numeric gradients, a plain evaluation and held-out texts.  All texts are made up."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spantally.llm import attention
from spantally.llm.language_model import score_texts
from spantally.llm.piece_counts import ids_of_words, word_ids
from spantally.llm.tokens import tokenizer_path


def example(rng, rows, places, units, outputs):
    u = rng.integers(0, units, (rows, places + 1))
    inside = np.where(u[:, 1:] >= outputs - 1, 1 / (units - outputs + 1), 1)
    return u, rng.random((rows, places)) * 0.1, inside


def likelihood(p, u, counted, inside, outputs):
    weight, total, share = attention.choose(p, attention.attend(p, u[:, :-1])[-1].reshape(-1, attention.HIDDEN))
    own = weight[np.arange(len(weight)), np.minimum(u[:, 1:].ravel(), outputs - 1)] / total * inside.ravel()
    return -np.log(share * counted.ravel() + (1 - share) * own).mean()


def test_gradient_is_that_of_the_likelihood():
    rng = np.random.default_rng(3)
    u, counted, inside = example(rng, 3, 5, 9, 6)
    p = {k: v.astype(float) + rng.normal(0, 0.3, v.shape) for k, v in attention.initial(9, 6, 5).items()}
    for name, g in attention.gradient(p, u, counted.ravel(), inside.ravel(), 6).items():
        for at in zip(*(rng.integers(0, n, 5) for n in p[name].shape)):
            kept, values = p[name][at], []
            for step in (1e-5, -1e-5):
                p[name][at] = kept + step
                values.append(likelihood(p, u, counted, inside, 6))
            p[name][at] = kept
            assert math.isclose((values[0] - values[1]) / 2e-5, g[at], rel_tol=1e-3, abs_tol=1e-6), name


def test_every_place_is_scored_once_and_sees_only_what_is_before_it():
    rng = np.random.default_rng(4)
    p = attention.initial(9, 6, 8)
    p["output"] *= 30
    p = attention.folded(p)
    for size in (1, 7, 8, 9, 12, 13, 50):
        u, counted, inside = (a[0] for a in example(rng, 1, size, 9, 6))
        scores = attention.score(p, u, counted, inside)
        assert len(scores) == size
        for i in range(size):
            start = 0 if i < 8 else (i - 8) // 4 * 4 + 4
            alone = attention.score(p, u[start:i + 2], counted[start:i + 1], inside[start:i + 1])
            assert math.isclose(alone[-1], scores[i], rel_tol=1e-4)


def test_very_small_weights_leave_scores_and_gradients_finite():
    rng = np.random.default_rng(6)
    u, counted, inside = (a.astype(np.float32) if a.dtype == float else a for a in example(rng, 3, 8, 9, 6))
    p = attention.initial(9, 6, 8)
    p["embedding"][:] = 3
    p["query"], p["key"] = np.eye(attention.WIDTH, dtype=np.float32), -np.eye(attention.WIDTH, dtype=np.float32)
    for bias in (0, -200):
        p["output_bias"][:-1] = bias
        assert all(np.isfinite(g).all() for g in attention.gradient(p, u, counted.ravel(), inside.ravel(), 6).values())
        assert np.isfinite(attention.score(attention.folded(p), u[0], counted[0], inside[0])).all()


def test_texts_scored_together_get_the_scores_they_get_alone():
    rng = np.random.default_rng(5)
    p = attention.folded(attention.initial(9, 6, 8))
    sizes = np.array([3, 1, 40, 4, 0, 5, 8])
    u, counted, inside = (a[0] for a in example(rng, 1, sizes.sum(), 9, 6))
    together = np.split(attention.score(p, u, counted, inside, sizes), np.cumsum(sizes)[:-1])
    for scores, size, end in zip(together, sizes, np.cumsum(sizes)):
        if size:
            own = slice(end - size, end)
            alone = attention.score(p, np.append(u[0], u[1:][own]), counted[own], inside[own])
            assert np.allclose(scores, alone, rtol=1e-5)


def test_words_encoded_together_keep_their_ids():
    odd = ["", "a\u00a0", "\u2003b", "x\x1cy", "<|endoftext|>", "é<|endoftext|>x", "it's", "'s", "...", "新しい", "a\0b", "x" * 300]
    found = [w.encode() for w in [*odd, "plain", *odd[::-1], "words"]]
    for chosen in (found, found[:1], found[-1:], []):
        ids, sizes = ids_of_words(chosen, tokenizer_path())
        alone = [word_ids(w, tokenizer_path()).tolist() for w in chosen]
        assert ids.tolist() == sum(alone, []) and sizes.tolist() == [len(a) for a in alone]


def test_model_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(2)
    parts = [[a + b for a in "bdfgk" for b in "aeiou"], [a + b for a in "lmnrst" for b in "äöüéà"]]

    def text(i):
        return " ".join("".join(rng.choices(parts[i % 2], k=rng.randint(1, 2))).title() for _ in range(rng.randint(5, 120)))

    texts = [*(text(i) for i in range(400)), None, "", " \n", "<|endoftext|>", "新しい " * 40, "x" * 20000]
    rows = spark.createDataFrame([(i, t, 1, "w") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string").repartition(3)
    learnt = F.col("doc_id") % 5 != 1
    found = {r.doc_id: r for r in score_texts(rows, learnt, tokenizer_path(), steps=300, common=50).collect()}

    plain = [[*(t or "").encode().lower().split(), b""] for t in texts]
    counts = Counter(w for i, ws in enumerate(plain) if i % 5 != 1 for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(plain):
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ws), sum(w in counts for w in ws), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in ws), rel_tol=1e-9)
        assert r.score < 0
    held = [r for i, r in found.items() if i % 5 == 1 and i < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert score_texts(rows.limit(0), learnt, tokenizer_path(), steps=1).count() == 0
    nothing = score_texts(rows.limit(3), F.lit(False), tokenizer_path(), steps=1).collect()
    assert all(r.n_known == r.train_tokens == 0 and r.score < 0 for r in nothing)


def test_weights_are_fitted_to_all_documents(spark):
    # Half of the texts count up and half count down, so only the words before tell the next; one document is far too few to learn that.
    names = ["one", "two", "three", "four", "five", "six"]
    texts = [" ".join((names if i % 2 else names[::-1]) * 30) for i in range(2400)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    found = score_texts(rows, F.col("doc_id") % 5 != 1, tokenizer_path(), sample=1, longest=2, steps=1).where("doc_id % 5 = 1")
    score, base = found.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > base
