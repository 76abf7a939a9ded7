"""Spelling variants against a comparison of all pairs of words.  All texts are made up."""

import random
import re
from collections import Counter

from spantally.llm.spelling import spelling_variants


def near(a: str, b: str) -> bool:
    short, long = sorted((a, b), key=len)
    start = next((i for i, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return a != b and short[start + (len(a) == len(b)):] == long[start + 1:]


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(8)
    bases = ["aaabbb", "lettre", "éclair", "ananas", "tomato"]
    texts = [None, "", "x" * 9000, "A×B÷C " * 3]
    for i in range(300):
        word = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.randrange(len(word))
            word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "É", "ttt"])
        texts.append(" ".join(["".join(word).title() + rng.choice([",", "-", "\n", "1"])] * rng.choice([1, 2, 30])))
    rows = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long").repartition(4)
    found = {r.word: tuple(r)[1:] for r in spelling_variants(rows, shortest=5, ratio=4).collect()}

    lower = (re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts)
    n = {w: k for w, k in Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t)).items() if len(w) >= 5 and k >= 2}
    others = {w: sorted((v for v in n if near(v, w)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: o[0] if o and n[o[0]] >= 4 * n[w] else None for w, o in others.items()}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    assert found == {w: (form[w], root(w), n[w], len(others[w]), n.get(form[w])) for w in n}
    assert sum(f is not None for f in form.values()) > 20 and any(root(w) != form[w] for w in n if form[w])
    assert spelling_variants(rows.limit(0)).count() == 0
