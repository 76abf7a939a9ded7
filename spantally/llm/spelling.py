"""Groups of spelling variants: words one edit apart, found by sorting their rotations.

A word with a terminator, ``then$``, has as many rotations as characters:
``hen$t``, ``en$th`` and so on.  Two words that differ in one character share a
rotation but for its last character, and the rotation that ends where a character
is missing is the whole beginning of that of the longer word.  So after sorting, near words stand together.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.llm.rows import text_of
from spantally.sources.storage import ensure_checkpoint_dir

LETTERS = "a-zÀ-ÿ"
END = "$"
#: Distinct words a task gathers before it passes them on.
MAX_GATHERED = 300_000
#: Words whose rotations leave a task together.
BLOCK = 5000


def words(docs: DataFrame, shortest: int, least: int) -> DataFrame:
    """Runs of letters with A to Z in lower case, of ``shortest`` characters and ``least`` occurrences or more: word, n."""
    run = re.compile(f"[{LETTERS}]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for text in batch["text"].to_pylist():
                found.update(run.findall(text.encode().lower().decode()))
                if len(found) > MAX_GATHERED:
                    yield pa.RecordBatch.from_pydict({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.string()), "n": pa.array(found.values(), pa.int64())})

    return (docs.select(text_of().alias("text")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def rotations(word: str) -> list[tuple[str, str]]:
    """All rotations of a word but for their last character, and that character; then all of them whole, and nothing."""
    twice = word + END + word
    size = len(word)
    return [*((twice[i + 1:i + 1 + size], word[i]) for i in range(size)), *((twice[i:i + size + 1], "") for i in range(size + 1))]


def neighbours(members: list[tuple[str, str, int]]) -> Iterator[tuple[str, int, int, str]]:
    """For each word of a group (rotation, last character, n): how many of the others are one edit away, and the commonest of them.

    A group has one word for each letter at most.  Where one of several equal
    letters in a row is missing, any of them may be; only the first one counts, so that two words meet in one group alone.
    """
    tail, head = members[0][0].split(END)
    ranked = sorted((-n, head + last + tail, last) for _, last, n in members)
    replaced = [r for r in ranked if r[2]]
    shorter = [r for r in ranked if not r[2]]
    for own in ranked:
        if own[2]:
            near = [r for r in replaced[:2] if r != own][:1] + (shorter if own[2] != head[-1:] else [])
            number = len(replaced) - 1 + (len(shorter) if own[2] != head[-1:] else 0)
        else:
            near = [r for r in replaced if r[2] != head[-1:]]
            number = len(near)
        if number:
            best = min(near)
            yield own[1], number, -best[0], best[1]


def near_words(known: DataFrame) -> DataFrame:
    """For ``known`` words (word, n) with others one edit away: word, n_near, and the commonest of those with its count, form and form_n."""
    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            turned = [rotations(w) for w in batch["word"].to_pylist()]
            rotation, last = zip(*(r for word in turned for r in word))
            yield pa.RecordBatch.from_pydict({"rotation": rotation, "last": last, "n": np.repeat(batch["n"].to_numpy(), [len(r) for r in turned])})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[str, str, int]] = []
        found: list[tuple[str, int, int, str]] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if held and row[0] != held[0][0]:
                    if len(held) > 1:
                        found += neighbours(held)
                    held.clear()
                held.append(row)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["word", "n_near", "form_n", "form"])
                found.clear()
        if len(held) > 1 and (found := list(neighbours(held))):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["word", "n_near", "form_n", "form"])

    best = F.min(F.struct((-F.col("form_n")).alias("less"), "form"))
    return (known.mapInArrow(turn, "rotation string, last string, n long").repartition("rotation").sortWithinPartitions("rotation")
            .mapInArrow(scan, "word string, n_near long, form_n long, form string")
            .groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the last: word, root.

    Every round doubles how far a word sees.  Counts rise from form to form, so chains are short.
    """
    ahead = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ahead.where("moved").isEmpty():
            return ahead.select("word", "root")
        ahead = ahead.drop("moved")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The words of all texts with the form each is a variant of: word, form, root, n, n_near, form_n.

    A word's form is the commonest word that one inserted, deleted or replaced
    character away (of equally common ones the least in code-point order), if it is at least
    ``ratio`` times as common; else it is null.  ``root`` follows the forms to the last one, and
    ``n_near`` counts all words one edit away.  Null texts have no words.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    known = words(docs, shortest, least).checkpoint()
    common = F.col("form_n") >= ratio * F.col("n")
    judged = (known.join(near_words(known), "word", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(common, F.col("form")).alias("form"),
                      F.when(common, F.col("form_n")).alias("form_n")).checkpoint())
    return (judged.join(roots(judged.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
