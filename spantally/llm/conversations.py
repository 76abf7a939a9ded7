"""Repair of conversations: drop empty and repeated messages and put the roles in order with the cheapest edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spantally.llm.role_order import ASSISTANT, FAULTY, OTHER, SYSTEM, TRUNCATED, USER, cheapest_edits
from spantally.sources.storage import ensure_checkpoint_dir

SPACE = " \t\n\v\f\r"
AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
#: Ascending order puts nulls first.
IN_ORDER = ["conv_id", "turn", "role", "digest"]
#: Pairs of neighbouring initials that need no edit.
LEGAL = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}


def messages(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and a digest of the text; null roles and texts are empty."""
    text = F.coalesce("text", F.lit(""))
    return conversations.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                                text.alias("text"), F.unhex(F.md5(text)).alias("digest"))


def kind() -> Column:
    """The kind of a message for :func:`cheapest_edits`, but for repeated ones, and 16 more if it is blank."""
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", SYSTEM).when(initial == "u", USER).when(initial == "a", ASSISTANT).otherwise(OTHER)
    said = F.rtrim("text", F.lit(SPACE))
    return role + F.when(said == "", 16).when(~F.substring(said, -1, 1).isin(".", "!", "?"), TRUNCATED).otherwise(0)


class Conversation:
    """Counts over the messages of one conversation, one byte for each of them."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.kinds = conv_id, bytearray()
        self.first = self.last = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.before: int | None = None

    def add(self, turn: int | None, kind: int, repeated: bool) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        role = kind & 3
        self.illegal += self.before is not None and (self.before, role) not in LEGAL
        self.before = role
        self.blank += kind >= 16
        self.duplicate += repeated and kind < 16
        self.truncated += bool(kind & TRUNCATED) and not repeated
        self.kinds.append(FAULTY if repeated or kind >= 16 else kind)

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        return self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *cheapest_edits(bytes(self.kinds))


def audits(conversations: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its turns, blank, duplicate and truncated messages, illegal pairs of roles, and the cheapest edits.

    The messages are taken by turn, nulls first, then by role and a digest of
    the text.  Each counts for its first fault: blank, duplicate (its role and text stood earlier) or truncated (no ``.``,
    ``!`` or ``?`` at the end).  Blank and duplicate ones must go.  ``audit`` has a letter for each
    edit: K(eep), R(erole) to user or assistant, D(elete), I(nsert) an empty message.  Texts stay where they are; only digests travel.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: Conversation | None = None
        for batch in batches:
            done = []
            for conv_id, turn, kind, repeated in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "kind", "repeated"))):
                if now is None or conv_id != now.conv_id:
                    if now:
                        done.append(now.row())
                    now = Conversation(conv_id)
                now.add(turn, kind, repeated)
            if done:
                yield table(done)
        if now:
            yield table([now.row()])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        types = [*[pa.int64()] * 7, pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    names = [c.split()[0] for c in AUDIT.split(", ")]
    # All windows and sorts use the one exchange by conversation.
    rows = messages(conversations).select("conv_id", "turn", "role", "digest", kind().alias("kind")).repartition("conv_id")
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    return rows.withColumn("repeated", earlier).sortWithinPartitions(*IN_ORDER).mapInArrow(judge, AUDIT)


def repaired(conversations: DataFrame, found: DataFrame) -> DataFrame:
    """The messages that the edits of ``found`` (see :func:`audits`) leave: conv_id, place, role, text.

    They come in order, those of a conversation together.  Inserted ones have an empty text.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, system = "", 0, 0, 0
        for batch in batches:
            out: list[tuple[int | None, int, str, str]] = []

            def inserted(conv_id: int | None, at: int, place: int) -> tuple[int, int]:
                while audit[at:at + 1] == "I":
                    out.append((conv_id, place, due(place), ""))
                    at, place = at + 1, place + 1
                return at, place

            def due(place: int) -> str:
                return "assistant" if (place - system) % 2 else "user"

            for conv_id, edits, role, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "audit", "role", "text"))):
                if edits is not None:
                    # Ordered messages are even in number but for a system message.
                    audit, at, place, system = edits, 0, 0, (len(edits) - edits.count("D")) % 2
                else:
                    if audit[at] != "D":
                        out.append((conv_id, place, role if audit[at] == "K" else due(place), text))
                        place += 1
                    at += 1
                at, place = inserted(conv_id, at, place)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=["conv_id", "place", "role", "text"])

    types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
    rows = messages(conversations).withColumn("audit", F.lit(None).cast("string"))
    # The edits of a conversation come before its messages.
    heads = found.select("conv_id", "audit").withColumn("head", F.lit(True))
    return (rows.withColumn("head", F.lit(False)).unionByName(heads, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions(IN_ORDER[0], F.desc("head"), *IN_ORDER[1:]).select("conv_id", "audit", "role", "text")
            .mapInArrow(edit, "conv_id long, place long, role string, text string"))


def digests(rows: DataFrame) -> DataFrame:
    """SHA-256 of ``role:text`` of the messages of each conversation, joined by newlines, from the rows of :func:`repaired`: conv_id, repaired_sha256."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, sha = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if place == 0:
                    if sha:
                        done.append((conv_id, sha.hexdigest()))
                    conv_id, sha = conv, hashlib.sha256()
                sha.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            if done:
                yield table(done)
        if sha:
            yield table([(conv_id, sha.hexdigest())])

    def table(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
        ids, hashes = zip(*done)
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes)], names=["conv_id", "repaired_sha256"])

    return rows.mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(conversations: DataFrame) -> DataFrame:
    """:func:`audits` with ``repaired_sha256``, a digest of the repaired conversation; one that is left without messages has that of an empty text."""
    ensure_checkpoint_dir(conversations.sparkSession)
    found = audits(conversations).checkpoint()
    hashes = digests(repaired(conversations, found)).withColumnRenamed("conv_id", "id")
    return (found.join(hashes, F.col("conv_id").eqNullSafe(F.col("id")), "left").drop("id")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
