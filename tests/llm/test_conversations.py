"""Conversation repair against brute force.  All conversations are made up."""

import hashlib
import itertools
import random

from spantally.llm import conversations
from spantally.llm.role_order import FAULTY, OTHER, TRUNCATED, cheapest_edits

SCHEMA = "conv_id long, turn long, role string, text string, audit string, kind long"  # the last two clash with inner names


def every_repair(kinds: bytes, inserts: int):
    """Cost and letters of all ways to put up to ``inserts`` messages in a row at each place."""
    for edits in itertools.product("KRD", repeat=len(kinds)):
        if any(k == FAULTY and e != "D" for k, e in zip(kinds, edits)):
            continue
        for gaps in itertools.product(range(inserts + 1), repeat=len(kinds) + 1):
            letters, roles = "I" * gaps[0], "?" * gaps[0]
            for kind, edit, gap in zip(kinds, edits, gaps[1:]):
                letters += edit + "I" * gap
                roles += {"K": "sua-"[kind & 3], "R": "?", "D": ""}[edit] + "?" * gap
            system = len(roles) % 2
            target = "s" * system + "ua" * (len(roles) // 2)
            if len(roles) == 1 or system and roles[0] != "s" or any(r not in ("?", t) for r, t in zip(roles, target)):
                continue
            late = sum(k != FAULTY and k & TRUNCATED > 0 and e != "D" for k, e in zip(kinds, edits))
            yield 2 * letters.count("I") + 2 * letters.count("R") + 3 * letters.count("D") + late, letters


def test_edits_are_the_cheapest_and_first_of_all():
    rng = random.Random(5)
    for size in (0, 1, 1, 2, 2, 2, *[3] * 40, *[4] * 6):
        kinds = bytes(rng.choice([0, 1, 2, OTHER, 5, 6, FAULTY]) for _ in range(size))
        assert cheapest_edits(kinds) == min(every_repair(kinds, 2)), kinds


def test_long_conversations_are_solved_in_blocks():
    rng = random.Random(6)
    kinds = bytes(rng.choice([1, 2, 1, 2, 5, FAULTY]) for _ in range(5000))
    cost, letters = cheapest_edits(kinds)
    assert cost == 2 * letters.count("I") + 2 * letters.count("R") + 3 * letters.count("D") + sum(
        k & TRUNCATED > 0 and e != "D" for k, e in zip(kinds, letters.replace("I", "")))
    assert cheapest_edits(bytes([1, 2]) * 3000) == (0, "K" * 6000)


def test_repaired_messages(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 5, "assistant", "Yes"), (1, None, None, None),
            (2, 7, "assistant", "\t\n"), (None, 3, "user", "Odd one."), (3, 1, "bot", "Well."), (3, 2, "user", "So?")]
    talk = spark.createDataFrame([(*r, "x", 9) for r in rows], SCHEMA).repartition(3)
    found = conversations.audits(talk).checkpoint()
    assert {tuple(r) for r in found.collect()} == {
        (1, 3, 1, 1, 1, 2, 7, "DKKDK"), (2, 0, 1, 0, 0, 0, 3, "D"), (None, 0, 0, 0, 0, 0, 2, "KI"), (3, 0, 0, 0, 0, 1, 4, "RR")}
    kept = [tuple(r) for r in conversations.repaired(talk, found).collect()]
    assert [r[1:] for r in kept if r[0] == 1] == [(0, "system", "Be kind."), (1, "user", "Hello!"), (2, "assistant", "Yes")]
    assert [r[1:] for r in kept if r[0] is None] == [(0, "user", "Odd one."), (1, "assistant", "")]
    hashes = {r.conv_id: r.repaired_sha256 for r in conversations.repair_report(talk).collect()}
    assert hashes[1] == hashlib.sha256(b"system:Be kind.\nuser:Hello!\nassistant:Yes").hexdigest()
    assert hashes[2] == hashlib.sha256(b"").hexdigest() and hashes.keys() == {1, 2, 3, None}
    assert conversations.repair_report(talk.limit(0)).count() == 0
