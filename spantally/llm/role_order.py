"""The cheapest edits that put the roles of a conversation in order, by an auction over a lattice.

An ordered conversation may begin with a system message and then alternates
between user and assistant, the user first and the assistant last; it may also be empty.
A node of the lattice is a place between messages and the role before it, an arc is an edit.

The auction keeps a price for every node, never above what it costs to get from there to
the end, and a path.  If the price of the path's last node is below the cheapest of cost plus
price over its arcs, it rises to that and the path steps back; else the path steps
forward along that arc.  When it arrives, all arcs of all cheapest paths are
tight (their cost is the difference of two prices), and the one
whose letters come first is read off them.  Long conversations are solved in blocks from the last one
to the first, so time grows in proportion to their length.
"""

from __future__ import annotations

import functools
import math

#: Kinds of messages: by the initial of the role; TRUNCATED is added, FAULTY replaces all.
SYSTEM, USER, ASSISTANT, OTHER, TRUNCATED, FAULTY = 0, 1, 2, 3, 4, 8
#: The roles before a node.
EMPTY, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
#: Where a kept role leads, by the state before it.
KEPT = {(EMPTY, SYSTEM): AFTER_SYSTEM, (EMPTY, USER): AFTER_USER, (AFTER_SYSTEM, USER): AFTER_USER,
        (AFTER_ASSISTANT, USER): AFTER_USER, (AFTER_USER, ASSISTANT): AFTER_ASSISTANT}
#: Where a user or assistant message leads, whichever is due.
DUE = {s: AFTER_ASSISTANT if s == AFTER_USER else AFTER_USER for s in STATES}
DELETE, INSERT, REROLE, KEEP_TRUNCATED = 3, 2, 2, 1
#: Messages solved together.
BLOCK = 16
END = -1

Arcs = list[list[tuple[str, float, int]]]


def lattice(kinds: bytes, exits: tuple[float, ...], last: bool) -> Arcs:
    """Arcs (letter, cost, node) of every node, number 4 * place + state.

    ``exits`` is what it costs to go on from each state after the block.
    """
    arcs: Arcs = []
    for place in range(len(kinds) + 1):
        for state in STATES:
            out = [("I", INSERT, 4 * place + DUE[state])]
            if place == len(kinds):
                out = [("", exits[state], END)] + (out if last else [])
            else:
                kind, after = kinds[place], 4 * (place + 1)
                out.append(("D", DELETE, after + state))
                if kind != FAULTY:
                    extra = KEEP_TRUNCATED if kind & TRUNCATED else 0
                    out.append(("R", REROLE + extra, after + DUE[state]))
                    if (state, kind & 3) in KEPT:
                        out.append(("K", extra, after + KEPT[state, kind & 3]))
            arcs.append(out)
    return arcs


def auction(arcs: Arcs, origins: range | tuple[int, ...], low: float) -> list[float]:
    """Prices of all nodes after the path from each origin has reached the end; the end itself has the price 0 and comes last."""
    price = [low] * len(arcs) + [0.0]
    for origin in origins:
        path = [origin]
        while path[-1] != END:
            node = path[-1]
            best, following = min((cost + price[to], to) for _, cost, to in arcs[node])
            if price[node] < best:
                price[node] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(following)
    return price


def tight_arcs(arcs: Arcs, price: list[float]) -> list[dict[str, int]]:
    """Of each node the arcs that lie on cheapest ways to the end, as far as the prices know: letter to next node."""
    tight = [{letter: to for letter, cost, to in out if price[node] == cost + price[to]} for node, out in enumerate(arcs)]
    reaching = {END}
    # Prices fall along tight arcs within a place, as inserting costs something.
    for node in sorted(range(len(arcs)), key=lambda n: (-(n // 4), price[n])):
        tight[node] = {letter: to for letter, to in tight[node].items() if to in reaching}
        if tight[node]:
            reaching.add(node)
    return tight


@functools.lru_cache(maxsize=100_000)
def solve(kinds: bytes, exits: tuple[float, ...], first: bool, last: bool) -> tuple[tuple[float, ...], tuple[tuple[str, int], ...]]:
    """For each state before the block (only the empty one for the first block): cost to the end, and edits with the state after them."""
    arcs = lattice(kinds, exits, last)
    states = (EMPTY,) if first else STATES
    price = auction(arcs, states, min(exits))
    tight = tight_arcs(arcs, price)
    ways = []
    for node in states:
        letters = []
        while "" not in tight[node]:
            letter = min(tight[node])
            letters.append(letter)
            node = tight[node][letter]
        ways.append(("".join(letters), node % 4))
    return tuple(price[s] for s in states), tuple(ways)


def cheapest_edits(kinds: bytes) -> tuple[int, str]:
    """Cost and letters (Keep, Rerole, Delete, Insert) of the cheapest edits; of equally cheap ones the first in the order of letters."""
    blocks = [kinds[i:i + BLOCK] for i in range(0, max(1, len(kinds)), BLOCK)]
    exits, base, solved = (0.0, math.inf, math.inf, 0.0), 0.0, []
    for i, block in reversed([*enumerate(blocks)]):
        costs, ways = solve(block, exits, i == 0, i == len(blocks) - 1)
        solved.append(ways)
        low = min(costs)
        base += low
        exits = tuple(c - low for c in costs)
    state, letters = EMPTY, []
    for ways in reversed(solved):
        more, state = ways[state]
        letters.append(more)
    return int(base), "".join(letters)
