"""Resharding that moves the fewest bytes, as a minimum-cost flow from old shards to new capacities.

Rows are grouped into blocks by a hash of their id.  The flow says how many bytes go from each shard to each
other one; blocks are chosen to carry them, and only shards that gain or lose a block
are written again.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spantally.llm.rows import id_of, text_of


def cheapest_flow(sizes: dict[int, int], capacities: Sequence[int], cost: Callable[[int, int], float]) -> dict[tuple[int, int], int]:
    """Bytes from each old to each new shard that fill the capacities at the least total cost.

    Successive shortest paths: as long as bytes are left at an old shard, they
    take the cheapest way to a new shard with room, which may send bytes back that were placed before.
    """
    left, room, flow = dict(sizes), dict(enumerate(capacities)), defaultdict(int)
    while any(left.values()):
        best = {("old", i): (0.0, None) for i, n in left.items() if n}
        for _ in range(len(sizes) + len(capacities)):
            changed = False
            for i in sizes:
                for j in room:
                    for a, b, price in ((("old", i), ("new", j), cost(i, j)), (("new", j), ("old", i), -cost(i, j))):
                        if a in best and (a[0] == "old" or flow[i, j]) and best[a][0] + price < best.get(b, (math.inf,))[0] - 1e-9:
                            best[b] = (best[a][0] + price, a)
                            changed = True
            if not changed:
                break
        end = min((("new", j) for j, n in room.items() if n and ("new", j) in best), key=lambda v: best[v][0])
        path = [end]
        while best[path[-1]][1]:
            path.append(best[path[-1]][1])
        steps = list(zip(path[::-1], path[-2::-1]))
        amount = min([left[path[-1][1]], room[end[1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "new")])
        left[path[-1][1]] -= amount
        room[end[1]] -= amount
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
    return {k: n for k, n in flow.items() if n}


def choose_blocks(blocks: dict[tuple[int, int], int], flow: dict[tuple[int, int], int]) -> dict[tuple[int, int], int]:
    """The new shard of each block (old shard, number) of the given bytes: the largest blocks that fit each transfer, others stay."""
    target = {}
    for old in {k[0] for k in blocks}:
        own = sorted((k for k in blocks if k[0] == old), key=lambda k: (-blocks[k], k))
        due = {new: n for (i, new), n in flow.items() if i == old and new != old}
        stay = old if (old, old) in flow or not due else None
        for block in own:
            new = max(due, key=lambda j: (due[j], -j), default=stay)
            fits = new is not None and (new == stay or due[new] >= blocks[block] or stay is None)
            target[block] = new if fits else stay
            if target[block] in due:
                due[target[block]] -= blocks[block]
    return target


def reshard(docs: DataFrame, current: Column, shares: Sequence[float], out_dir: str, blocks: int = 1024,
            file_bytes: int = 256 << 20, cost: Callable[[int, int], float] = lambda i, j: float(i != j)) -> DataFrame:
    """Move ``docs`` from their ``current`` shards (0, 1, ...) to shards sized by ``shares``; one row per row of ``docs``.

    A row weighs the UTF-8 bytes of its text plus 1.  Shards that change are
    written below ``out_dir`` as ``shard=<n>`` with all columns of ``docs`` in a
    struct ``row``; the others keep their files.  The result has ``row``, size, shard,
    slot (gapless from 0 in each shard), previous_shard and rewritten.  Each old
    shard is dealt into ``blocks`` blocks, so shards meet their shares within
    about one block.  Rows without a shard count as in shard 0; rows that share a doc_id move together.
    """
    rows = docs.select(F.struct("*").alias("row"), (F.octet_length(text_of()) + 1).cast("long").alias("size"),
                       F.coalesce(current.cast("int"), F.lit(0)).alias("previous_shard"),
                       F.pmod(F.xxhash64(id_of()), F.lit(blocks)).cast("int").alias("block"))
    # At most ``blocks`` rows for each shard reach the driver and go back to the tasks.
    found = rows.groupBy("previous_shard", "block").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    weights = {(r.previous_shard, r.block): r.size for r in found}
    sizes: dict[int, int] = defaultdict(int)
    for (shard, _), n in weights.items():
        sizes[shard] += n
    total = sum(sizes.values())
    ends = [round(total * sum(shares[:i]) / sum(shares)) for i in range(len(shares) + 1)]
    capacities = [b - a for a, b in zip(ends, ends[1:])]
    target = choose_blocks(weights, cheapest_flow(sizes, capacities, cost))

    changed = {shard for (old, _), new in target.items() if old != new for shard in (old, new)}
    counts = {(r.previous_shard, r.block): r.n for r in found}
    taken: dict[int, int] = defaultdict(int)
    plan = []
    for block in sorted(target):
        new = target[block]
        plan.append((*block, new, taken[new], new in changed))
        taken[new] += counts[block]
    schema = "previous_shard int, block int, shard int, first long, rewritten boolean"
    files = max(4, math.ceil(max(capacities) / file_bytes))
    inside = Window.partitionBy("shard", "file", "previous_shard", "block").orderBy(id_of("row.doc_id"))
    placed = (rows.join(F.broadcast(docs.sparkSession.createDataFrame(plan, schema)), ["previous_shard", "block"])
              .withColumn("file", F.col("block") % files).repartition("shard", "file")
              .withColumn("slot", F.col("first") + F.row_number().over(inside) - 1)
              .select("row", "size", "previous_shard", "slot", "shard", "rewritten"))
    untouched = set(target.values()) - changed
    if not changed:
        return placed
    placed.where("rewritten").write.partitionBy("shard").parquet(out_dir)
    written = docs.sparkSession.read.schema(placed.schema).parquet(out_dir)
    return written.unionByName(placed.where(F.col("shard").isin(*untouched))) if untouched else written
