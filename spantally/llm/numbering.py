"""Gapless numbers within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, group: str, order: list[str], name: str, parts: int) -> DataFrame:
    """``rows`` with a column ``name`` that counts each group's rows from 0.

    A group is split by a hash of its ``order`` columns into ``parts`` parts,
    which are sorted and counted on their own; a part's numbers start where the
    part before it ends.  ``rows`` is read twice, so callers pass a stored table.
    Rows equal in all ``order`` columns take their numbers in any order.
    """
    part = F.pmod(F.xxhash64(*order), F.lit(parts))
    rows = rows.withColumn("__part", part)
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy(group, "__part").count()
              .select(group, "__part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__start")))
    inside = Window.partitionBy(group, "__part").orderBy(*order)
    place: Column = F.col("__start") + F.row_number().over(inside) - 1
    return rows.join(starts, [group, "__part"]).withColumn(name, place).drop("__part", "__start")
