"""Events that keep a distance: the first of each key, then always the first one more than ``gap`` after the last."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spantally.sources.storage import ensure_checkpoint_dir


def bin_of(at: Column, gap: int) -> Column:
    """Start of the stretch of length ``gap`` that holds ``at``; a stretch holds one kept event at most."""
    return F.coalesce(F.try_subtract(at, F.pmod(at, F.lit(gap))), at)


def following(points: DataFrame, gap: int) -> DataFrame:
    """For each of the distinct ``points`` (key, at) the first one of its key more than ``gap`` later: key, at, next.

    Points are sorted within stretches of time, so that no task gets all of a frequent key.
    """
    at, none = F.col("at"), F.lit(None).cast("long")
    wanted = F.try_add(at, F.lit(gap))
    both = points.select("key", bin_of(at, gap).alias("bin"), at.alias("time"), at.alias("point"), none.alias("asked")).union(
        points.where(wanted.isNotNull()).select("key", bin_of(wanted, gap), wanted, none, at))
    # Later times come first, and a question before a point of the same time, which is not later.
    so_far = (Window.partitionBy("key", "bin").orderBy(F.desc("time"), F.col("point").isNotNull())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later_bins = Window.partitionBy("key").orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, -1)
    bins = (both.groupBy("key", "bin").agg(F.min("point").alias("first"))
            .select("key", "bin", F.last("first", ignorenulls=True).over(later_bins).alias("later")))
    return (both.withColumn("next", F.last("point", ignorenulls=True).over(so_far)).where("asked IS NOT NULL").join(bins, ["key", "bin"])
            .select("key", F.col("asked").alias("at"), F.coalesce("next", "later").alias("next")).where("next IS NOT NULL"))


def spaced(events: DataFrame, gap: int) -> DataFrame:
    """The events (key, at) that are kept, one row each.

    Every round doubles how far a step reaches, so their number grows with the logarithm of the longest chain.
    """
    ensure_checkpoint_dir(events.sparkSession)
    points = events.select("key", "at").distinct().checkpoint()
    steps = following(points, gap).checkpoint()
    kept = points.groupBy("key").agg(F.min("at").alias("at"))
    while True:
        more = kept.join(steps, ["key", "at"]).select("key", F.col("next").alias("at")).checkpoint()
        if more.isEmpty():
            return kept
        kept = kept.union(more)
        steps = steps.join(steps.toDF("key", "next", "last"), ["key", "next"]).select("key", "at", F.col("last").alias("next")).checkpoint()
