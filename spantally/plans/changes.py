"""When request paths and downstream services became slower or faster and stayed so."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantally.functions.trace import floor_to
from spantally.plans.topic import topic_spans
from spantally.sources.storage import ensure_checkpoint_dir

#: Sums of squares that differ by less are equal.
TIE = 1e-9


def best_cuts(n: np.ndarray, total: np.ndarray, penalty: float) -> list[int]:
    """Places before which to cut a series, so that squared differences from the means of its parts plus ``penalty`` a cut are least.

    Element i stands for ``n[i]`` values that sum to ``total[i]``.  Of equal sums, fewer and then earlier cuts win.  A start of the
    last part is given up once another cut after it is better even at its full penalty, as it can then never win again.
    """
    n, total = (np.append(0, np.cumsum(a)).astype(float) for a in (n, total))
    best, cuts, last = np.zeros(len(n)), np.zeros(len(n), int), np.zeros(len(n), int)
    starts = np.array([0])
    for end in range(1, len(n)):
        # The squares of the values themselves are the same for all cuts.
        sums = best[starts] - (total[end] - total[starts]) ** 2 / (n[end] - n[starts]) + penalty * (starts > 0)
        least = sums.min()
        tied = starts[sums <= least + TIE]
        start = tied[np.argmin(cuts[tied] + (tied > 0))]
        best[end], cuts[end], last[end] = least, cuts[start] + (start > 0), start
        starts = np.append(starts[sums <= least + penalty + TIE], end)
    found, end = [], last[-1]
    while end > 0:
        found.append(int(end))
        end = last[end]
    return found[::-1]


def _periods(minutes: pd.DataFrame) -> pd.DataFrame:
    minutes = minutes.sort_values("minute", ignore_index=True)
    cuts = best_cuts(minutes["n"].to_numpy(), minutes["total"].to_numpy(), math.log(minutes["n"].sum()) / 4)
    sizes = np.diff([0, *cuts, len(minutes)])
    first, end = np.array([0, *cuts]), np.array([*cuts, len(minutes)])
    at = minutes["minute"].to_numpy()
    return minutes[["kind", "uri", "minute"]].assign(from_second=np.repeat(at[first], sizes), to_second=np.repeat(at[end - 1], sizes))


def change_points(spans: DataFrame) -> DataFrame:
    """Periods of steady latency of each (kind, uri) from spans with epoch_second and duration_ms.

    Durations count by their rank among all of their (kind, uri), so single
    slow spans move nothing.  Spans are counted per minute and duration before
    anything else; one task then cuts the minutes of one (kind, uri), a row each.
    """
    ensure_checkpoint_dir(spans.sparkSession)
    group = ["kind", "uri"]
    counts = (spans.groupBy(*group, floor_to(F.col("epoch_second"), 60).alias("minute"), "duration_ms").agg(F.count(F.lit(1)).alias("n"))
              .checkpoint())
    whole = Window.partitionBy(*group)
    upto = whole.orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    every = F.sum("same").over(whole)
    # Mean rank of equal durations over the number of spans, less the mean of all.
    place = (2 * F.sum("same").over(upto) - F.col("same") - every) / (2 * every)
    places = counts.groupBy(*group, "duration_ms").agg(F.sum("n").alias("same")).select(*group, "duration_ms", place.alias("place"))

    def with_counts(other: DataFrame, column: str) -> DataFrame:
        other = other.withColumnsRenamed({"kind": "_kind", "uri": "_uri", column: "_at"})
        return counts.join(other, F.col("kind").eqNullSafe(F.col("_kind")) & F.col("uri").eqNullSafe(F.col("_uri")) & (F.col(column) == F.col("_at")))

    minutes = with_counts(places, "duration_ms").groupBy(*group, "minute").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("place")).alias("total"))
    periods = minutes.groupBy(*group).applyInPandas(_periods, "kind string, uri string, minute long, from_second long, to_second long")
    period = [*group, "from_second", "to_second"]
    durations = with_counts(periods, "minute").groupBy(*period, "duration_ms").agg(F.sum("n").alias("n"))
    in_period = Window.partitionBy(*period)
    ranked = durations.select(*period, "duration_ms", F.sum("n").over(in_period).alias("spans"), F.sum("n").over(
        in_period.orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("upto"))
    medians = ranked.groupBy(*period, "spans").agg(F.min(F.when(2 * F.col("upto") >= F.col("spans"), F.col("duration_ms"))).alias("p50_ms"))
    before = F.lag("p50_ms").over(whole.orderBy("from_second"))
    return medians.withColumn("change", F.try_divide(F.col("p50_ms").cast("double"), before.cast("double")))


def latency_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request path and downstream service, the periods between lasting changes of latency, with median and change."""
    spans = topic_spans(spark, data_dir, dedupe=False).select("topic", "partition", "offset", "close_pos", "kind", "uri", "epoch_second", "duration_ms")
    return change_points(spans.distinct())
