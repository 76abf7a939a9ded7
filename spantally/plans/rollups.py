"""Latency rollups over the trace topic: time buckets, routes, outcomes, percentiles and rankings.

Each job is ``(spark, data_dir) -> DataFrame``.  Spans come from one narrow
decode of the topic; every aggregate is a hash aggregate with map-side partial
aggregation, so a hot URI or a busy minute is pre-combined in every task before
the shuffle.  Top-n rankings use ``row_number`` with a rank filter, which Spark
plans with a map-side group limit, so no task ever sorts a whole hot group.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantally.functions.formats import first_line, is_failure, path_template, report_line, stats_line, status_class, \
    uri_family
from spantally.operators.stats import STAT_COLS, hour_of, latency_by_minute as minute_rollup, latency_by_second as \
    second_maps, latency_stats, merge_aggs, minute_of, with_mean
from spantally.plans.topic import latency_stats_batch, topic_spans


def top_n(df: DataFrame, group_cols: list[str], order_cols: list, n: int, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order_cols`` and number them from 1."""
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def latency_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute latency summaries per URI, with the mean; every topic row counts."""
    return minute_rollup(topic_spans(spark, data_dir))


def latency_by_second(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per second: map of URI to summary, the null-URI summary and the number of URIs."""
    return second_maps(latency_stats_batch(spark, data_dir))


def stats_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency summaries rendered as metric feed lines ``second,uri,min,max,count,total``."""
    stats = latency_stats_batch(spark, data_dir)
    return stats.select("epoch_second", "uri", stats_line(*[F.col(c) for c in ("epoch_second", "uri", *STAT_COLS)])
                        .alias("value"))


def latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency summaries with mean latency and the labelled human-readable report line."""
    stats = with_mean(latency_stats_batch(spark, data_dir))
    return stats.select("epoch_second", "uri", "num_samples", "total_ms", "avg_ms",
                        report_line(F.col("epoch_second"), F.col("uri"), F.col("num_samples"), F.col("total_ms"))
                        .alias("value"))


def path_template_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly server latency per route template (all-digit path segments become ``{id}``)."""
    spans = topic_spans(spark, data_dir, dedupe=False, kinds=("server",))
    spans = spans.select(hour_of(F.col("epoch_second")).alias("hour_second"),
                         path_template(F.col("uri")).alias("template"), "duration_ms")
    return latency_stats(spans, ("hour_second", "template"))


def latency_by_status_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency per minute, URI and outcome class (2xx, 5xx, exception, other...)."""
    spans = topic_spans(spark, data_dir, dedupe=False)
    spans = spans.select(minute_of(F.col("epoch_second")).alias("minute_second"), "uri",
                         status_class(F.col("http_status")).alias("status_class"), "duration_ms")
    return latency_stats(spans, ("minute_second", "uri", "status_class"))


def _server_minutes(spark: SparkSession, data_dir: str, extra_cols: tuple[str, ...] = ()) -> DataFrame:
    spans = topic_spans(spark, data_dir, dedupe=False, kinds=("server",), extra_cols=extra_cols)
    return spans.withColumn("minute_second", minute_of(F.col("epoch_second")))


def error_rate_by_uri_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of failed (5xx or exception) server requests per URI and minute."""
    spans = _server_minutes(spark, data_dir)
    agg = spans.groupBy("minute_second", "uri").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_failure(F.col("http_status")), 1)).alias("errors"))
    return agg.withColumn("error_rate", F.col("errors") / F.col("requests"))


def slo_breach_share(spark: SparkSession, data_dir: str, threshold_ms: int = 1000) -> DataFrame:
    """Per URI and hour, server requests slower than ``threshold_ms`` and their share."""
    spans = topic_spans(spark, data_dir, dedupe=False, kinds=("server",))
    agg = spans.groupBy(hour_of(F.col("epoch_second")).alias("hour_second"), "uri").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("duration_ms") > threshold_ms, 1)).alias("slow"))
    return agg.withColumn("slow_share", F.col("slow") / F.col("requests"))


def exception_top_messages(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The ``n`` commonest exception first lines per URI."""
    spans = topic_spans(spark, data_dir, dedupe=False)
    counts = (spans.where(F.col("exception_message").isNotNull())
              .groupBy("uri", first_line(F.col("exception_message")).alias("first_line"))
              .agg(F.count(F.lit(1)).alias("spans")))
    ranked = top_n(counts, ["uri"], [F.col("spans").desc(), F.col("first_line").asc()], n)
    return ranked.select("uri", F.col("rank").cast("int"), "first_line", "spans")


def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each rendered status text occurs per span kind and URI."""
    spans = topic_spans(spark, data_dir, dedupe=False)
    return spans.groupBy("kind", "uri", "http_status").agg(F.count(F.lit(1)).alias("spans"))


def nearest_rank(spans: DataFrame, group_cols: list[str], percentiles: dict[str, tuple[int, int]]) -> DataFrame:
    """Exact nearest-rank percentiles of ``duration_ms`` per group.

    ``percentiles`` maps an output column to ``p`` as a fraction ``(num, den)``;
    the value is the smallest duration ``v`` with at least ``ceil(p * n)``
    durations ``<= v`` (integer arithmetic, no rounding error).  Durations are
    first counted per (group, duration) with map-side combining, so the window
    that accumulates ranks holds one row per *distinct* duration of a group,
    not one per span.
    """
    counts = spans.groupBy(*group_cols, "duration_ms").agg(F.count(F.lit(1)).alias("_c"))
    whole = Window.partitionBy(*group_cols)
    upto = whole.orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*group_cols, "duration_ms", F.sum("_c").over(upto).alias("_cum"),
                           F.sum("_c").over(whole).alias("_n"))
    aggs = [F.first("_n").alias("spans")]
    for name, (num, den) in percentiles.items():
        need = F.call_function("div", F.col("_n") * num + (den - 1), F.lit(den))
        aggs.append(F.min(F.when(F.col("_cum") >= need, F.col("duration_ms"))).alias(name))
    aggs.append(F.max("duration_ms").alias("max_ms"))
    return ranked.groupBy(*group_cols).agg(*aggs)


def latency_percentiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile latency per URI and hour."""
    spans = topic_spans(spark, data_dir, dedupe=False)
    spans = spans.select(hour_of(F.col("epoch_second")).alias("hour_second"), "uri", "duration_ms")
    return nearest_rank(spans, ["hour_second", "uri"], {"p50_ms": (50, 100), "p90_ms": (90, 100), "p99_ms": (99, 100)})


# Rank accuracy of the approximate percentiles: 1 / accuracy of the rank.
APPROX_ACCURACY = 10000


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per URI and minute.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    summaries across tasks; its rank error is at most ``1 / APPROX_ACCURACY``
    (0.01%), far inside the one-percent rank tolerance.
    """
    spans = topic_spans(spark, data_dir, dedupe=False)
    agg = spans.groupBy(minute_of(F.col("epoch_second")).alias("minute_second"), "uri").agg(
        F.count(F.lit(1)).alias("spans"),
        F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], APPROX_ACCURACY).alias("_q"))
    return agg.select("minute_second", "uri", "spans", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p95_ms"),
                      F.col("_q")[2].alias("p99_ms"))


def latency_bucket(duration) -> F.Column:
    """Power-of-two bucket: -1 for durations <= 0, else the largest b with 2^b <= duration."""
    return F.when(duration <= 0, F.lit(-1)).otherwise(F.length(F.bin(duration)) - 1).cast("int")


def latency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span counts per URI, hour and power-of-two latency bucket."""
    spans = topic_spans(spark, data_dir, dedupe=False)
    return spans.groupBy(hour_of(F.col("epoch_second")).alias("hour_second"), "uri",
                         latency_bucket(F.col("duration_ms")).alias("bucket")).agg(F.count(F.lit(1)).alias("spans"))


def top_slow_requests(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` slowest server requests per URI and hour, with their record identity."""
    spans = topic_spans(spark, data_dir, dedupe=False, distinct=True, kinds=("server",))
    spans = spans.withColumn("hour_second", hour_of(F.col("epoch_second")))
    ranked = top_n(spans, ["hour_second", "uri"],
                   [F.col("duration_ms").desc(), F.col("partition"), F.col("offset"), F.col("close_pos")], n)
    return ranked.select("hour_second", "uri", F.col("rank").cast("int"), "topic", "partition", "offset", "close_pos",
                         "duration_ms", "http_status")


def top_uris_by_total_time(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Per minute, the ``n`` URIs with the largest total latency."""
    minutes = latency_by_minute(spark, data_dir).where(F.col("total_ms").isNotNull())
    ranked = top_n(minutes, ["minute_second"], [F.col("total_ms").desc(), F.col("uri").asc_nulls_last()], n)
    return ranked.select("minute_second", F.col("rank").cast("int"), "uri", "total_ms", "num_samples")


def latency_rolling_5min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding five-minute summaries per URI, advancing by one minute.

    Spans are summarised per (minute, uri) first; each minute summary is then
    fanned out to the five windows that contain it and merged, so the fan-out
    multiplies summaries, not spans.
    """
    per_minute = latency_stats(topic_spans(spark, data_dir).withColumn("minute_second", minute_of(F.col("epoch_second"))),
                               ("minute_second", "uri"))
    starts = F.sequence(F.col("minute_second") - 240, F.col("minute_second"), F.lit(60))
    windows = per_minute.select(F.explode(starts).alias("window_start"), "uri", *STAT_COLS)
    return windows.groupBy("window_start", "uri").agg(*merge_aggs())


def uri_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """URIs that differ only by letter case or a trailing slash, with their span counts."""
    spans = topic_spans(spark, data_dir, dedupe=False, distinct=True)
    per_uri = spans.where(F.col("uri").isNotNull()).groupBy("uri").agg(F.count(F.lit(1)).alias("spans"))
    fam = per_uri.withColumn("family", uri_family(F.col("uri")))
    sized = fam.withColumn("_members", F.count(F.lit(1)).over(Window.partitionBy("family")))
    return sized.where(F.col("_members") >= 2).select("family", "uri", "spans")


def host_latency_outliers(spark: SparkSession, data_dir: str, min_requests: int = 10, factor: float = 2.0) -> DataFrame:
    """Emitting hosts whose server requests in a minute are over ``factor`` times slower than the fleet's.

    Per (minute, host) sums are pre-aggregated; the fleet mean is a window over
    the per-host rows of one minute, which is bounded by the number of hosts.
    """
    spans = _server_minutes(spark, data_dir, extra_cols=("key",))
    per_host = spans.groupBy("minute_second", "key").agg(F.count(F.lit(1)).alias("requests"),
                                                         F.sum(F.col("duration_ms").cast("double")).alias("_sum"))
    minute = Window.partitionBy("minute_second")
    fleet = per_host.select("minute_second", "key", "requests", (F.col("_sum") / F.col("requests")).alias("mean_ms"),
                            (F.sum("_sum").over(minute) / F.sum("requests").over(minute)).alias("fleet_mean_ms"))
    out = fleet.where((F.col("requests") >= min_requests) & (F.col("fleet_mean_ms") > 0)
                      & (F.col("mean_ms") > factor * F.col("fleet_mean_ms")))
    return out.withColumn("ratio", F.col("mean_ms") / F.col("fleet_mean_ms"))


def host_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Server latency summaries per emitting host and minute, to compare producers side by side.

    Every topic row counts; a null key (keyless producer) is one host.
    """
    spans = _server_minutes(spark, data_dir, extra_cols=("key",))
    return with_mean(latency_stats(spans, ("minute_second", "key")))


def span_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency per hour and client call label (``CS/CR <sequence>``), to see which call slot of a request is slow.

    Every topic row counts; all client spans count, not only the last closed
    per second and URI, so repeated calls in one slot are all seen.
    """
    spans = topic_spans(spark, data_dir, dedupe=False, kinds=("client",))
    spans = spans.select(hour_of(F.col("epoch_second")).alias("hour_second"), "label", "duration_ms")
    return with_mean(latency_stats(spans, ("hour_second", "label")))


def latency_before_after_deploy(spark: SparkSession, data_dir: str,
                                deploy_ts: datetime = datetime(2026, 3, 2, 11, tzinfo=timezone.utc)) -> DataFrame:
    """Per span kind and URI, whether spans that start after ``deploy_ts`` are slower than those before it.

    ``slower_share`` is the chance that a span after the deploy takes longer
    than one before it (ties count half), ``z`` the normal score of the
    Mann-Whitney rank test with correction for ties.  Spans are counted per
    duration first, so ranks need no sort of single spans.
    """
    after = F.col("start_ms") >= int(deploy_ts.timestamp() * 1000)
    spans = topic_spans(spark, data_dir, dedupe=False, distinct=True)
    counts = spans.groupBy("kind", "uri", "duration_ms").agg(F.count_if(~after).alias("b"), F.count_if(after).alias("a"))
    whole = Window.partitionBy("kind", "uri")
    upto = whole.orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumns({f"{c}_{name}": F.sum(c).over(w) for c in ("b", "a") for name, w in (("upto", upto), ("all", whole))})
    tied = (F.col("b") + F.col("a")).cast("double")
    sums = ranked.groupBy("kind", "uri").agg(
        F.sum("b").alias("before_spans"), F.sum("a").alias("after_spans"),
        *[F.min(F.when((F.col(f"{c}_all") > 0) & (2 * F.col(f"{c}_upto") >= F.col(f"{c}_all")), F.col("duration_ms"))).alias(name)
          for c, name in (("b", "before_p50_ms"), ("a", "after_p50_ms"))],
        F.sum(F.col("a") * (F.col("b_upto") - F.col("b") / 2)).alias("w"), F.sum(tied * tied * tied - tied).alias("ties"),
        F.count(F.lit(1)).alias("durations"))
    pairs = F.col("before_spans").cast("double") * F.col("after_spans")
    n = (F.col("before_spans") + F.col("after_spans")).cast("double")
    spread = F.sqrt(pairs / 12 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1))))
    return sums.select("kind", "uri", "before_spans", "after_spans", "before_p50_ms", "after_p50_ms",
                       F.try_divide(F.col("w"), pairs).alias("slower_share"),
                       F.when((pairs > 0) & (F.col("durations") > 1), F.try_divide(F.col("w") - pairs / 2, spread)).alias("z"))
