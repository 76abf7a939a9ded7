"""Baselines, anomalies, forecasts, clusters and classifiers over latency and traffic.

All models are fitted with Spark: closed-form fits use aggregate functions,
clustering and classification use ``pyspark.ml`` on per-URI or per-request
feature rows.  The only Python step is the exponentially weighted baseline,
whose recursion runs per URI over one row per minute (bounded by the time
span, not by traffic) in ``applyInPandas``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantally.functions.formats import first_line, path_template
from spantally.operators.stats import minute_of
from spantally.plans.requests import request_fanout
from spantally.plans.rollups import latency_by_minute
from spantally.plans.topic import latency_stats_batch, topic_spans
from spantally.sources.storage import ensure_checkpoint_dir
from spantally.sources.tables import read_table

EWMA_ALPHA = 0.2


def _ewma(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("minute_second")
    ewma, ratio, prev = [], [], None
    for avg in pdf["avg_ms"].tolist():
        if prev is None:
            ratio.append(None)
            prev = avg
        else:
            ratio.append(None if prev == 0 else avg / prev)
            prev = EWMA_ALPHA * avg + (1 - EWMA_ALPHA) * prev
        ewma.append(prev)
    return pdf.assign(ewma_ms=ewma, ratio=ratio)[["uri", "minute_second", "avg_ms", "ewma_ms", "ratio"]]


def latency_ewma_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URI, minute by minute: mean latency, its exponentially smoothed baseline and the ratio to the prior one."""
    minutes = latency_by_minute(spark, data_dir).where(F.col("uri").isNotNull() & F.col("avg_ms").isNotNull())
    return minutes.select("uri", "minute_second", "avg_ms").groupBy("uri").applyInPandas(
        _ewma, "uri string, minute_second bigint, avg_ms double, ewma_ms double, ratio double")


def request_rate_anomalies(spark: SparkSession, data_dir: str, lookback: int = 60, min_history: int = 30,
                           z_limit: float = 3.0) -> DataFrame:
    """Minutes whose server request count departs more than ``z_limit`` standard deviations from the prior hour.

    Missing minutes count as zero.  Only minutes within ``lookback`` minutes
    after some active minute can have a non-zero baseline, so each active minute
    is followed by at most as many empty ones, up to the next active one; the
    baseline sums come from a range window and the number of
    baseline minutes from arithmetic, which keeps the zeros exact.
    """
    spans = topic_spans(spark, data_dir, dedupe=False, kinds=("server",)).where(F.col("uri").isNotNull())
    counts = spans.groupBy("uri", minute_of(F.col("epoch_second")).alias("minute_second")).agg(
        F.count(F.lit(1)).alias("requests"))
    active, following = F.col("minute_second"), F.lead("minute_second").over(Window.partitionBy("uri").orderBy("minute_second"))
    until = F.when(following.isNull(), active).otherwise(F.least(following - 60, active + 60 * lookback))
    dense = (counts.select("uri", active.alias("_active"), F.col("requests").alias("_requests"), until.alias("_until"),
                           F.min("minute_second").over(Window.partitionBy("uri")).alias("_first"))
             .select("*", F.explode(F.sequence("_active", "_until", F.lit(60))).alias("minute_second"))
             .withColumn("requests", F.when(F.col("minute_second") == F.col("_active"), F.col("_requests")).otherwise(F.lit(0))))
    prior = Window.partitionBy("uri").orderBy("minute_second").rangeBetween(-60 * lookback, -60)
    r = F.col("requests").cast("double")
    stats = dense.select("uri", "minute_second", "requests", "_first",
                         F.coalesce(F.sum(r).over(prior), F.lit(0.0)).alias("_s"),
                         F.coalesce(F.sum(r * r).over(prior), F.lit(0.0)).alias("_ss"))
    n = F.least(F.lit(lookback), F.call_function("div", F.col("minute_second") - F.col("_first"), F.lit(60)))
    mean = F.col("_s") / n
    std = F.sqrt(F.greatest(F.col("_ss") / n - mean * mean, F.lit(0.0)))
    scored = stats.where(n >= min_history).select("uri", "minute_second", "requests", mean.alias("baseline_mean"),
                                                  std.alias("baseline_std"))
    scored = scored.withColumn("z", (F.col("requests") - F.col("baseline_mean")) / F.col("baseline_std"))
    return scored.where((F.col("baseline_std") > 0) & (F.abs("z") > z_limit))


def uri_latency_profile_clusters(spark: SparkSession, data_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster URIs by the shape of their latency distribution and their traffic, with a per-cluster threshold.

    Features per URI (log scale, standardised): span count, median, 90th and
    99th percentile latency and error share.  ``alert_threshold_ms`` is the
    99th percentile of the cluster members' own 99th percentiles.  The features
    are checkpointed, so that messages are decoded once and not for every step of the fit.
    """
    ensure_checkpoint_dir(spark)
    spans = topic_spans(spark, data_dir, dedupe=False).where(F.col("uri").isNotNull())
    per_uri = spans.groupBy("uri").agg(
        F.count(F.lit(1)).alias("spans"),
        F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], 10000).alias("_q"),
        F.avg(F.when(F.col("http_status").rlike("^5") | (F.col("http_status") == "null"), 1.0).otherwise(0.0))
        .alias("error_share"))
    feats = per_uri.select("uri", "spans", "error_share", F.col("_q")[0].alias("p50_ms"), F.col("_q")[1].alias("p90_ms"),
                           F.col("_q")[2].alias("p99_ms"))
    logs = [F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))).alias(f"_l{c}")
            for c in ("spans", "p50_ms", "p90_ms", "p99_ms")]
    x = feats.select("*", *logs).checkpoint()
    n_uris = x.count()
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["_lspans", "_lp50_ms", "_lp90_ms", "_lp99_ms", "error_share"], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(k=max(1, min(k, n_uris)), seed=seed, featuresCol="_features", predictionCol="cluster"),
    ])
    fitted = pipeline.fit(x).transform(x)
    thresholds = fitted.groupBy("cluster").agg(F.percentile_approx("p99_ms", 0.99, 10000).alias("alert_threshold_ms"))
    return fitted.join(thresholds, "cluster").select(
        "uri", F.col("cluster").cast("int"), "spans", "p50_ms", "p90_ms", "p99_ms", "error_share", "alert_threshold_ms")


#: A backlog may deliver requests a week late; what claims to be older has a wrong clock.
LONGEST_DELAY = 7 * 86_400


def request_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast server request counts per URI for the hour after the topic's last arrival, from a least-squares trend.

    A URI's history runs from the first minute it was requested to the common
    end; minutes without requests count as zero.  The fitted line count = a +
    b * minute is summed over the next 60 minutes, floored at zero per minute.
    Requests that arrived more than :data:`LONGEST_DELAY` seconds after the time they claim, or claim one
    after the last arrival, have a wrong clock and take no part.
    """
    spans = (topic_spans(spark, data_dir, dedupe=False, kinds=("server",), extra_cols=("arrival_ts",))
             .where(F.col("uri").isNotNull() & (F.unix_seconds("arrival_ts") - F.col("epoch_second") <= LONGEST_DELAY)))
    period = read_table(spark, data_dir, "trace_records").agg(F.max(minute_of(F.unix_seconds("arrival_ts"))).alias("end"))
    counts = spans.groupBy("uri", minute_of(F.col("epoch_second")).alias("minute_second")).agg(F.count(F.lit(1)).alias("y"))
    inside = counts.join(F.broadcast(period), F.col("minute_second") <= F.col("end"))
    # Minutes are counted back from the common end, so the sums over all minutes of a history need no rows for the empty ones.
    x = (F.col("minute_second") - F.col("end")) / 60
    sums = inside.groupBy("uri", "end").agg((F.lit(1) - F.min(x)).alias("n"), F.sum("y").cast("double").alias("sy"),
                                            F.sum(x * F.col("y")).alias("sxy"))
    n, sy = F.col("n"), F.col("sy")
    sx, sxx = -n * (n - 1) / 2, n * (n - 1) * (2 * n - 1) / 6
    spread_x = n * sxx - sx * sx
    fit = (sums.withColumn("slope", F.when(spread_x > 0, (n * F.col("sxy") - sx * sy) / spread_x))
           .withColumn("level", (sy - F.coalesce("slope", F.lit(0.0)) * sx) / n))
    forecast = F.aggregate(F.sequence(F.lit(1), F.lit(60)), F.lit(0.0), lambda total, minute: total + F.greatest(
        F.lit(0.0), F.col("level") + F.coalesce("slope", F.lit(0.0)) * minute))
    return fit.select("uri", F.col("end").alias("last_minute"), (F.col("end") + 60).alias("forecast_start"),
                      (sy / n).alias("mean_per_minute"), F.col("slope").alias("trend_per_minute"),
                      forecast.alias("forecast_requests"))


def slow_request_features(spark: SparkSession, data_dir: str, threshold_ms: int = 1000) -> DataFrame:
    """One row per request (distinct record with a server span): route, query traits, fan-out and the slow label."""
    fan = request_fanout(spark, data_dir).where(F.col("uri").isNotNull())
    return fan.select(
        "topic", "partition", "offset", "uri", path_template(F.col("uri")).alias("route"),
        F.col("num_client_spans").cast("double").alias("calls"), F.col("num_services").cast("double").alias("services"),
        (F.col("server_ms") > threshold_ms).cast("double").alias("label"),
        (F.xxhash64("topic", "partition", "offset") % 10).alias("_fold"))


def slow_request_classifier(spark: SparkSession, data_dir: str, threshold_ms: int = 1000) -> DataFrame:
    """Predict whether a request exceeds ``threshold_ms`` from its route and fan-out.

    A logistic regression is trained on a fixed 80% of requests (by record
    hash); every request is scored, and ``held_out`` marks the other 20%, on
    which the model can be judged.  The features are checkpointed, so that
    messages are decoded once for training and scoring.
    """
    ensure_checkpoint_dir(spark)
    rows = slow_request_features(spark, data_dir, threshold_ms).checkpoint()
    train = rows.where(F.abs(F.col("_fold")) < 8)
    pipeline = Pipeline(stages=[
        FeatureHasher(inputCols=["route"], outputCol="_route_vec", numFeatures=1 << 12),
        VectorAssembler(inputCols=["_route_vec", "calls", "services"], outputCol="_features"),
        LogisticRegression(featuresCol="_features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(rows)
    return scored.select("topic", "partition", "offset", "uri", "route", "calls", "services", "label",
                         vector_to_array("probability")[1].alias("p_slow"), "prediction",
                         (F.abs(F.col("_fold")) >= 8).alias("held_out"))


def exception_message_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exception texts into failure kinds by their normalised first line.

    The first line of each exception (stack frames dropped) has numbers, hex
    ids and quoted values replaced by placeholders; the result is the kind's
    template.  New failures show up as new templates.
    """
    spans = topic_spans(spark, data_dir, dedupe=False).where(F.col("exception_message").isNotNull())
    line = first_line(F.col("exception_message"))
    template = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(
        line, "'[^']*'|\"[^\"]*\"", "<str>"), "\\b0x[0-9a-fA-F]+\\b|\\b[0-9a-fA-F]{8,}\\b", "<hex>"),
        "\\b[0-9]+(\\.[0-9]+)?\\b", "<num>"), "\\s+", " ")
    rows = spans.select(template.alias("template"), F.col("exception_message"), "uri")
    kinds = rows.groupBy("template").agg(
        F.count(F.lit(1)).alias("spans"), F.count_distinct("exception_message").alias("distinct_texts"),
        F.count_distinct("uri").alias("uris"), F.min("exception_message").alias("example"))
    return kinds.select(F.xxhash64("template").alias("cluster_id"),
                        F.regexp_extract("template", "^([A-Za-z0-9_.$]+)(:|$)", 1).alias("exception_class"),
                        "template", "spans", "distinct_texts", "uris", "example")


def latency_anomaly_detector(spark: SparkSession, data_dir: str, limit: float = 5.0) -> DataFrame:
    """Score every (second, URI) mean latency against the URI's robust normal range.

    The per-URI model is the median and the median absolute deviation of its
    per-second mean latencies (approximate quantiles, merged across tasks);
    the score is the distance from the median in scaled MADs.
    """
    per_second = latency_stats_batch(spark, data_dir).where(F.col("uri").isNotNull()).select(
        "epoch_second", "uri", "num_samples", (F.col("total_ms") / F.col("num_samples")).alias("mean_ms"))
    median = per_second.groupBy("uri").agg(F.percentile_approx("mean_ms", 0.5, 10000).alias("baseline_ms"))
    dev = per_second.join(median, "uri").withColumn("_dev", F.abs(F.col("mean_ms") - F.col("baseline_ms")))
    mad = dev.groupBy("uri").agg(F.percentile_approx("_dev", 0.5, 10000).alias("_mad"))
    scored = dev.join(mad, "uri").withColumn(
        "score", F.col("_dev") / (1.4826 * F.col("_mad") + F.lit(1.0)))
    return scored.select("epoch_second", "uri", "num_samples", "mean_ms", "baseline_ms",
                         (1.4826 * F.col("_mad")).alias("scale_ms"), "score", (F.col("score") > limit).alias("anomalous"))
