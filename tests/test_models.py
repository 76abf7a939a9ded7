"""The forecasting and classifying jobs against plain Python."""

import numpy as np

from pyspark.sql import functions as F
from spantally.plans import models, topic
from spantally.sources.tables import read_table


def test_forecast_is_the_least_squares_line_over_all_minutes(spark, data_root):
    data = f"{data_root}/sf0.001"
    first, last = (int(t) // 60 * 60 for t in read_table(spark, data, "trace_records").agg(
        F.min(F.unix_seconds("arrival_ts")), F.max(F.unix_seconds("arrival_ts"))).first())
    minutes = {}
    for s in topic.topic_spans(spark, data, dedupe=False, kinds=("server",)).collect():
        minute = s["epoch_second"] // 60 * 60
        if s["uri"] is not None and first <= minute <= last:
            minutes.setdefault(s["uri"], []).append(minute)
    found = {r["uri"]: r for r in models.request_volume_forecast(spark, data).collect()}
    assert found.keys() == minutes.keys() and len(found) > 5
    for uri, seen in minutes.items():
        x = np.arange(min(seen), last + 60, 60)
        y = np.array([seen.count(m) for m in x])
        slope, level = np.polyfit((x - last) / 60, y, 1) if len(x) > 1 else (0, y[0])
        expected = np.maximum(0, level + slope * np.arange(1, 61)).sum()
        assert np.isclose(found[uri]["forecast_requests"], expected, atol=1e-6), uri


def test_forecast_counts_requests_that_a_backlog_delivers_late(spark, data_root, scratch):
    records = read_table(spark, f"{data_root}/sf0.001", "trace_records")
    records.withColumn("arrival_ts", F.expr("arrival_ts + INTERVAL 2 DAYS")).write.parquet(f"{scratch}/trace_records.parquet")
    on_time = {r["uri"] for r in models.request_volume_forecast(spark, f"{data_root}/sf0.001").collect()}
    assert {r["uri"] for r in models.request_volume_forecast(spark, scratch).collect()} >= on_time


def test_classifier_scores_every_request(spark, data_root):
    data = f"{data_root}/sf0.001"
    rows = models.slow_request_classifier(spark, data).collect()
    assert len(rows) == models.slow_request_features(spark, data).count()
    assert {r["held_out"] for r in rows} == {True, False} and all(0 <= r["p_slow"] <= 1 for r in rows)


def test_clusters_are_fitted_without_decoding_messages_again(spark, data_root):
    found = models.uri_latency_profile_clusters(spark, f"{data_root}/sf0.001")
    assert found.inputFiles() == []
    spans = topic.topic_spans(spark, f"{data_root}/sf0.001", dedupe=False).where("uri IS NOT NULL")
    assert {(r["uri"], r["spans"]) for r in found.collect()} == {(r["uri"], r["count"]) for r in spans.groupBy("uri").count().collect()}


def test_classifier_scores_without_decoding_messages_again(spark, data_root):
    assert models.slow_request_classifier(spark, f"{data_root}/sf0.001").inputFiles() == []


def test_request_rates_need_one_pass_over_the_messages(spark, data_root):
    plan = models.request_rate_anomalies(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 1
