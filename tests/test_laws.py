"""Algebraic laws of the summaries, checked on the real tables."""

import random

from pyspark.sql import functions as F

from spantally.operators.stats import flatten_by_second, latency_by_second, merge_latency_stats
from spantally.plans import archive, records, rollups, topic
from spantally.sources.tables import read_trace_records
from spantally.streaming.live import feed_rows


def _set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_merge_of_any_split_equals_whole(spark, data_root):
    d = f"{data_root}/sf0.01"
    whole = topic.latency_stats_batch(spark, d)
    parts = [x for x in read_trace_records(spark, d).randomSplit([1.0, 2.0, 3.0], seed=7)]
    partial = [topic.latency_stats(topic.span_rows(topic.decode_traces(p.select("value")), [], dedupe=True))
               for p in parts]
    assert _set(merge_latency_stats(*partial)) == _set(whole)


def test_live_feed_partials_merge_to_batch(spark, data_root):
    d = f"{data_root}/sf0.01"
    partial = feed_rows(read_trace_records(spark, d))
    assert partial.groupBy("batch_ms", "epoch_second", "uri").count().where("count > 1").count() == 0
    assert _set(merge_latency_stats(partial)) == _set(topic.latency_stats_batch(spark, d))


def test_exactly_once_equals_batch_on_distinct_rows(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    distinct = read_trace_records(spark, d).distinct()
    distinct.write.parquet(str(tmp_path / "trace_records.parquet"))
    assert _set(topic.latency_stats_exactly_once(spark, d)) == _set(topic.latency_stats_batch(spark, str(tmp_path)))


def test_by_second_round_trip(spark, data_root):
    d = f"{data_root}/odd"
    stats = topic.latency_stats_batch(spark, d)
    nested = latency_by_second(stats)
    assert _set(flatten_by_second(nested).select(*stats.columns)) == _set(stats)
    assert nested.agg(F.sum("uri_count")).collect()[0][0] == stats.where("uri is not null").count()


def test_minutes_equal_merged_seconds(spark, data_root):
    d = f"{data_root}/sf0.01"
    by_min = rollups.latency_by_minute(spark, d).drop("avg_ms")
    secs = topic.latency_stats_batch(spark, d).withColumn("minute_second", F.expr("epoch_second - pmod(epoch_second, 60)"))
    merged = merge_latency_stats(secs, keys=("minute_second", "uri"))
    assert _set(by_min.select(*merged.columns)) == _set(merged)


def test_rolling_windows_match_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    spans = topic.topic_spans(spark, d).select("epoch_second", "uri", "duration_ms").collect()
    want = {}
    for s in spans:
        m = s["epoch_second"] - s["epoch_second"] % 60
        for w in range(m - 240, m + 1, 60):
            lo, hi, n, t = want.get((w, s["uri"]), (None, None, 0, 0))
            d_ = s["duration_ms"]
            want[(w, s["uri"])] = (d_ if lo is None else min(lo, d_), d_ if hi is None else max(hi, d_), n + 1, t + d_)
    got = {(r[0], r[1]): tuple(r[2:]) for r in rollups.latency_rolling_5min(spark, d).collect()}
    assert got == want


def test_percentiles_and_histogram_match_brute_force(spark, data_root):
    d = f"{data_root}/odd"
    spans = topic.topic_spans(spark, d, dedupe=False).select("epoch_second", "uri", "duration_ms").collect()
    groups = {}
    for s in spans:
        groups.setdefault((s["epoch_second"] - s["epoch_second"] % 3600, s["uri"]), []).append(s["duration_ms"])

    def rank(vals, num):
        vals = sorted(vals)
        need = -(-num * len(vals) // 100)
        return vals[need - 1]

    want = {k: (len(v), rank(v, 50), rank(v, 90), rank(v, 99), max(v)) for k, v in groups.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in rollups.latency_percentiles_exact(spark, d).collect()}
    assert got == want
    hist = rollups.latency_histogram(spark, d).groupBy("hour_second", "uri").agg(F.sum("spans")).collect()
    assert {(r[0], r[1]): r[2] for r in hist} == {k: v[0] for k, v in want.items()}


def test_approx_percentiles_within_rank_error(spark, data_root):
    d = f"{data_root}/sf0.01"
    spans = topic.topic_spans(spark, d, dedupe=False).select("epoch_second", "uri", "duration_ms").collect()
    groups = {}
    for s in spans:
        groups.setdefault((s["epoch_second"] - s["epoch_second"] % 60, s["uri"]), []).append(s["duration_ms"])
    for r in rollups.latency_percentiles_approx(spark, d).collect():
        vals = sorted(groups[(r["minute_second"], r["uri"])])
        n = len(vals)
        assert r["spans"] == n
        for p, v in ((0.5, r["p50_ms"]), (0.95, r["p95_ms"]), (0.99, r["p99_ms"])):
            lo = vals[max(1, -(-int(round(max(p - 0.01, 0) * 10000)) * n // 10000)) - 1]
            hi = vals[max(1, -(-int(round(min(p + 0.01, 1) * 10000)) * n // 10000)) - 1]
            assert v in vals and lo <= v <= hi
        assert r["p50_ms"] <= r["p95_ms"] <= r["p99_ms"]


def test_combined_equals_union_of_messages(spark, data_root):
    d = f"{data_root}/odd"
    combined = archive.combined_latency_stats(spark, d)
    msgs = read_trace_records(spark, d).select("value").unionByName(
        archive.archive_messages(spark, d).select("value"))
    whole = topic.latency_stats(topic.span_rows(topic.decode_traces(msgs), [], dedupe=True))
    assert _set(combined) == _set(whole)


def test_resume_and_replay_read_log_positions(spark, data_root):
    d = f"{data_root}/sf0.01"
    assert records.resume_latency_feed_after_stop(spark, d).count() > 0
    assert records.replay_from_time(spark, d, start_ts="2000-01-01 00:00:00").count() == \
        topic.latency_stats_batch(spark, d).count()
    random.seed(1)


def test_host_stats_and_fault_positions_add_up(spark, data_root):
    d = f"{data_root}/odd"
    hosts = rollups.host_latency_stats(spark, d).agg(F.sum("num_samples")).collect()[0][0]
    servers = topic.topic_spans(spark, d, dedupe=False, kinds=("server",)).count()
    assert hosts == servers
    positions = records.fault_position_profile(spark, d).agg(F.sum("records")).collect()[0][0]
    assert positions == topic.trace_errors(spark, d).count()


def test_label_stats_count_every_client_span(spark, data_root):
    d = f"{data_root}/odd"
    labels = rollups.span_label_stats(spark, d).agg(F.sum("num_samples")).collect()[0][0]
    assert labels == topic.topic_spans(spark, d, dedupe=False, kinds=("client",)).count()
