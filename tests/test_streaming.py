"""Streaming jobs: per-batch results without state, restart from checkpoint, and idempotent sinks.

Messages here are made up for the test.
"""

import json

from pyspark.sql import functions as F

from spantally.operators.upsert import read_summary_table, upsert_summaries
from spantally.plans import topic
from spantally.streaming.sources import table_stream
from spantally.streaming import live, stateful


def _msg(sr, ss, path="/a"):
    return json.dumps({"trace": {"annotations": [
        {"type": "SR", "timestamp": str(sr), "custom": {"httpRequestPath": path}},
        {"type": "SS", "timestamp": str(ss), "custom": {"httpStatusCode": 200}}]}})


def test_batches_do_not_accumulate_and_restart_resumes(spark, tmp_path):
    batches = [[_msg(1000, 1010), _msg(1100, 1130)], ["junk"], [_msg(1500, 1560)]]
    inp, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for i, values in enumerate(batches):
        spark.createDataFrame([(i, v) for v in values], "message_id long, value string") \
            .coalesce(1).write.mode("append").parquet(inp)
        stream = spark.readStream.schema("message_id long, value string").parquet(inp)
        live.start_message_batches(stream, out, ck, available_now=True).awaitTermination()
    lines = sorted((r["batch_id"], r["line"]) for r in spark.read.parquet(out).collect())
    assert lines == [(0, "1,/a,10,30,2,40"), (2, "1,/a,60,60,1,60")]


def test_upsert_is_idempotent_per_batch(spark, tmp_path):
    table = str(tmp_path / "t")
    rows = spark.createDataFrame([(1, "/a", 5, 9, 2, 14), (1, None, 1, 1, 1, 1)],
                                 "epoch_second long, uri string, min_ms long, max_ms long, num_samples long, total_ms long")
    assert upsert_summaries(spark, table, rows, "b1")
    assert not upsert_summaries(spark, table, rows, "b1")
    assert upsert_summaries(spark, table, rows, "b2")
    got = sorted(map(tuple, read_summary_table(spark, table).collect()), key=repr)
    assert got == sorted([(1, "/a", 5, 9, 4, 28), (1, None, 1, 1, 2, 2)], key=repr)


def test_retry_after_a_crash_merges_only_missing_hours(spark, tmp_path):
    """The first hour was written before the crash, the second was not."""
    table, schema = str(tmp_path / "t"), "epoch_second long, uri string, min_ms long, max_ms long, num_samples long, total_ms long"
    first, second = (1, "/a", 5, 9, 2, 14), (3700, "/a", 1, 1, 1, 1)
    assert upsert_summaries(spark, table, spark.createDataFrame([first, second], schema), "stream", 0)
    assert upsert_summaries(spark, table, spark.createDataFrame([first], schema), "stream", 1)
    assert upsert_summaries(spark, table, spark.createDataFrame([first, second], schema), "stream", 1)
    got = {r["epoch_second"]: r["num_samples"] for r in read_summary_table(spark, table).collect()}
    assert got == {1: 4, 3700: 2}


def test_upserted_table_gains_a_second_day(spark, data_root, tmp_path):
    from spantally.plans import feed
    table, days = str(tmp_path / "t"), (f"{data_root}/sf0.001", f"{data_root}/odd")
    totals = [sum(r["num_samples"] for day in days[:n] for part in (feed.consolidated_feed(spark, day), topic.latency_stats_batch(spark, day))
                  for r in part.collect()) for n in (1, 2)]
    for day, total in ((days[0], totals[0]), (days[0], totals[0]), (days[1], totals[1])):
        assert sum(r["num_samples"] for r in feed.upsert_latency_table(spark, day, table).collect()) == total


def test_new_stream_adds_to_an_existing_table(spark, tmp_path):
    """A fresh checkpoint starts its batches at 0 again; they are not those of the first stream."""
    rows = [("t", 0, i, "2026-03-02 10:00:00", f"{i},/a,1,2,1,2") for i in range(2)]
    for i, row in enumerate(rows):
        feed = spark.createDataFrame([row], "topic string, partition int, offset long, at string, value string")
        feed.selectExpr("topic", "partition", "offset", "CAST(at AS TIMESTAMP) AS arrival_ts", "value").write.parquet(str(tmp_path / f"in{i}"))
        stream = spark.readStream.schema("topic string, partition int, offset long, arrival_ts timestamp, value string").parquet(str(tmp_path / f"in{i}"))
        stateful.start_feed_merge(stream, str(tmp_path / "table"), str(tmp_path / "bad"), str(tmp_path / f"ck{i}"),
                                  available_now=True).awaitTermination()
    assert {r["epoch_second"] for r in read_summary_table(spark, str(tmp_path / "table")).collect()} == {0, 1}


def test_jobs_survive_extreme_times(spark, tmp_path):
    from spantally.plans import records, requests
    low, high = str(-2**63), str(2**63 - 1)
    row = [("t", 0, i, "2026-03-02 10:00:00", "h", _msg(a, b)) for i, (a, b) in enumerate([(low, low), (high, high), (1000, high), (low, 5)])]
    (spark.createDataFrame(row, "topic string, partition int, offset long, at string, key string, value string")
     .selectExpr("topic", "partition", "offset", "CAST(at AS TIMESTAMP) AS arrival_ts", "key", "value").write.parquet(str(tmp_path / "trace_records.parquet")))
    for job in (records.stream_arrival_lag_monitor, records.clock_skew_report, records.arrival_lateness_profile, requests.request_fanout,
                requests.downstream_time_share, requests.fanout_latency_regression, stateful.stream_event_time_minutes):
        assert job(spark, str(tmp_path)).collect() is not None, job.__name__


def test_running_stats_equal_batch(spark, data_root):
    d = f"{data_root}/odd"
    got = stateful.stream_cumulative_latency_stats(spark, d)
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted(map(tuple, topic.latency_stats_batch(spark, d).collect()), key=repr)


def test_sketch_percentiles_exact_when_small(spark, data_root):
    from spantally.plans import rollups
    d = f"{data_root}/odd"
    got = {(r[0], r[1]): tuple(r[2:]) for r in stateful.stream_latency_sketch_minutes(spark, d).collect()}
    spans = topic.topic_spans(spark, d, dedupe=False).collect()
    groups = {}
    for s in spans:
        groups.setdefault((s["epoch_second"] - s["epoch_second"] % 60, s["uri"]), []).append(s["duration_ms"])

    def rank(vals, p):
        vals = sorted(vals)
        return vals[-(-p * len(vals) // 100) - 1]

    assert got == {k: (len(v), rank(v, 50), rank(v, 95), rank(v, 99)) for k, v in groups.items()}
    assert rollups.latency_percentiles_approx(spark, d).count() == len(groups)


def test_dedupe_keeps_first_and_third_of_a_chain(spark, tmp_path):
    import datetime as dt
    base = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    rows = [("trace-events", 0, i, base + dt.timedelta(minutes=m), "h", v)
            for i, (m, v) in enumerate([(0, "x"), (8, "x"), (15, "x"), (1, None), (2, None), (3, "y")])]
    rows.append(rows[0])
    d = tmp_path / "data"
    spark.createDataFrame(rows, "topic string, partition int, offset long, arrival_ts timestamp, key string, "
                                "value string").write.parquet(str(d / "trace_records.parquet"))
    kept = sorted(r["offset"] for r in stateful.stream_dedupe_messages(spark, str(d)).collect())
    assert kept == [0, 2, 3, 4, 5]


def test_live_feed_replay_matches_partials(spark, data_root):
    d = f"{data_root}/odd"
    got = live.stream_latency_feed(spark, d)
    want = live.feed_rows(topic.read_trace_records(spark, d))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(*got.columns).collect()),
                                                                 key=repr)
    assert got.where(F.col("line").isNull()).count() == 0


def test_per_window_folders(spark, tmp_path):
    import datetime as dt
    import os
    base = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    rows = [("trace-events", 0, 0, base, "h", _msg(1000, 1010)),
            ("trace-events", 0, 1, base + dt.timedelta(milliseconds=500), "h", _msg(1100, 1130)),
            ("trace-events", 0, 2, base + dt.timedelta(seconds=2), "h", "junk"),
            ("trace-events", 0, 3, base + dt.timedelta(seconds=4), "h", _msg(1500, 1560))]
    schema = "topic string, partition int, offset long, arrival_ts timestamp, key string, value string"
    src = str(tmp_path / "src")
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(src)
    t0 = int(base.timestamp() * 1000)
    stream = spark.readStream.schema(schema).parquet(src)
    live.start_report_files(stream, str(tmp_path / "out"), str(tmp_path / "ck1"), available_now=True).awaitTermination()
    stream = spark.readStream.schema(schema).parquet(src)
    live.start_feed_text_files(stream, str(tmp_path / "feed"), str(tmp_path / "ck2"),
                               available_now=True).awaitTermination()
    assert sorted(os.listdir(tmp_path)) == sorted(["src", "ck1", "ck2", f"out_{t0}", f"out_{t0 + 4000}",
                                                   f"feed_{t0}", f"feed_{t0 + 2000}", f"feed_{t0 + 4000}"])
    first = [r[0] for r in spark.read.text(str(tmp_path / f"out_{t0}")).collect()]
    assert first == ["(1, Request URI = /a, Total Number of Requests = 2, Total Time Taken = 40, "
                     "Average Time Taken for Each Request = 20.0)"]
    assert spark.read.text(str(tmp_path / f"feed_{t0 + 2000}/result.txt")).count() == 0
    assert [r[0] for r in spark.read.text(str(tmp_path / f"feed_{t0 + 4000}/result.txt")).collect()] == \
        ["1,/a,60,60,1,60"]


def test_live_feed_caches_no_message_texts(spark, data_root, tmp_path):
    plans = []
    live.start_latency_feed(table_stream(spark, f"{data_root}/sf0.001", "trace_records"), errors_dir=str(tmp_path / "errors"),
                            publish=lambda lines, _: plans.append(lines._jdf.queryExecution().withCachedData().toString()),
                            checkpoint_dir=str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
    cached = [p.split("InMemoryRelation [")[1].split("]")[0] for p in plans]
    assert cached and not any("value#" in c for c in cached)
    columns = ["topic", "partition", "offset", "error_pos", "reason", "value"]
    errors = spark.read.parquet(str(tmp_path / "errors" / "batch_id=0")).select(columns)
    assert sorted(map(repr, errors.collect())) == sorted(map(repr, topic.trace_errors(spark, f"{data_root}/sf0.001").select(columns).collect()))


def test_folders_of_windows_are_filled_at_the_same_time(spark, tmp_path, monkeypatch):
    import threading
    both, mover = threading.Barrier(2, timeout=20), live.file_mover

    def meeting_mover(*args):
        move = mover(*args)
        return lambda file, target: (both.wait(), move(file, target))

    monkeypatch.setattr(live, "file_mover", meeting_mover)
    lines = spark.createDataFrame([(0, "a"), (2000, "b"), (2000, "c")], "batch_ms long, line string")
    live.write_folders(lines, lambda window: str(tmp_path / f"out_{window}"), str(tmp_path / "staging"))
    assert {w: sorted(r[0] for r in spark.read.text(str(tmp_path / f"out_{w}")).collect()) for w in (0, 2000)} == {0: ["a"], 2000: ["b", "c"]}
