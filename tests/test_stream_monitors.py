"""Streaming jobs over several micro-batches, with a lagging partition, late rows and a restart, equal their batch results.

Messages here are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from spantally.plans import records
from spantally.sources.tables import TRACE_RECORDS_SCHEMA
from spantally.streaming import live, stateful

BASE = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
BASE_MS = int(BASE.timestamp() * 1000)


def at(seconds):
    return BASE + dt.timedelta(seconds=seconds)


def message(second, duration=10, path="/a", status=200):
    start = BASE_MS + int(second * 1000)
    return json.dumps({"trace": {"annotations": [
        {"type": "SR", "timestamp": str(start), "custom": {"httpRequestPath": path}},
        {"type": "SS", "timestamp": str(start + duration), "custom": {"httpStatusCode": status}}]}})


@pytest.fixture()
def feed(spark, tmp_path):
    """Appends topic rows (partition, offset, arrival second, value) as one file and runs a job over what is new."""
    source = str(tmp_path / "trace_records.parquet")

    def run(start, rows):
        (spark.createDataFrame([("t", p, o, at(s), "h", v) for p, o, s, v in rows], TRACE_RECORDS_SCHEMA)
         .coalesce(1).write.mode("append").parquet(source))
        start(spark.readStream.schema(TRACE_RECORDS_SCHEMA).parquet(source)).awaitTermination()

    return run


def rows_of(df, *drop):
    return sorted((tuple(r) for r in df.drop("batch_id", *drop).collect()), key=repr)


# Partition 1 lags an hour behind partition 0; every list is one micro-batch, run by a restarted query.
LAGGING = [
    [(0, 0, 5, message(1)), (1, 0, 6, message(2, 30)), (0, 1, 3700, message(3690))],
    [(1, 1, 50, message(40, 70, status=500)), (1, 2, 700, message(20)), (0, 2, 3760, message(3700))],
    [(1, 3, 4000, message(3999)), (0, 3, 5000, message(4990)), (1, 4, 5001, message(5000))],
]


def test_minutes_close_by_the_slowest_partition(spark, feed, tmp_path):
    for rows in LAGGING:
        feed(lambda s: stateful.start_event_time_minutes(s, str(tmp_path / "out"), str(tmp_path / "late"), str(tmp_path / "ck"),
                                                         partitions=2, available_now=True), rows)
    final = stateful.stream_event_time_minutes(spark, str(tmp_path))
    closed = final.where(F.col("minute_second") + 660 < BASE_MS // 1000 + 5000)
    columns = ["minute_second", "uri", "min_ms", "max_ms", "num_samples", "total_ms"]
    assert rows_of(spark.read.parquet(str(tmp_path / "out")).select(*columns)) == rows_of(closed.select(*columns))
    assert spark.read.parquet(str(tmp_path / "late")).count() == 1
    assert closed.agg(F.sum("late_spans")).first()[0] == 1


def test_alerts_hosts_and_lags_equal_batch(spark, feed, tmp_path):
    def start(stream):
        options = {"partitions": 2, "available_now": True}
        stateful.start_error_alerts(stream, str(tmp_path / "alerts"), str(tmp_path / "ck1"), min_requests=3, max_error_rate=0.3, **options).awaitTermination()
        stateful.start_top_hosts(stream, str(tmp_path / "hosts"), str(tmp_path / "ck2"), **options).awaitTermination()
        return stateful.start_arrival_lag_monitor(stream, str(tmp_path / "lags"), str(tmp_path / "ck3"), **options)

    for rows in LAGGING:
        feed(start, rows)
    alerts = rows_of(spark.read.parquet(str(tmp_path / "alerts")))
    # Of the four requests of the first minute one failed, but one arrived too late to count.
    assert alerts == [(BASE_MS // 1000, "/a", 3, 1, 1 / 3)]
    passed = F.col("minute_ts") < F.lit(at(4980))
    assert rows_of(spark.read.parquet(str(tmp_path / "hosts"))) == rows_of(stateful.stream_top_hosts_per_minute(spark, str(tmp_path)).where(passed))
    assert rows_of(spark.read.parquet(str(tmp_path / "lags"))) == rows_of(records.stream_arrival_lag_monitor(spark, str(tmp_path)).where(passed))


def test_dedupe_keeps_records_of_a_lagging_partition(spark, feed, tmp_path):
    job = stateful.dedupe_job(spark, str(tmp_path / "clean"), str(tmp_path / "ck"), partitions=2)
    for rows in ([(0, 0, 7200, "a"), (1, 0, 0, "b"), (1, 0, 0, "b")], [(1, 1, 60, "c"), (1, 2, 300, "b"), (1, 3, 301, None)],
                 [(1, 4, 601, "b"), (1, 3, 301, None), (1, 5, 7100, "a"), (0, 1, 7800, "a")]):
        feed(lambda s: job.start(s, available_now=True), rows)
    job.finish()
    kept = spark.read.parquet(str(tmp_path / "clean")).select("partition", "offset")
    # "a" arrived first in partition 1, which drops the copy 100 s later but not the one 700 s later.
    assert rows_of(kept) == [(0, 1), (1, 0), (1, 1), (1, 3), (1, 4), (1, 5)]


def test_dedupe_orders_by_full_arrival_time(spark, tmp_path):
    rows = [("t", 0, 0, at(0.0009), "h", "x"), ("t", 1, 0, at(0.0001), "h", "x")]
    spark.createDataFrame(rows, TRACE_RECORDS_SCHEMA).write.parquet(str(tmp_path / "trace_records.parquet"))
    assert [r["partition"] for r in stateful.stream_dedupe_messages(spark, str(tmp_path)).collect()] == [1]


def test_window_over_several_micro_batches_keeps_all_lines(spark, feed, tmp_path):
    def start(stream):
        live.start_latency_feed(stream, publish=live.table_writer(str(tmp_path / "feed")), errors_dir=str(tmp_path / "errors"),
                                checkpoint_dir=str(tmp_path / "ck1"), available_now=True).awaitTermination()
        live.start_report_files(stream, str(tmp_path / "report"), str(tmp_path / "ck2"), available_now=True).awaitTermination()
        return live.start_feed_text_files(stream, str(tmp_path / "text"), str(tmp_path / "ck3"), available_now=True)

    for rows in ([(0, 0, 0, message(0)), (0, 1, 2, "junk")], [(0, 2, 0.5, message(0, 30)), (0, 3, 1, message(0, 5, "/b"))],
                 [(0, 4, 1.9, "junk"), (0, 5, 4, message(4))]):
        feed(start, rows)
    second = BASE_MS // 1000
    merged = live.merge_windows(spark.read.parquet(str(tmp_path / "feed")))
    lines = {0: [f"{second},/a,10,30,2,40", f"{second},/b,5,5,1,5"], 2: [], 4: [f"{second + 4},/a,10,10,1,10"]}
    assert sorted(r["line"] for r in merged.collect()) == lines[0] + lines[4]
    for window, expected in lines.items():
        folder = f"{tmp_path}/text_{BASE_MS + window * 1000}/result.txt"
        assert sorted(r[0] for r in spark.read.text(folder).collect()) == expected
    reports = {p.name: spark.read.text(str(p)).count() for p in tmp_path.glob("report_*")}
    assert reports == {f"report_{BASE_MS}": 2, f"report_{BASE_MS + 4000}": 1}


def test_replayed_folders_equal_returned_rows(spark, data_root, tmp_path):
    for _ in range(2):
        text = live.feed_text_batches(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    archived = spark.read.text(f"{tmp_path}/out/feed_*/result.txt", lineSep="\n")
    assert rows_of(archived) == rows_of(text.where("line IS NOT NULL").select("line"))
    assert len(list((tmp_path / "out").iterdir())) == text.select("batch_ms").distinct().count()
