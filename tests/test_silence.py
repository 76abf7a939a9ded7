"""The watch for silent hosts against plain Python, over one and over several micro-batches.  Made-up records are marked so."""

import datetime as dt
from collections import defaultdict

from spantally.sources.tables import TRACE_RECORDS_SCHEMA, read_table
from spantally.streaming.silence import SilenceWatch, stream_silent_hosts

PAUSE = dt.timedelta(minutes=5)


def silences(arrivals):
    """Silences from pairs of host and arrival."""
    hosts = defaultdict(set)
    for key, at in arrivals:
        hosts[key].add(at)
    latest = max(at for _, at in arrivals)
    found = set()
    for key in hosts.keys() - {None}:
        times = sorted(hosts[key])
        found |= {(key, a, b) for a, b in zip(times, times[1:]) if b - a > PAUSE}
        if latest - times[-1] > PAUSE:
            found.add((key, times[-1], None))
    return found


def test_silences_of_the_topic(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = f"{data_root}/{folder}"
        arrivals = [tuple(r) for r in read_table(spark, data, "trace_records").select("key", "arrival_ts").collect()]
        found = [tuple(r) for r in stream_silent_hosts(spark, data).collect()]
        assert len(found) == len(set(found)) > 0 and set(found) == silences(arrivals)


def test_watch_goes_on_after_restarts_and_with_a_lagging_partition(spark, tmp_path):
    """Made-up arrivals; each list is a micro-batch, and partition 1 lags behind."""
    base = dt.datetime(2026, 3, 2, 10)
    batches = [[(0, 0, "a", 0), (0, 1, "b", 100), (1, 0, "a", 50), (0, 2, None, 900)],
               [(1, 1, "a", 280), (1, 2, "b", 600), (0, 1, "b", 100), (0, 3, "a", 1200)],
               [(1, 3, "c", 1500), (0, 4, "c", 1801), (0, 0, "a", 0)],
               [(1, 4, "c", 1800), (1, 5, None, 2101), (0, 5, None, 2102)]]
    source, out = str(tmp_path / "in"), tmp_path / "out"
    arrivals = []
    for rows in batches:
        records = [("t", p, o, base + dt.timedelta(seconds=s), key, None) for p, o, key, s in rows]
        arrivals += [(r[4], r[3]) for r in records]
        spark.createDataFrame(records, TRACE_RECORDS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        watch = SilenceWatch(spark, str(out / "silences"), str(out / "alerts"), str(out / "checkpoint"), partitions=2)
        watch.start(spark.readStream.schema(TRACE_RECORDS_SCHEMA).parquet(source), available_now=True).awaitTermination()
    alerts = {(r.key, (r.silent_from - base).seconds) for r in spark.read.parquet(str(out / "alerts")).collect()}
    assert alerts == {("b", 600), ("a", 1200)}
    watch.finish()
    assert {tuple(r)[:3] for r in spark.read.parquet(str(out / "silences")).select("key", "silent_from", "silent_to").collect()} == silences(arrivals)
