"""Requests in flight and unfinished work against plain Python over each message."""

import random
from collections import defaultdict

import pytest

from spantally.plans import load, topic
from spantally.sources.tables import read_trace_records
from tests.trace_model import decode


def swept(requests):
    """Peak and mean of requests in flight, by looking at every start within each minute."""
    by_key = defaultdict(list)
    for key, start, stop in requests:
        by_key[key].append((start, stop))
    found = {}
    for key, own in by_key.items():
        for minute in {start // 60_000 for start, _ in own}:
            low, high = minute * 60_000, minute * 60_000 + 60_000
            here = [(a, b) for a, b in own if a < high and b > low]
            peak = max(sum(a <= t < b for a, b in here) for t in {low, *(a for a, _ in here if a >= low)})
            time = sum(min(b, high) - max(a, low) for a, b in here)
            found[key, minute * 60] = (sum(a >= low for a, _ in here), peak, pytest.approx(time / 60_000))
    return found


def test_in_flight_equals_a_look_at_every_instant(spark):
    rng = random.Random(11)
    rows = [("a", 0, 90_000), ("a", 70_000, 80_000), ("b", -60_000, 0), ("b", 0, 60_000), ("b", 60_000, 60_001), (None, -1, 1)]
    rows += [(rng.choice(["c", "d", None]), s, s + rng.choice([1, 500, 60_000, 10**7, rng.randint(1, 200_000)]))
             for s in (rng.randrange(-300_000, 600_000, 5_000) for _ in range(400))]
    found = {tuple(r)[:2]: tuple(r)[2:] for r in load.in_flight(spark.createDataFrame(rows, "key string, start_ms long, stop_ms long")).collect()}
    assert found == swept(rows)
    assert found["a", 0][1:] == (1, 1.0) and found["a", 60][1] == 2


def test_longest_times_do_not_overflow(spark):
    rows = spark.createDataFrame([("a", -2**63, 2**63 - 1)], "key string, start_ms long, stop_ms long")
    assert load.in_flight(rows).first().peak == 1


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_hosts_in_flight_count_each_message_once(spark, data_root, table):
    data = f"{data_root}/{table}"
    messages = {(r.key, r.value) for r in read_trace_records(spark, data).collect()}
    requests = [(key, s["start_ms"], s["stop_ms"]) for key, value in messages for s in decode(value)[2]
                if s["kind"] == "server" and s["start_ms"] < s["stop_ms"]]
    assert {tuple(r)[:2]: tuple(r)[2:] for r in load.requests_in_flight(spark, data).collect()} == swept(requests)


@pytest.mark.parametrize("table", ["odd", "sf0.01"])
def test_unfinished_work_equals_a_walk_through_each_message(spark, data_root, table):
    data = f"{data_root}/{table}"
    bad = {tuple(r) for r in topic.trace_errors(spark, data).select("topic", "partition", "offset").collect()}
    records = defaultdict(list)
    for r in topic.trace_annotations(spark, data).collect():
        if (r.topic, r.partition, r.offset) not in bad:
            records[r.topic, r.partition, r.offset].append(r)
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for rows in records.values():
        path, still_open = None, defaultdict(list)
        for r in sorted(rows, key=lambda r: r.pos):
            path = r.request_path if r.type == "SR" else path
            if r.type in ("SR", "CS"):
                counts = expected[r.timestamp_ms // 3_600_000 * 3600, path]
                counts[2 * (r.type == "CS")] += 1
                counts[2 * (r.type == "CS") + 1] += 1
                still_open[r.type, r.sequence].append(counts)
            elif still_open["SR" if r.type == "SS" else "CS", r.sequence]:
                still_open["SR" if r.type == "SS" else "CS", r.sequence].pop()[1 if r.type == "SS" else 3] -= 1
    found = {tuple(r)[:2]: list(r)[2:] for r in load.unfinished_requests(spark, data).collect()}
    assert found == expected and sum(map(sum, found.values())) > 0
