"""Events that keep a distance, and what is built on them, against plain Python."""

import random
import time
from collections import defaultdict

from pyspark.sql import functions as F

from spantally.functions.formats import is_failure
from spantally.operators.spacing import spaced
from spantally.plans import topic
from spantally.plans.caching import result_cache_savings


def test_kept_events_equal_a_walk_through_each_key(spark):
    rng = random.Random(7)
    rows = [(rng.choice("aabcd"), rng.randint(-400, 900)) for _ in range(900)] + [("edge", 2**63 - 1), ("edge", 2**63 - 5), ("edge", -2**63), (None, 3)]
    expected = set()
    for key in {k for k, _ in rows if k}:
        last = None
        for at in sorted(t for k, t in rows if k == key):
            if last is None or at > last + 10:
                expected.add((key, at))
                last = at
    found = [tuple(r) for r in spaced(spark.createDataFrame(rows, "key string, at long"), 10).where("key IS NOT NULL").collect()]
    assert sorted(found) == sorted(expected)


def test_long_chains_take_few_rounds(spark):
    chain = spark.range(1000).select(F.lit("x").alias("key"), (F.col("id") * 11).alias("at"))
    start = time.time()
    assert spaced(chain, 10).count() == 1000
    assert time.time() - start < 60


def test_cache_savings_equal_a_replay_of_all_requests(spark, data_root):
    data, ttl = f"{data_root}/sf0.01", 600_000
    queries = {tuple(r)[:4]: r.request_query for r in topic.trace_annotations(spark, data).where("type = 'SR'")
               .select("topic", "partition", "offset", "pos", "request_query").collect()}
    openers = defaultdict(list)
    for t, p, o, pos in queries:
        openers[t, p, o].append(pos)
    entries, expected = defaultdict(list), defaultdict(lambda: [0, 0, 0, 0])
    for s in topic.server_spans(spark, data).withColumn("failed", is_failure(F.col("http_status"))).collect():
        record = (s.topic, s.partition, s.offset)
        query = queries[*record, max(p for p in openers[record] if p < s.close_pos)]
        if s.uri is not None and query is not None:
            entries[s.uri, query].append((s.start_ms, *record, s.close_pos, s.duration_ms, s.failed))
    for (uri, _), requests in entries.items():
        filled = None
        for start, *_, duration, failed in sorted(requests):
            hit = filled is not None and start - filled <= ttl
            if not hit and not failed:
                filled = start
            for i, more in enumerate((1, hit, duration, duration * hit)):
                expected[uri][i] += more
    found = {r.uri: list(r)[1:] for r in result_cache_savings(spark, data, ttl).collect()}
    assert found == expected and sum(r[1] for r in expected.values()) > 10
