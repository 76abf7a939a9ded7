"""Approximate and sampled answers stay inside their stated bounds, checked against exact computations."""

from pyspark.sql import functions as F

from spantally.plans import search, topic


def test_heavy_hitters_bounds(spark, data_root):
    d = f"{data_root}/sf0.01"
    sr = search.server_receives(spark, d).where(F.col("request_query").isNotNull())
    n = sr.count()
    exact = {r[0]: r[1] for r in sr.groupBy("request_query").count().collect()}
    got = {r["query"]: r["est_count"] for r in search.heavy_hitter_queries_approx(spark, d).collect()}
    for q, f in exact.items():
        if f >= 0.001 * n:
            assert q in got
        if f < 0.0005 * n:
            assert q not in got
    for q, est in got.items():
        assert abs(est - exact[q]) <= 0.0005 * n


def test_heavy_hitters_are_those_at_or_above_the_support(spark, data_root):
    d = f"{data_root}/sf0.01"
    queries = search.server_receives(spark, d).where(F.col("request_query").isNotNull()).groupBy("request_query").count().collect()
    n, most = sum(r[1] for r in queries), max(r[1] for r in queries)
    for support in (most * 0.8 / n, most * 1.2 / n):
        got = {r["query"]: r["est_count"] for r in search.heavy_hitter_queries_approx(spark, d, support).collect()}
        assert got == {r[0]: r[1] for r in queries if r[1] >= support * n}


def test_distinct_queries_within_five_percent(spark, data_root):
    d = f"{data_root}/sf0.01"
    sr = search.server_receives(spark, d)
    hour = (F.floor(F.col("timestamp_ms") / 3_600_000) * 3600).cast("long")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in sr.groupBy(hour.alias("h"), "request_path").agg(
        F.count(F.lit(1)), F.count_distinct("request_query")).collect()}
    got = {(r[0], r[1]): (r[2], r[3]) for r in search.distinct_queries_approx(spark, d).collect()}
    assert got.keys() == exact.keys()
    for k, (n, dq) in exact.items():
        assert got[k][0] == n
        assert abs(got[k][1] - dq) <= 0.05 * dq
        assert (got[k][1] == 0) == (dq == 0)


def test_sample_sizes(spark, data_root):
    d = f"{data_root}/odd"
    spans = topic.topic_spans(spark, d, dedupe=False, distinct=True, kinds=("server",))
    n = {r[0]: r[1] for r in spans.where(F.col("uri").isNotNull()).groupBy("uri").agg(
        F.count_distinct("topic", "partition", "offset")).collect()}
    sample = search.trace_sample_by_uri(spark, d)
    got = {r[0]: r[1] for r in sample.groupBy("uri").count().collect()}
    assert got == {u: min(20, c) for u, c in n.items()}
    assert sample.count() == sample.select("uri", "topic", "partition", "offset").distinct().count()
    again = search.trace_sample_by_uri(spark, d)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))
