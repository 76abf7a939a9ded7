"""Critical paths, failure propagation, deploy comparison and the reduced topic copy, against the sequential decoder."""

import json
import math
import re

from spantally.plans import requests, retention, rollups, topic
from spantally.sources.tables import read_trace_records
from tests.trace_model import decode


def _requests(spark, d):
    """Every server span of the distinct records, with the calls that closed inside it."""
    for t, p, o, v in {(r.topic, r.partition, r.offset, r.value) for r in read_trace_records(spark, d).collect()}:
        _, anns, spans = decode(v)
        for s in spans:
            if s["kind"] == "server":
                opened = max(a["pos"] for a in anns if a["type"] == "SR" and a["pos"] < s["close_pos"])
                yield (t, p, o, s["close_pos"]), s, [c for c in spans if c["kind"] == "client" and opened < c["close_pos"] < s["close_pos"]]


def _failed(span):
    return span["http_status"] == "null" or bool(re.fullmatch(r"5[0-9][0-9](\.0)?", span["http_status"]))


def test_call_chains(spark, data_root):
    want = {}
    for key, s, calls in _requests(spark, f"{data_root}/sf0.001"):
        left = [c for c in calls if s["start_ms"] <= c["start_ms"] < c["stop_ms"] <= s["stop_ms"]]
        chain = []
        while left:
            chain.insert(0, max(left, key=lambda c: (c["stop_ms"], -c["start_ms"], c["close_pos"])))
            left = [c for c in left if c["stop_ms"] <= chain[0]["start_ms"]]
        slowest = max(reversed(chain), key=lambda c: c["duration_ms"], default={"uri": None, "duration_ms": None})
        want[key] = (s["uri"], s["duration_ms"], [(c["close_pos"], c["uri"], c["duration_ms"]) for c in chain],
                     s["duration_ms"] - sum(c["duration_ms"] for c in chain), slowest["uri"], slowest["duration_ms"])
    rows = requests.slow_call_chains(spark, f"{data_root}/sf0.001").collect()
    assert {tuple(r[:4]): (r[4], r[5], [tuple(c) for c in r[6]], *r[7:]) for r in rows} == want
    assert len(rows) == len(want) and any(len(r.chain) > 1 for r in rows)


def test_failure_propagation(spark, data_root):
    want = {}
    for _, s, calls in _requests(spark, f"{data_root}/sf0.001"):
        for service in {c["uri"] for c in calls}:
            n = want.setdefault((s["uri"], service), [0, 0, 0, 0])
            hit = any(_failed(c) for c in calls if c["uri"] == service)
            n[0] += 1
            n[1] += hit
            n[2] += hit and _failed(s)
            n[3] += not hit and _failed(s)
    got = {(r[0], r[1]): r[2:] for r in requests.failure_propagation(spark, f"{data_root}/sf0.001").collect()}
    assert got == {k: (n, h, hf, sf, hf / h if h else None, sf / (n - h) if n > h else None) for k, (n, h, hf, sf) in want.items()}


def test_deploy_comparison_against_all_pairs(spark, data_root):
    d, deploy = f"{data_root}/sf0.001", 1772449200000
    spans = {}
    for r in topic.trace_spans_all(spark, d).collect():
        spans.setdefault((r.kind, r.uri), ([], []))[r.start_ms >= deploy].append(r.duration_ms)
    rows = {(r.kind, r.uri): r for r in rollups.latency_before_after_deploy(spark, d).collect()}
    assert rows.keys() == spans.keys()
    for key, (before, after) in spans.items():
        r, b, a, every = rows[key], len(before), len(after), before + after
        middle = [sorted(x)[(len(x) - 1) // 2] if x else None for x in (before, after)]
        assert (r.before_spans, r.after_spans, r.before_p50_ms, r.after_p50_ms) == (b, a, *middle)
        if not a * b:
            assert r.slower_share is None and r.z is None
            continue
        w = sum((y > x) + (y == x) / 2 for x in before for y in after)
        assert math.isclose(r.slower_share, w / (a * b))
        n, ties = a + b, sum(every.count(v) ** 3 - every.count(v) for v in set(every))
        if len(set(every)) == 1:
            assert r.z is None
        else:
            assert math.isclose(r.z, (w - a * b / 2) / math.sqrt(a * b / 12 * (n + 1 - ties / (n * (n - 1)))), abs_tol=1e-9)


def test_reduced_copy_serves_the_latency_jobs(spark, data_root, scratch):
    for name in ("odd", "sf0.001"):
        d, copy = f"{data_root}/{name}", f"{scratch}/{name}"
        rows = retention.trace_copy_without_client_data(spark, d, f"{copy}/trace_records.parquet").collect()
        assert len(rows) == read_trace_records(spark, d).select("topic", "partition", "offset").distinct().count()
        for job, dropped in ((topic.trace_spans, []), (topic.trace_annotations, ["request_query"]), (topic.trace_errors, ["value"])):
            a, b = job(spark, d).drop(*dropped), job(spark, copy).drop(*dropped)
            assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
        for r in rows:
            message = json.loads(r.value) if r.value is not None else {}
            assert message.keys() <= {"trace"}
            trace = message.get("trace")
            for a in (trace.get("annotations") or [] if isinstance(trace, dict) else []):
                assert a.keys() <= {*retention.ANNOTATION_KEYS, "custom"}
                assert a.get("custom", {}).keys() <= set(retention.CUSTOM_KEYS)
