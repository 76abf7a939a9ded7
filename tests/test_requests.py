"""Per-request array logic against brute force over the sequential decoder's spans."""

from spantally.plans import requests
from spantally.sources.tables import read_trace_records
from tests.trace_model import decode


def _messages(spark, d, distinct):
    df = read_trace_records(spark, d)
    if distinct:
        df = df.distinct()
    return [(r["topic"], r["partition"], r["offset"], r["value"]) for r in df.collect()]


def test_fanout_and_peak(spark, data_root):
    d = f"{data_root}/odd"
    want_fan, want_peak = {}, {}
    for t, p, o, v in _messages(spark, d, True):
        _, _, spans = decode(v)
        server = [s for s in spans if s["kind"] == "server"]
        client = [s for s in spans if s["kind"] == "client"]
        if server:
            last = server[-1]
            want_fan[(t, p, o)] = (last["uri"], last["duration_ms"], len(client), sum(c["duration_ms"] for c in client),
                                   len({c["uri"] for c in client if c["uri"] is not None}))
        if client:
            iv = [(c["start_ms"], c["stop_ms"]) for c in client if c["stop_ms"] > c["start_ms"]]
            peak = max((sum(1 for a, b in iv if a <= x < b) for x, _ in iv), default=0)
            want_peak[(t, p, o)] = (len(client), peak)
    got_fan = {tuple(r[:3]): tuple(r[3:]) for r in requests.request_fanout(spark, d).collect()}
    got_peak = {tuple(r[:3]): tuple(r[3:]) for r in requests.concurrent_calls_peak(spark, d).collect()}
    assert got_fan == want_fan
    assert got_peak == want_peak


def test_downstream_share(spark, data_root):
    d = f"{data_root}/odd"
    want = {}
    for _, _, _, v in _messages(spark, d, False):
        fault, anns, spans = decode(v)
        sr_pos = [a["pos"] for a in anns if a["type"] == "SR"]
        for s in spans:
            if s["kind"] != "server" or s["stop_ms"] < s["start_ms"]:
                continue
            open_pos = max(p for p in sr_pos if p < s["close_pos"])
            lo, hi = s["start_ms"], s["stop_ms"]
            calls = sorted((max(c["start_ms"], lo), min(c["stop_ms"], hi)) for c in spans
                           if c["kind"] == "client" and open_pos < c["close_pos"] < s["close_pos"])
            covered, reach = 0, lo
            for a, b in calls:
                if b > a:
                    covered += max(b - max(a, reach), 0)
                    reach = max(reach, b)
            key = (s["epoch_second"] - s["epoch_second"] % 3600, s["uri"])
            n, sm, cv = want.get(key, (0, 0, 0))
            want[key] = (n + 1, sm + s["duration_ms"], cv + covered)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in requests.downstream_time_share(spark, d).collect()}
    assert got == want


def test_record_spans_match_model(spark, data_root):
    from spantally.plans import topic
    from tests.trace_model import last_closed
    d = f"{data_root}/odd"
    want_all, want_dedup = set(), set()
    for t, p, o, v in _messages(spark, d, True):
        _, _, spans = decode(v)
        keys = ("close_pos", "kind", "label", "start_ms", "stop_ms", "duration_ms", "epoch_second", "uri",
                "http_status", "exception_message")
        want_all |= {(t, p, o, *[s[k] for k in keys]) for s in spans}
        want_dedup |= {(t, p, o, *[s[k] for k in keys]) for s in last_closed(spans)}
    assert {tuple(r) for r in topic.trace_spans_all(spark, d).collect()} == want_all
    assert {tuple(r) for r in topic.trace_spans(spark, d).collect()} == want_dedup
    assert topic.trace_spans_all(spark, d).count() == len(want_all)
