"""More jobs against plain-Python brute force over the sequential decoder's output."""

import math
import re

from spantally.plans import models, requests, rollups
from spantally.sources.tables import read_trace_records
from tests.trace_model import decode


def _all_rows(spark, d):
    return [r["value"] for r in read_trace_records(spark, d).select("value").collect()]


def _status_class(s):
    if re.fullmatch(r"[1-5][0-9][0-9](\.0)?", s or ""):
        return s[0] + "xx"
    return "exception" if s == "null" else "other"


def test_dependency_edges(spark, data_root):
    d = f"{data_root}/odd"
    want = {}
    for v in _all_rows(spark, d):
        _, anns, spans = decode(v)
        for c in spans:
            if c["kind"] != "client":
                continue
            srs = [a for a in anns if a["type"] == "SR" and a["pos"] < c["close_pos"]]
            caller = srs[-1]["request_path"] if srs else None
            n, lo, hi, tot, bad = want.get((caller, c["uri"]), (0, None, None, 0, 0))
            x = c["duration_ms"]
            want[(caller, c["uri"])] = (n + 1, x if lo is None else min(lo, x), x if hi is None else max(hi, x),
                                        tot + x, bad + (_status_class(c["http_status"]) in ("5xx", "exception")))
    got = {(r[0], r[1]): tuple(r[2:]) for r in requests.dependency_edges(spark, d).collect()}
    assert got == want


def test_error_rate_and_exceptions(spark, data_root):
    d = f"{data_root}/odd"
    rates, firsts = {}, {}
    for v in _all_rows(spark, d):
        _, _, spans = decode(v)
        for s in spans:
            if s["exception_message"] is not None:
                line = s["exception_message"].split("\n", 1)[0]
                line = line[:-1] if line.endswith("\r") else line
                firsts.setdefault(s["uri"], {}).setdefault(line, 0)
                firsts[s["uri"]][line] += 1
            if s["kind"] == "server":
                key = (s["epoch_second"] - s["epoch_second"] % 60, s["uri"])
                n, e = rates.get(key, (0, 0))
                rates[key] = (n + 1, e + (_status_class(s["http_status"]) in ("5xx", "exception")))
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rollups.error_rate_by_uri_minute(spark, d).collect()}
    assert got == {k: (n, e, e / n) for k, (n, e) in rates.items()}
    want_top = {}
    for uri, counts in firsts.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:5]
        for i, (line, c) in enumerate(ranked, 1):
            want_top[(uri, i)] = (line, c)
    got_top = {(r[0], r[1]): (r[2], r[3]) for r in rollups.exception_top_messages(spark, d).collect()}
    assert got_top == want_top


def test_ewma_and_rate_anomalies(spark, data_root):
    d = f"{data_root}/sf0.01"
    minutes = sorted((r["uri"], r["minute_second"], r["avg_ms"]) for r in rollups.latency_by_minute(spark, d).collect()
                     if r["uri"] is not None and r["avg_ms"] is not None)
    want, prev_uri, ewma = {}, None, None
    for uri, m, avg in minutes:
        if uri != prev_uri:
            want[(uri, m)] = (avg, avg, None)
            ewma, prev_uri = avg, uri
            continue
        ratio = None if ewma == 0 else avg / ewma
        ewma = 0.2 * avg + 0.8 * ewma
        want[(uri, m)] = (avg, ewma, ratio)
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in models.latency_ewma_baseline(spark, d).collect()}
    assert got.keys() == want.keys()
    for k, (a, e, q) in want.items():
        ga, ge, gq = got[k]
        assert math.isclose(ga, a, rel_tol=1e-12) and math.isclose(ge, e, rel_tol=1e-12)
        assert (gq is None) == (q is None) and (q is None or math.isclose(gq, q, rel_tol=1e-12))

    counts = {}
    for v in _all_rows(spark, d):
        for s in decode(v)[2]:
            if s["kind"] == "server" and s["uri"] is not None:
                key = (s["uri"], s["epoch_second"] - s["epoch_second"] % 60)
                counts[key] = counts.get(key, 0) + 1
    per_uri = {}
    for (u, m), c in counts.items():
        per_uri.setdefault(u, {})[m] = c
    want_z = set()
    for u, series in per_uri.items():
        first, last = min(series), max(series)
        # every other minute has an all-zero prior hour, so a zero deviation
        candidates = {m + 60 * j for m in series for j in range(61) if m + 60 * j <= last}
        for m in sorted(candidates):
            k = (m - first) // 60
            if k < 30:
                continue
            base = [series.get(m - 60 * j, 0) for j in range(1, min(60, k) + 1)]
            mean = sum(base) / len(base)
            std = math.sqrt(sum((b - mean) ** 2 for b in base) / len(base))
            if std > 1e-9 and abs((series.get(m, 0) - mean) / std) > 3:
                want_z.add((u, m))
    got_z = {(r[0], r[1]) for r in models.request_rate_anomalies(spark, d).collect()}
    assert got_z == want_z
