"""Random traces: the Spark decoder agrees with the sequential model.

Every message here is generated for the test.  Traces are mostly well formed
(SR, overlapping calls, SS) with random swaps, unknown annotations and
occasional fields that are missing or of the wrong JSON type.
"""

import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spantally.functions.trace import FAULT, ITEMS, decode_traces, span_array
from spantally.operators.spans import ANNOTATION_FIELDS
from tests.trace_model import decode, last_closed

SPAN_KEYS = ("close_pos", "kind", "label", "start_ms", "stop_ms", "duration_ms", "epoch_second", "uri",
             "http_status", "exception_message")
STATUSES = [200, 200, 200, 500, 200.0, "200", None, "null", {"a": 1}, True]
EXCEPTIONS = ["boom", None, 7, "", "boom\nat x"]


def _corrupt(rng: random.Random, a: dict) -> None:
    key = rng.choice(["type", "timestamp", "sequence", "custom", "status", "exception", "uri"])
    if key == "custom":
        a["custom"] = rng.choice(["x", None, [1]])
    elif key in ("status", "exception", "uri") and isinstance(a.get("custom"), dict):
        name = {"status": "httpStatusCode", "exception": "exceptionMessage", "uri": "serviceUri"}[key]
        a["custom"].pop(name, None) if rng.random() < 0.5 else a["custom"].update({name: rng.choice([None, 5])})
    elif key in a:
        a.pop(key) if rng.random() < 0.5 else a.update({key: rng.choice([None, 5, " 12", "+3"])})


def _message(rng: random.Random) -> str:
    t = rng.randint(-2500, 4000)
    anns = []
    if rng.random() < 0.9:
        path = rng.choice(["/a", "/b", "/a", None, 5])
        custom = {"httpRequestPath": path}
        if rng.random() < 0.9:
            custom["httpRequestQuery"] = rng.choice(["q=x", "q=y", None])
        anns.append({"type": "SR", "timestamp": str(t), "custom": custom})
    calls = []
    for i in range(rng.randint(0, 4)):
        seq = rng.choice(["1", "2", "3", "1", "null", 1])
        calls.append(("open", {"type": "CS", "timestamp": str(t + rng.randint(0, 50)), "sequence": seq}))
        custom = {"serviceUri": rng.choice(["/x", "/y", "/a", None]), "httpStatusCode": rng.choice(STATUSES)}
        if rng.random() < 0.5:
            custom["exceptionMessage"] = rng.choice(EXCEPTIONS)
        calls.append(("close", {"type": "CR", "timestamp": str(t + rng.randint(-5, 1500)), "sequence": seq,
                                "custom": custom}))
    opened = [c for c in calls if c[0] == "open"]
    closed = [c for c in calls if c[0] == "close"]
    body = []
    while opened or closed:
        if opened and (not closed or rng.random() < 0.6):
            body.append(opened.pop(0)[1])
        else:
            body.append(closed.pop(0)[1])
    anns += body
    if rng.random() < 0.9:
        custom = {"httpStatusCode": rng.choice(STATUSES)}
        if rng.random() < 0.6:
            custom["exceptionMessage"] = rng.choice(EXCEPTIONS)
        anns.append({"type": "SS", "timestamp": str(t + rng.randint(-50, 2500)), "custom": custom})
    for _ in range(rng.choice([0, 0, 1])):
        anns.insert(rng.randint(0, len(anns)), rng.choice([{"type": "LOG"}, {"type": "ss"}, 7, {"type": 5}]))
    if anns and rng.random() < 0.2:
        i, j = rng.randrange(len(anns)), rng.randrange(len(anns))
        anns[i], anns[j] = anns[j], anns[i]
    for a in anns:
        if isinstance(a, dict) and rng.random() < 0.04:
            _corrupt(rng, a)
    return json.dumps({"trace": {"annotations": anns}})


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.integers(0, 2 ** 32 - 1), st.sampled_from(["path", "path_query"]))
def test_random_traces_match_model(spark, seed, server_uri):
    rng = random.Random(seed)
    values = [_message(rng) for _ in range(400)]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    rows = decode_traces(df, server_uri=server_uri).select(
        "value", FAULT, ITEMS, span_array().alias("all"), span_array(dedupe=True).alias("dedup")).collect()
    assert len(rows) == len(values)
    for r in rows:
        fault, anns, spans = decode(r["value"], server_uri)
        assert (None if r[FAULT] is None else (r[FAULT]["pos"], r[FAULT]["reason"])) == fault, r["value"]
        assert [{k: a[k] for k in ANNOTATION_FIELDS} for a in r[ITEMS]] == anns, r["value"]
        assert [{k: s[k] for k in SPAN_KEYS} for s in r["all"]] == spans, r["value"]
        assert [{k: s[k] for k in SPAN_KEYS} for s in r["dedup"]] == last_closed(spans), r["value"]


def test_generator_reaches_spans_and_faults():
    rng = random.Random(3)
    outcomes, spans, dropped = set(), 0, 0
    for _ in range(2000):
        fault, _, s = decode(_message(rng))
        outcomes.add(fault[1] if fault else "clean")
        spans += len(s)
        dropped += len(s) - len(last_closed(s))
    assert spans > 2000 and dropped > 50
    assert {"clean", "unmatched_close", "bad_type", "bad_timestamp", "missing_status", "missing_exception",
            "missing_sequence", "missing_uri"} <= outcomes
