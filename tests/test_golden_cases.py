"""Hand-written single-message cases of the pairing, dedupe and fault rules.

All messages here are made up for the test.
"""

import json

import pytest
from pyspark.sql import functions as F

from spantally.functions.trace import FAULT, decode_traces, span_array

ABSENT = object()


def SR(t, path=ABSENT):
    a = {"type": "SR", "timestamp": t if not isinstance(t, int) else str(t), "custom": {}}
    if path is not ABSENT:
        a["custom"]["httpRequestPath"] = path
    return a


def SS(t, status=200, exc=ABSENT):
    c = {} if status is ABSENT else {"httpStatusCode": status}
    if exc is not ABSENT:
        c["exceptionMessage"] = exc
    return {"type": "SS", "timestamp": str(t), "custom": c}


def CS(t, seq):
    return {"type": "CS", "timestamp": str(t), "sequence": seq}


def CR(t, seq, uri, status=200, exc=ABSENT):
    c = {"serviceUri": uri, "httpStatusCode": status}
    if exc is not ABSENT:
        c["exceptionMessage"] = exc
    return {"type": "CR", "timestamp": str(t), "sequence": seq, "custom": c}


def msg(*anns):
    return json.dumps({"trace": {"annotations": list(anns)}})


G1 = msg(SR(1000, "/a"), SS(1250))
CASES = {
    "G1": (G1, [(1, "/a", 250)], None),
    "G2": (msg(SR(1000, "/a"), CS(1010, "1"), CS(1020, "2"), CR(1050, "2", "/y"), CR(1100, "1", "/x"), SS(1200)),
           [(1, "/y", 30), (1, "/x", 90), (1, "/a", 200)], None),
    "G3": (msg(SR(1999, "/a"), SS(4000)), [(1, "/a", 2001)], None),
    "G4": (msg(CS(1000, "1"), CS(1100, "2"), CR(1150, "2", "/x"), CR(1300, "1", "/x")), [(1, "/x", 300)], None),
    "G5": (msg(CS(1000, "1"), CR(1010, "1", "/x"), CS(2000, "1"), CR(2020, "1", "/x")),
           [(1, "/x", 10), (2, "/x", 20)], None),
    "G6": (msg(SR(1000, "/a"), CS(1010, "1"), CR(1020, "1", "/a"), SS(1100)), [(1, "/a", 100)], None),
    "G7": (msg(SR(1000, "/a"), SR(2000, "/b"), SS(2100)), [(2, "/b", 100)], None),
    "G8": (msg(CS(1000, "1"), CR(1010, "1", "/x"), CR(1030, "1", "/y")), [(1, "/x", 10), (1, "/y", 30)], None),
    "G9": (msg(SR(1000, "/a"), CS(1010, "1"), CR(1020, "1", "/x"), CR(1030, "9", "/y"), SS(1100)),
           [(1, "/x", 10)], (3, "unmatched_close")),
    "G10": (msg(SR(1000, "/a"), CS(1010, "1"), SS(1100)), [(1, "/a", 100)], None),
    "G11": (msg(SR(1000, "/a"), {"type": "ss"}, SS(1100)), [(1, "/a", 100)], None),
    "G12": (msg(SR(1000, "/a"), {}, SS(1100)), [], (1, "bad_type")),
    "G13": (msg({"type": "SR", "timestamp": 1000, "custom": {"httpRequestPath": "/a"}}, SS(1100)), [],
            (0, "bad_timestamp")),
    "G14": (msg(SR(" 1000", "/a"), SS(1100)), [], (0, "bad_timestamp")),
    "G15": (msg(SR(1000, "/a"), SS(1100, "null", "boom")), [(1, "/a", 100)], None),
    "G16": (msg(SR(1000, "/a"), SS(1100, None)), [], (1, "missing_exception")),
    "G17": (msg(SR(1000, "/a"), SS(1100, ABSENT, "boom")), [], (1, "missing_status")),
    "G18": (msg(SR(1000, "/a"), SS(1100, 500, "boom")), [(1, "/a", 100)], None),
    "G19": (msg(SR(1000, "/a"), SS(1100, "null", None)), [(1, "/a", 100)], None),
    "G20": (msg(SR(1000, None), SS(1100)), [(1, None, 100)], None),
    "G21": (msg(SR(1000), SS(1100)), [], (0, "missing_uri")),
    "G22": (msg(CS(1000, 1), CS(1100, 2), CR(1150, 1, "/x")), [(1, "/x", 50)], None),
    "G23": (msg(SR(2000, "/a"), SS(1900)), [(2, "/a", -100)], None),
    "G24": (msg(SR(-1500, "/a"), SS(-1400)), [(-1, "/a", 100)], None),
    "G25": (msg(SS(1100), SR(1000, "/a")), [], (0, "unmatched_close")),
    "G26": (G1[:-1], [], (None, "invalid_json")),
    "G27": (G1 + " junk", [(1, "/a", 250)], None),
    "G28": ('{"trace":{},' + G1[1:], [(1, "/a", 250)], None),
    "G29": (None, [], (None, "invalid_json")),
    "G30": ("", [], (None, "invalid_json")),
    "G31": ("{}", [], (None, "missing_trace")),
    "G32": ('{"trace":{}}', [], (None, "missing_annotations")),
    "G33": ("[" + G1 + "]", [], (None, "missing_trace")),
    "G34": (G1.replace('"', "'"), [], (None, "invalid_json")),
    "G35": ('{"trace":{"annotations":[]}}', [], None),
    "G36": ('{"trace":{"annotations":null}}', [], None),
    "object annotations": ('{"trace":{"annotations":{"a":1}}}', [], (None, "missing_annotations")),
}


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(name, value) for name, (value, _, _) in CASES.items()]
    df = spark.createDataFrame(rows, "name string, value string")
    out = decode_traces(df).select("name", FAULT, span_array(dedupe=True).alias("spans")).collect()
    return {r["name"]: r for r in out}


@pytest.mark.parametrize("name", list(CASES))
def test_case(decoded, name):
    _, spans, fault = CASES[name]
    r = decoded[name]
    got_fault = None if r[FAULT] is None else (r[FAULT]["pos"], r[FAULT]["reason"])
    assert got_fault == fault
    assert [(s["epoch_second"], s["uri"], s["duration_ms"]) for s in r["spans"]] == spans


def test_status_and_label_rendering(spark):
    value = msg(SR(1000, "/a"), CS(1001, 7), CS(1001, "7"), CR(1002, 7, "/x", 200.0), CR(1003, "7", "/y", {"a": 1}),
                SS(1100, True))
    df = spark.createDataFrame([(value,)], "value string")
    spans = decode_traces(df).select(F.explode(span_array()).alias("s")).select("s.*").collect()
    assert [(s["label"], s["http_status"]) for s in spans] == [
        ("CS/CR null", "200.0"), ("CS/CR 7", ""), ("Complete Search Query", "true")]
