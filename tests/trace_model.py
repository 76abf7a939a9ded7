"""A plain sequential decoder of trace messages, used as the brute-force check of the Spark chain.

It walks each message's annotations one by one with ordinary dictionaries, the
way a single-threaded consumer would, and reports the same fields as the Spark
decoder: the first fault, the typed annotations before it and the spans.
"""

from __future__ import annotations

import json
import math
import re
from decimal import Decimal

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1
_TS = re.compile(r"\A[+-]?[0-9]+\Z")


class Fault(Exception):
    def __init__(self, reason: str, pos: int | None = None):
        super().__init__(reason)
        self.reason, self.pos = reason, pos


def _reject_constant(name):
    raise ValueError(name)


def parse_first_value(text):
    """The first JSON value of ``text``; trailing text is ignored, a repeated key keeps its last value."""
    if text is None:
        raise ValueError("null")
    decoder = json.JSONDecoder(parse_constant=_reject_constant)
    stripped = text.lstrip(" \t\r\n")
    value, _ = decoder.raw_decode(stripped)
    return value


def java_double(x: float) -> str:
    """``Double.toString`` of a finite double: plain between 1e-3 and 1e7, else ``d.dddE<n>``."""
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        return r if "." in r else r + ".0"
    sign, digits, exponent = Decimal(repr(x)).normalize().as_tuple()
    text = "".join(map(str, digits))
    mantissa = text[0] + "." + (text[1:] or "0")
    return ("-" if sign else "") + f"{mantissa}E{len(digits) - 1 + exponent}"


def render(v) -> str:
    """A JSON value printed as a status code or exception message is logged."""
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, int):
        return str(v)
    if isinstance(v, float):
        return java_double(v)
    if isinstance(v, str):
        return v
    return ""


def _ts(a: dict, pos: int) -> int:
    t = a.get("timestamp")
    if not isinstance(t, str) or not _TS.match(t):
        raise Fault("bad_timestamp", pos)
    n = int(t)
    if not LONG_MIN <= n <= LONG_MAX:
        raise Fault("bad_timestamp", pos)
    return n


def _text(v):
    return v if isinstance(v, str) else None


def _java_div(a: int, b: int) -> int:
    q = abs(a) // abs(b)
    return q if (a >= 0) == (b > 0) else -q


def decode(value, server_uri: str = "path"):
    """Return ``(fault, annotations, spans)`` for one message.

    ``fault`` is ``(pos, reason)`` or None; annotations are dicts of the typed
    SR/SS/CS/CR annotations before the fault; spans are dicts of all spans.
    """
    anns_out, spans = [], []
    try:
        try:
            root = parse_first_value(value)
        except (ValueError, RecursionError):
            raise Fault("invalid_json")
        if not isinstance(root, dict) or "trace" not in root:
            raise Fault("missing_trace")
        trace = root["trace"]
        if not isinstance(trace, dict) or "annotations" not in trace:
            raise Fault("missing_annotations")
        anns = trace["annotations"]
        if isinstance(anns, dict):
            raise Fault("missing_annotations")
        if not isinstance(anns, list):
            anns = []
        sr = None
        cs = {}
        for pos, a in enumerate(anns):
            typ = a.get("type") if isinstance(a, dict) else None
            if not isinstance(typ, str):
                raise Fault("bad_type", pos)
            if typ not in ("SR", "SS", "CS", "CR"):
                continue
            custom = a.get("custom")
            custom = custom if isinstance(custom, dict) else {}
            row = dict(pos=pos, type=typ, timestamp_ms=None, sequence=None, request_path=None, request_query=None,
                       service_uri=None, http_status=None, exception_message=None)
            if typ == "SR":
                ts = _ts(a, pos)
                if "httpRequestPath" not in custom:
                    raise Fault("missing_uri", pos)
                if server_uri == "path_query" and "httpRequestQuery" not in custom:
                    raise Fault("missing_uri", pos)
                path, query = _text(custom.get("httpRequestPath")), _text(custom.get("httpRequestQuery"))
                row.update(timestamp_ms=ts, request_path=path, request_query=query)
                uri = path if server_uri == "path" else f"{path if path is not None else 'null'}?{query if query is not None else 'null'}"
                sr = (ts, uri)
            elif typ == "CS":
                if "sequence" not in a:
                    raise Fault("missing_sequence", pos)
                seq = a["sequence"] if isinstance(a["sequence"], str) else "null"
                ts = _ts(a, pos)
                cs[seq] = ts
                row.update(timestamp_ms=ts, sequence=seq)
            else:
                if typ == "CR":
                    if "sequence" not in a:
                        raise Fault("missing_sequence", pos)
                    seq = a["sequence"] if isinstance(a["sequence"], str) else "null"
                    if seq not in cs:
                        raise Fault("unmatched_close", pos)
                    start = cs[seq]
                else:
                    if sr is None:
                        raise Fault("unmatched_close", pos)
                    start = sr[0]
                ts = _ts(a, pos)
                dur = ts - start
                if not LONG_MIN <= dur <= LONG_MAX:
                    raise Fault("bad_timestamp", pos)
                if typ == "CR":
                    if "serviceUri" not in custom:
                        raise Fault("missing_uri", pos)
                    uri = _text(custom["serviceUri"])
                    row.update(sequence=seq, service_uri=uri)
                else:
                    uri = sr[1]
                if "httpStatusCode" not in custom:
                    raise Fault("missing_status", pos)
                status = render(custom["httpStatusCode"])
                exc = None
                if status == "null":
                    if "exceptionMessage" not in custom:
                        raise Fault("missing_exception", pos)
                    exc = render(custom["exceptionMessage"])
                row.update(timestamp_ms=ts, http_status=status, exception_message=exc)
                spans.append(dict(close_pos=pos, kind="server" if typ == "SS" else "client",
                                  label="Complete Search Query" if typ == "SS" else "CS/CR " + seq,
                                  start_ms=start, stop_ms=ts, duration_ms=dur, epoch_second=_java_div(start, 1000),
                                  uri=uri, http_status=status, exception_message=exc))
            anns_out.append(row)
        fault = None
    except Fault as f:
        fault = (f.pos, f.reason)
    return fault, anns_out, spans


def last_closed(spans):
    """Keep the last-closed span per (epoch_second, uri) of one message."""
    best = {}
    for s in spans:
        best[(s["epoch_second"], s["uri"])] = s
    return sorted(best.values(), key=lambda s: s["close_pos"])
