"""The Spark decoder agrees with a sequential brute-force decoder on every real and odd message."""

import pytest

from spantally.functions.trace import FAULT, ITEMS, decode_traces, span_array
from spantally.operators.spans import ANNOTATION_FIELDS
from tests.trace_model import decode, last_closed

SPAN_KEYS = ("close_pos", "kind", "label", "start_ms", "stop_ms", "duration_ms", "epoch_second", "uri",
             "http_status", "exception_message")


def _spark_decoded(spark, path, server_uri="path"):
    df = spark.read.parquet(path).select("offset", "partition", "value")
    dec = decode_traces(df, server_uri=server_uri)
    return dec.select("partition", "offset", "value", FAULT, ITEMS,
                      span_array(dedupe=False).alias("all"), span_array(dedupe=True).alias("dedup")).collect()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("server_uri", ["path", "path_query"])
def test_decoder_matches_sequential_model(spark, data_root, folder, server_uri):
    rows = _spark_decoded(spark, f"{data_root}/{folder}/trace_records.parquet", server_uri)
    assert rows
    faults = 0
    for r in rows:
        fault, anns, spans = decode(r["value"], server_uri)
        got_fault = None if r[FAULT] is None else (r[FAULT]["pos"], r[FAULT]["reason"])
        assert got_fault == fault, r["value"]
        faults += fault is not None
        got_anns = [{k: a[k] for k in ANNOTATION_FIELDS} for a in r[ITEMS]]
        assert got_anns == anns, r["value"]
        got_all = [{k: s[k] for k in SPAN_KEYS} for s in r["all"]]
        assert got_all == spans, r["value"]
        got_dedup = [{k: s[k] for k in SPAN_KEYS} for s in r["dedup"]]
        assert got_dedup == last_closed(spans), r["value"]
    assert faults > 0
