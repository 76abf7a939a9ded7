"""Common orders of calls against all orders that each request follows."""

from collections import Counter, defaultdict

import pytest

from spantally.plans.orders import call_orders, common_call_orders
from spantally.plans.topic import client_spans, server_spans, trace_annotations

CALLS = "calls array<struct<uri: string, start_ms: long, stop_ms: long>>"


def followed(calls):
    """Every order of services that a request with these calls follows."""
    found, todo = set(), [((), None)]
    while todo:
        order, reach = todo.pop()
        for uri, start, stop in calls:
            if reach is None or start >= reach:
                found.add((*order, uri))
                todo.append(((*order, uri), stop))
    return {order for order in found if len(order) > 1}


def test_overlapping_calls_are_in_no_order(spark):
    rows = [([("A", 0, 10), ("B", 5, 20), ("C", 20, 30)],), ([("A", 0, 1), ("A", 1, 2), ("A", 2, 3)],), ([],), ([],)]
    found = {tuple(r.services): (r.requests, r.share) for r in call_orders(spark.createDataFrame(rows, CALLS), 0.25).collect()}
    assert found == dict.fromkeys([("A", "C"), ("B", "C"), ("A", "A"), ("A", "A", "A")], (1, 0.25))
    assert call_orders(spark.createDataFrame([], CALLS), 0.25).count() == 0


@pytest.mark.parametrize(("table", "min_share"), [("odd", 0.01), ("sf0.001", 0.002)])
def test_orders_equal_those_of_every_request(spark, data_root, table, min_share):
    data = f"{data_root}/{table}"
    opened, calls = defaultdict(list), defaultdict(list)
    for r in trace_annotations(spark, data).where("type = 'SR'").collect():
        opened[r.topic, r.partition, r.offset].append(r.pos)
    for r in client_spans(spark, data).where("uri IS NOT NULL AND start_ms < stop_ms").collect():
        calls[r.topic, r.partition, r.offset].append(r)
    requests, expected = server_spans(spark, data).collect(), Counter()
    for s in requests:
        record = s.topic, s.partition, s.offset
        start = max(p for p in opened[record] if p < s.close_pos)
        expected.update(followed([(c.uri, c.start_ms, c.stop_ms) for c in calls[record]
                                  if start < c.close_pos < s.close_pos and c.start_ms >= s.start_ms and c.stop_ms <= s.stop_ms]))
    found = {tuple(r.services): r.requests for r in common_call_orders(spark, data, min_share).collect()}
    assert found == {order: n for order, n in expected.items() if n / len(requests) >= min_share}
