"""Latency jobs over any DataFrame of raw trace messages (``message_id``, ``value``).

The topic and archive jobs read stored tables; these take messages from any
source (a replay, another team's table, generated workloads) and do the same
work on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from spantally.functions.trace import decode_traces
from spantally.operators.spans import fault_rows, span_rows
from spantally.operators.stats import latency_stats
from spantally.sources.tables import spread


def message_latency_stats(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Min, max, count and total span latency per (epoch_second, uri), last-closed-wins per message."""
    return latency_stats(span_rows(decode_traces(spread(messages.select(value_col)), value_col), [], dedupe=True))


def message_errors(messages: DataFrame, id_cols: tuple[str, ...] = ("message_id",), value_col: str = "value") -> DataFrame:
    """First fault (position and reason) of every faulted message."""
    return fault_rows(decode_traces(spread(messages.select(*id_cols, value_col)), value_col), list(id_cols))
