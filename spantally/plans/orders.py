"""Orders in which requests call downstream services again and again."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.functions.trace import ITEMS, decode_traces
from spantally.operators.spans import explode_rows
from spantally.sources.storage import ensure_checkpoint_dir
from spantally.sources.tables import RECORD_KEY, read_trace_records

# Each server span with the calls that lie inside it and take time.
_CALLS_SQL = f"""transform(filter({ITEMS}, s -> s.kind = 'server'), s -> named_struct('close_pos', s.pos, 'calls', transform(
  filter({ITEMS}, c -> c.kind = 'client' AND c.uri IS NOT NULL AND c.pos > s.open_pos AND c.pos < s.pos
                       AND c.start_ms < c.timestamp_ms AND c.start_ms >= s.start_ms AND c.timestamp_ms <= s.timestamp_ms),
  c -> named_struct('uri', c.uri, 'start_ms', c.start_ms, 'stop_ms', c.timestamp_ms))))"""

# Each service that can come next, with the earliest stop of a call to it: whatever follows a later call follows that one too.
_NEXT_SQL = """transform(array_distinct(transform(calls, c -> c.uri)), u -> named_struct(
  'uri', u, 'stop_ms', array_min(transform(filter(calls, c -> c.uri = u), c -> c.stop_ms))))"""


def call_orders(requests: DataFrame, min_share: float) -> DataFrame:
    """Orders of two or more services that at least ``min_share`` of the ``requests`` follow: services, requests, share.

    ``requests`` has a row each with its ``calls`` (uri, start_ms, stop_ms).  An
    order is followed when each call starts no earlier than the one before it stopped.

    Orders grow by one service a round.  A request keeps one row per common
    order it follows, with the calls that can still come, and only common orders
    grow on, as no longer one can be more common.  Orders are counted before
    they are shuffled, so a very common one is no burden.
    """
    ensure_checkpoint_dir(requests.sparkSession)
    rows = requests.select("calls").checkpoint()
    total = rows.count()
    rows = rows.where(F.size("calls") > 0).withColumn("services", F.array().cast("array<string>"))
    found = []
    while True:
        grown = rows.withColumn("next", F.explode(F.expr(_NEXT_SQL))).select(
            F.concat("services", F.array("next.uri")).alias("services"), F.expr("filter(calls, c -> c.start_ms >= next.stop_ms)").alias("calls"))
        common = grown.groupBy("services").agg(F.count(F.lit(1)).alias("requests")).where(F.col("requests") / F.lit(total) >= min_share).checkpoint()
        found.append(common)
        if common.isEmpty():
            break
        rows = grown.where(F.size("calls") > 0).join(common, "services", "left_semi").checkpoint()
    orders = reduce(DataFrame.union, found).where(F.size("services") > 1)
    return orders.select("services", "requests", (F.col("requests") / F.lit(total)).alias("share"))


def common_call_orders(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Which services requests call one after the other: candidates for one combined call or for calling in parallel."""
    decoded = decode_traces(read_trace_records(spark, data_dir).select(*RECORD_KEY, "value"))
    requests = explode_rows(decoded, RECORD_KEY, F.expr(_CALLS_SQL), "_r").select(*RECORD_KEY, "_r.*").distinct()
    return call_orders(requests, min_share)
