"""Work at hand: requests in flight on each host, and work that started but never finished."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantally.functions.trace import FAULT, ITEMS, decode_traces
from spantally.operators.spans import explode_rows, span_rows
from spantally.sources.tables import RECORD_KEY, read_trace_records

MINUTE_MS, HOUR_MS = 60_000, 3_600_000


def _floor_div(ms: str, n: int) -> str:
    """Integral division that rounds down and does not overflow for any long."""
    return f"({ms} div {n} - IF({ms} % {n} < 0, 1, 0))"


# A request adds one at its start and takes it away at its stop.  A stop on the minute belongs to the end of the minute before.
_CHANGES_SQL = f"""inline(array(
  named_struct('minute', {_floor_div('start_ms', MINUTE_MS)}, 'at', pmod(start_ms, {MINUTE_MS}), 'change', 1L, 'started', 1L),
  named_struct('minute', {_floor_div('(stop_ms - 1)', MINUTE_MS)}, 'at', pmod(stop_ms - 1, {MINUTE_MS}) + 1, 'change', -1L, 'started', 0L)))"""


def in_flight(requests: DataFrame) -> DataFrame:
    """Requests (key, start_ms, stop_ms; start before stop) in flight per key and minute in which some start.

    Changes are summed per millisecond first, so a window over one minute of a
    key sorts at most 60,001 rows however busy the key is; the level at which a
    minute opens then takes one row per minute.  Long requests cost no more than short ones.
    """
    changes = requests.select("key", F.expr(_CHANGES_SQL)).groupBy("key", "minute", "at").agg(
        F.sum("change").alias("change"), F.sum("started").alias("started"))
    so_far = Window.partitionBy("key", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    minutes = changes.withColumn("level", F.sum("change").over(so_far)).groupBy("key", "minute").agg(
        F.sum("started").alias("started"), F.sum("change").alias("change"), F.greatest(F.max("level"), F.lit(0)).alias("rise"),
        F.sum(F.col("change") * (MINUTE_MS - F.col("at"))).alias("area"))
    before = Window.partitionBy("key").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    opening = F.coalesce(F.sum("change").over(before), F.lit(0))
    return minutes.withColumn("opening", opening).where("started > 0").select(
        "key", (F.col("minute") * 60).alias("minute_second"), "started", (F.col("opening") + F.col("rise")).alias("peak"),
        ((F.col("opening") * MINUTE_MS + F.col("area")) / MINUTE_MS).alias("avg_in_flight"))


def requests_in_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emitting host and minute: requests started, the most in flight at one instant, and their mean number.

    A message counts once for a host, however often it was sent or delivered.
    """
    records = read_trace_records(spark, data_dir).select("key", F.sha2("value", 256).alias("message"), "value")
    spans = span_rows(decode_traces(records), ["key", "message"], kinds=("server",))
    return in_flight(spans.where("start_ms < stop_ms").select("key", "message", "close_pos", "start_ms", "stop_ms").distinct())


# Places of the openers that nothing finished: each closer takes the latest open one of its kind (and sequence) away.
_OPEN_SQL = f"""transform(aggregate({ITEMS}, CAST(array() AS ARRAY<STRUCT<pos: INT, name: STRING>>), (open, e) ->
  CASE WHEN e.type = 'SR' THEN concat(array(named_struct('pos', e.pos, 'name', 'SR')), open)
       WHEN e.type = 'CS' THEN concat(array(named_struct('pos', e.pos, 'name', concat('CS ', e.sequence))), open)
       ELSE transform(array(array_position(transform(open, o -> o.name), IF(e.type = 'SS', 'SR', concat('CS ', e.sequence)))),
                      p -> filter(open, (o, i) -> i + 1 != p))[0] END), o -> o.pos)"""

# Every opener of a message without faults, with the path of the request it belongs to.
_STARTED_SQL = f"""IF({FAULT} IS NULL, transform(array({_OPEN_SQL}), open ->
  transform(filter({ITEMS}, e -> e.type IN ('SR', 'CS')), e -> named_struct(
    'pos', e.pos, 'call', e.type = 'CS', 'hour_second', {_floor_div('e.timestamp_ms', HOUR_MS)} * 3600,
    'uri', aggregate({ITEMS}, CAST(NULL AS STRING), (path, o) -> IF(o.type = 'SR' AND o.pos <= e.pos, o.request_path, path)),
    'unfinished', array_contains(open, e.pos))))[0], NULL)"""


def unfinished_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour and request path: requests and downstream calls that started, and how many of them never finished.

    Unlike in span pairing, a start is finished once at most.  Messages with a fault are left out.
    """
    decoded = decode_traces(read_trace_records(spark, data_dir).select(*RECORD_KEY, "value"))
    started = explode_rows(decoded, RECORD_KEY, F.expr(_STARTED_SQL), "_s").select(*RECORD_KEY, "_s.*").distinct()
    return started.groupBy("hour_second", "uri").agg(
        F.count_if(~F.col("call")).alias("requests"), F.count_if(~F.col("call") & F.col("unfinished")).alias("unfinished_requests"),
        F.count_if("call").alias("calls"), F.count_if(F.col("call") & F.col("unfinished")).alias("unfinished_calls"))
