"""Per-request structure of traces: fan-out, concurrency, downstream time, dependencies and retries.

Everything that relates the spans of one message is computed with array
functions on that message's decoded annotations, inside the map step; only the
final per-URI or per-edge aggregates shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.functions.formats import is_failure
from spantally.functions.trace import ITEMS, decode_traces
from spantally.operators.spans import explode_rows
from spantally.operators.stats import hour_of
from spantally.sources.tables import RECORD_KEY, read_trace_records

ID = list(RECORD_KEY)


def _decoded(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ()) -> DataFrame:
    """Every topic row decoded.  Jobs that count each record once collapse copies on their output rows,
    which carry the record identity and are much smaller than the messages."""
    return decode_traces(read_trace_records(spark, data_dir).select(*ID, *cols, "value"))


_FANOUT_SQL = f"""transform(array(named_struct(
    's', try_element_at(filter({ITEMS}, e -> e.kind = 'server'), -1),
    'c', filter({ITEMS}, e -> e.kind = 'client'))), m -> IF(m.s IS NULL, NULL, named_struct(
  'uri', m.s.uri,
  'server_ms', m.s.duration_ms,
  'num_client_spans', CAST(size(m.c) AS BIGINT),
  'client_total_ms', aggregate(m.c, 0L, (acc, c) -> try_add(acc, c.duration_ms)),
  'num_services', CAST(size(array_distinct(filter(transform(m.c, c -> c.uri), u -> u IS NOT NULL))) AS BIGINT))))[0]"""


def request_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request record: its last server span and how many downstream calls, services and call time it used."""
    dec = _decoded(spark, data_dir)
    rows = explode_rows(dec, ID, F.array(F.expr(_FANOUT_SQL)), "_f").distinct()
    return rows.select(*ID, "_f.uri", "_f.server_ms", "_f.num_client_spans", "_f.client_total_ms", "_f.num_services")


# Peak overlap of half-open call intervals: the maximum is reached at some call's start.
_PEAK_SQL = f"""transform(array(filter({ITEMS}, e -> e.kind = 'client')), cs -> IF(size(cs) = 0, NULL, named_struct(
  'client_spans', CAST(size(cs) AS BIGINT),
  'peak', CAST(coalesce(array_max(transform(filter(cs, c -> c.timestamp_ms > c.start_ms), c ->
      size(filter(cs, d -> d.timestamp_ms > d.start_ms AND d.start_ms <= c.start_ms AND c.start_ms < d.timestamp_ms)))),
    0) AS BIGINT))))[0]"""


def concurrent_calls_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request record with downstream calls: the largest number of calls in flight at one instant."""
    dec = _decoded(spark, data_dir)
    rows = explode_rows(dec, ID, F.array(F.expr(_PEAK_SQL)), "_p").distinct()
    return rows.select(*ID, "_p.client_spans", "_p.peak")


# For each server span (stop >= start): the union length of its calls' intervals clipped
# to the server interval; calls are the client spans closed between its SR and its SS.
_COVERED_SQL = f"""transform(filter({ITEMS}, s -> s.kind = 'server' AND s.duration_ms >= 0), s -> named_struct(
  'epoch_second', s.start_ms div 1000,
  'uri', s.uri,
  'server_ms', s.duration_ms,
  'covered_ms', aggregate(
      array_sort(filter(transform(filter({ITEMS}, c -> c.kind = 'client' AND c.pos > s.open_pos AND c.pos < s.pos),
                                  c -> named_struct('a', greatest(c.start_ms, s.start_ms),
                                                    'b', least(c.timestamp_ms, s.timestamp_ms))),
                        iv -> iv.b > iv.a)),
      named_struct('reach', s.start_ms, 'total', 0L),
      (acc, iv) -> named_struct('reach', greatest(acc.reach, iv.b),
                                'total', acc.total + greatest(iv.b - greatest(iv.a, acc.reach), 0L)),
      acc -> acc.total)))"""


def downstream_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per URI and hour: server time, the part of it covered by downstream calls, and that share."""
    dec = _decoded(spark, data_dir)
    rows = explode_rows(dec, [], F.expr(_COVERED_SQL), "_s").select("_s.*")
    agg = rows.groupBy(hour_of(F.col("epoch_second")).alias("hour_second"), "uri").agg(
        F.count(F.lit(1)).alias("requests"), F.try_sum("server_ms").alias("server_ms"),
        F.try_sum("covered_ms").alias("covered_ms"))
    return agg.withColumn("share", F.when(F.col("server_ms") != 0, F.col("covered_ms") / F.col("server_ms")))


# Each client span with its caller: the request path of the latest SR before the call closed.
_EDGES_SQL = f"""transform(filter({ITEMS}, c -> c.kind = 'client'), c -> named_struct(
  'caller', aggregate({ITEMS}, CAST(NULL AS STRING), (acc, o) -> IF(o.type = 'SR' AND o.pos < c.pos, o.request_path, acc)),
  'callee', c.uri,
  'duration_ms', c.duration_ms,
  'http_status', c.http_status))"""


def dependency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Service dependency graph: calls, latency and failures per (calling path, called service)."""
    dec = _decoded(spark, data_dir)
    rows = explode_rows(dec, [], F.expr(_EDGES_SQL), "_e").select("_e.*")
    return rows.groupBy("caller", "callee").agg(
        F.count(F.lit(1)).alias("calls"), F.min("duration_ms").alias("min_ms"), F.max("duration_ms").alias("max_ms"),
        F.try_sum("duration_ms").alias("total_ms"),
        F.count(F.when(is_failure(F.col("http_status")), 1)).alias("failed_calls"))


# Calls per distinct non-null service URI within one message.
_CALLS_PER_URI_SQL = f"""transform(array(filter(transform(filter({ITEMS}, c -> c.kind = 'client'), c -> c.uri),
                                         u -> u IS NOT NULL)), us ->
  transform(array_distinct(us), u -> named_struct('uri', u, 'n', CAST(size(filter(us, x -> x = u)) AS BIGINT))))[0]"""


def retry_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per downstream service: calls, requests calling it more than once, and the extra calls."""
    dec = _decoded(spark, data_dir)
    rows = explode_rows(dec, ID, F.expr(_CALLS_PER_URI_SQL), "_u").select(*ID, "_u.*").distinct()
    repeat = F.col("n") >= 2
    return rows.groupBy("uri").agg(F.sum("n").alias("calls"), F.count(F.when(repeat, 1)).alias("messages_with_repeats"),
                                   F.coalesce(F.sum(F.when(repeat, F.col("n") - 1)), F.lit(0)).cast("long")
                                   .alias("extra_calls"))


def fanout_latency_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request URI: least-squares line of server latency against the number of downstream calls.

    Uses Spark's numerically stable population (co)variance aggregates:
    slope = cov(x, y) / var(x), intercept = mean(y) - slope * mean(x),
    r2 = cov^2 / (var(x) var(y)), null when y is constant.
    """
    rows = request_fanout(spark, data_dir).where(F.col("uri").isNotNull())
    x, y = F.col("num_client_spans").cast("double"), F.col("server_ms").cast("double")
    agg = rows.groupBy("uri").agg(
        F.count(F.lit(1)).alias("n"), F.min("num_client_spans").alias("_xlo"), F.max("num_client_spans").alias("_xhi"),
        F.covar_pop(x, y).alias("_cxy"), F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"), F.min("server_ms").alias("_ylo"), F.max("server_ms").alias("_yhi"))
    fit = agg.where((F.col("n") >= 2) & (F.col("_xlo") < F.col("_xhi")))
    slope = F.col("_cxy") / F.col("_vx")
    return fit.select(
        "uri", "n", (F.col("_my") - slope * F.col("_mx")).alias("intercept_ms"), slope.alias("per_call_ms"),
        F.when(F.col("_ylo") < F.col("_yhi"), F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
        .alias("r2"))


# For each server span its critical path, built backwards: of the calls inside it, latest end first, each one
# that ends before the call after it starts.  ``~x`` reverses the order of longs without overflow.
_CHAIN_SQL = f"""transform(filter({ITEMS}, s -> s.kind = 'server'), s -> named_struct(
  'close_pos', s.pos,
  'uri', s.uri,
  'duration_ms', s.duration_ms,
  'chain', aggregate(
      array_sort(transform(
          filter({ITEMS}, c -> c.kind = 'client' AND c.pos > s.open_pos AND c.pos < s.pos AND c.start_ms < c.timestamp_ms
                               AND c.start_ms >= s.start_ms AND c.timestamp_ms <= s.timestamp_ms),
          c -> named_struct('latest', ~c.timestamp_ms, 'start_ms', c.start_ms, 'last', ~c.pos,
                            'call', named_struct('close_pos', c.pos, 'uri', c.uri, 'duration_ms', c.duration_ms)))),
      named_struct('reach', {2**63 - 1}L, 'chain', CAST(array() AS ARRAY<STRUCT<close_pos: INT, uri: STRING, duration_ms: BIGINT>>)),
      (acc, c) -> IF(~c.latest <= acc.reach, named_struct('reach', c.start_ms, 'chain', concat(array(c.call), acc.chain)), acc),
      acc -> acc.chain)))"""


def slow_call_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request, the chain of downstream calls on its critical path and the call that takes longest.

    ``own_ms`` is the request's time outside the chain.  Calls that reach beyond the request or take no time are left out.
    """
    rows = explode_rows(_decoded(spark, data_dir), ID, F.expr(_CHAIN_SQL), "_c").select(*ID, "_c.*").distinct()
    slowest = F.array_max(F.transform("chain", lambda c, i: F.struct(c["duration_ms"].alias("ms"), i.alias("place"), c["uri"].alias("uri"))))
    return rows.withColumn("_slowest", slowest).select(
        *ID, "close_pos", "uri", "duration_ms", "chain",
        F.aggregate("chain", F.col("duration_ms"), lambda left, c: left - c["duration_ms"]).alias("own_ms"),
        F.col("_slowest.uri").alias("slowest_uri"), F.col("_slowest.ms").alias("slowest_ms"))


# Each server span with every downstream call that closed between its SR and its SS.
_CALLS_SQL = f"""flatten(transform(filter({ITEMS}, s -> s.kind = 'server'), s -> transform(
  filter({ITEMS}, c -> c.kind = 'client' AND c.pos > s.open_pos AND c.pos < s.pos), c -> named_struct(
    'close_pos', s.pos, 'uri', s.uri, 'request_status', s.http_status, 'service', c.uri, 'call_status', c.http_status))))"""


def failure_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request URI and called service: how often requests fail when a call to it failed, and when none did."""
    calls = explode_rows(_decoded(spark, data_dir), ID, F.expr(_CALLS_SQL), "_c").select(
        *ID, "_c.close_pos", "_c.uri", "_c.service", is_failure(F.col("_c.request_status")).alias("failed"),
        is_failure(F.col("_c.call_status")).alias("call_failed"))
    # Repeated calls and redelivered copies collapse in the same step.
    requests = calls.groupBy(*ID, "close_pos", "uri", "service", "failed").agg(F.max("call_failed").alias("hit"))
    counts = requests.groupBy("uri", "service").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if("hit").alias("hit"),
        F.count_if(F.col("hit") & F.col("failed")).alias("hit_failed"), F.count_if(~F.col("hit") & F.col("failed")).alias("spared_failed"))
    return counts.withColumns({"hit_fail_rate": F.try_divide("hit_failed", "hit"),
                               "spared_fail_rate": F.try_divide("spared_failed", F.col("requests") - F.col("hit"))})
