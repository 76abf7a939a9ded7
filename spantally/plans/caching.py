"""What a cache of search results in front of the service would save."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.functions.formats import is_failure
from spantally.functions.trace import ITEMS, decode_traces
from spantally.operators.spacing import bin_of, spaced
from spantally.operators.spans import explode_rows
from spantally.sources.tables import RECORD_KEY, read_trace_records

# Each server span with the query of the SR that opened it.
_SEARCHES_SQL = f"""filter(transform(filter({ITEMS}, s -> s.kind = 'server' AND s.uri IS NOT NULL), s -> named_struct(
  'close_pos', s.pos, 'uri', s.uri, 'start_ms', s.start_ms, 'duration_ms', s.duration_ms, 'http_status', s.http_status,
  'query', filter({ITEMS}, o -> o.pos = s.open_pos)[0].request_query)), s -> s.query IS NOT NULL)"""


def result_cache_savings(spark: SparkSession, data_dir: str, ttl_ms: int = 3_600_000) -> DataFrame:
    """Per path, the requests a result cache would answer and the server time they took.

    Requests with equal path and query share an entry.  It answers them for
    ``ttl_ms`` after the successful request that filled it; the next successful one after that
    fills it again.  Failed requests never fill it.
    """
    decoded = decode_traces(read_trace_records(spark, data_dir).select(*RECORD_KEY, "value"))
    spans = explode_rows(decoded, RECORD_KEY, F.expr(_SEARCHES_SQL), "_s")
    start = F.col("_s.start_ms")
    requests = spans.select(
        F.sha2(F.to_json(F.struct("_s.uri", "_s.query")), 256).alias("key"), "_s.uri", start.alias("at"), bin_of(start, ttl_ms).alias("bin"),
        F.struct(*RECORD_KEY, "_s.close_pos").alias("place"), "_s.duration_ms", is_failure(F.col("_s.http_status")).alias("failed")).distinct()
    able = requests.where("NOT failed").groupBy("key", "at").agg(F.min("place").alias("place"))
    fills = able.join(spaced(able, ttl_ms), ["key", "at"])
    # A fill answers requests of its own stretch of time and of the next one, so a stretch sees two fills at most.
    reach = F.array(bin_of(F.col("at"), ttl_ms), F.try_add(bin_of(F.col("at"), ttl_ms), F.lit(ttl_ms)))
    seen = fills.withColumn("bin", F.explode(reach)).groupBy("key", "bin").agg(F.collect_list(F.struct("at", "place")).alias("fills"))
    own = F.struct("at", "place")
    hit = F.coalesce(F.exists("fills", lambda f: (f < own) & (F.try_subtract(F.col("at"), f["at"]) <= ttl_ms)), F.lit(False))
    saved = F.when(F.count_if("hit") == 0, F.lit(0)).otherwise(F.try_sum(F.when(F.col("hit"), F.col("duration_ms"))))
    return (requests.join(seen, ["key", "bin"], "left").withColumn("hit", hit).groupBy("uri")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if("hit").alias("hits"), F.try_sum("duration_ms").alias("server_ms"),
                 saved.cast("long").alias("saved_ms")))
