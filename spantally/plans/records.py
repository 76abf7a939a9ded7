"""Health of the trace topic itself: faults, arrival delay, sizes, producers, partitions and consumer offsets.

Record-level jobs work on distinct record identities (topic, partition,
offset); traffic-level jobs count every delivered row.  Timestamps are
truncated with epoch arithmetic, so results do not depend on the session time
zone.  Lookups keyed by topic partition (resume points, start offsets) are
bounded by the topic's partition count and broadcast; everything else is a
hash aggregate or a window over an already-aggregated, bounded set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantally.functions.trace import FAULT, ITEMS, decode_traces
from spantally.operators.spans import explode_rows, span_rows
from spantally.operators.stats import latency_stats
from spantally.plans.rollups import nearest_rank
from spantally.sources.storage import fresh_dir
from spantally.sources.tables import RECORD_KEY, read_consumer_commits, read_trace_records

ID = list(RECORD_KEY)
TRACE_TOPIC = "trace-events"


def truncate_ts(ts: Column, unit_seconds: int) -> Column:
    """Truncate a timestamp to a whole ``unit_seconds`` bucket since the epoch (UTC)."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(unit_seconds * 1_000_000)))




def _decoded_rows(spark: SparkSession, data_dir: str, cols: tuple[str, ...]) -> DataFrame:
    """Every topic row decoded; callers collapse copies on their (small) output rows with ``distinct``."""
    return decode_traces(read_trace_records(spark, data_dir).select(*ID, *cols, "value"))


def fault_counts_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival minute and fault reason: faulted records and their share of the minute's records."""
    dec = _decoded_rows(spark, data_dir, ("arrival_ts",))
    per = (dec.select(*ID, "arrival_ts", F.col(f"{FAULT}.reason").alias("reason")).distinct()
           .groupBy(truncate_ts(F.col("arrival_ts"), 60).alias("minute_ts"), "reason")
           .agg(F.count(F.lit(1)).alias("records")))
    shares = per.withColumn("share", F.col("records") / F.sum("records").over(Window.partitionBy("minute_ts")))
    return shares.where(F.col("reason").isNotNull()).select("minute_ts", "reason", "records", "share")


def record_lags(records: DataFrame, cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct records with an SR: event time (first SR timestamp) and arrival delay ``lag_ms``.

    The delay is null where it exceeds 64 bits.
    """
    keep = [*ID, "arrival_ts", *cols]
    dec = decode_traces(records.select(*keep, "value"))
    first_sr = F.expr(f"try_element_at(filter({ITEMS}, e -> e.type = 'SR'), 1).timestamp_ms")
    rows = explode_rows(dec, keep, F.array(first_sr), "event_ms").distinct()
    return rows.withColumn("lag_ms", F.try_subtract(F.unix_millis("arrival_ts"), F.col("event_ms")))


def arrival_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """:func:`record_lags` of the trace topic, with the emitting host."""
    return record_lags(read_trace_records(spark, data_dir), ("key",))


def lag_summaries(lags: DataFrame) -> DataFrame:
    """Records and their min, max and mean delay per (partition, minute_ts)."""
    return lags.groupBy("partition", "minute_ts").agg(
        F.count(F.lit(1)).alias("records"), F.min("lag_ms").alias("min_lag_ms"), F.max("lag_ms").alias("max_lag_ms"),
        F.avg("lag_ms").alias("avg_lag_ms"))


def stream_arrival_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay per partition and arrival minute: records, min, max and mean lag."""
    return lag_summaries(arrival_lags(spark, data_dir).withColumn("minute_ts", truncate_ts(F.col("arrival_ts"), 60)))


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event minute: nearest-rank median and 99th percentile arrival delay and the share over a minute late."""
    lags = arrival_lags(spark, data_dir).select(
        (F.floor(F.col("event_ms") / 60000) * 60).cast("long").alias("minute_second"),
        F.col("lag_ms").alias("duration_ms"))
    pct = nearest_rank(lags, ["minute_second"], {"p50_lag_ms": (50, 100), "p99_lag_ms": (99, 100)})
    late = lags.groupBy("minute_second").agg((F.count(F.when(F.col("duration_ms") > 60000, 1))
                                              / F.count(F.lit(1))).alias("late_share"))
    return pct.join(late, "minute_second").select(
        "minute_second", F.col("spans").alias("records"), "p50_lag_ms", "p99_lag_ms", "late_share")


def clock_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per emitting host: records claiming a time after their arrival or more than a day before it."""
    lags = arrival_lags(spark, data_dir)
    agg = lags.groupBy("key").agg(F.count(F.lit(1)).alias("records"),
                                  F.count(F.when(F.col("lag_ms") < 0, 1)).alias("ahead"),
                                  F.count(F.when(F.col("lag_ms") > 86_400_000, 1)).alias("ancient"))
    return agg.withColumn("skew_share", (F.col("ahead") + F.col("ancient")) / F.col("records"))


def message_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload bytes per host and arrival hour: rows, null values, total and largest UTF-8 size."""
    rows = read_trace_records(spark, data_dir)
    size = F.octet_length("value")
    return rows.groupBy("key", truncate_ts(F.col("arrival_ts"), 3600).alias("hour_ts")).agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.sum(size).cast("long").alias("total_bytes"), F.max(size).cast("long").alias("max_bytes"))


def _rows_per_record(spark: SparkSession, data_dir: str, cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per record identity with its number of delivered copies (``copies``)."""
    return (read_trace_records(spark, data_dir).groupBy(*ID, *cols)
            .agg(F.count(F.lit(1)).alias("copies")))


def host_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace volume per emitting host, ranked; the null key (keyless producers) is one host.

    The ranking window runs over one row per host, bounded by the fleet size.
    """
    per_key = _rows_per_record(spark, data_dir, ("key",)).groupBy("key").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"))
    everything = Window.partitionBy()
    ranked = per_key.select(
        "key", "rows", "records", (F.col("rows") / F.sum("rows").over(everything)).alias("share"),
        F.row_number().over(Window.orderBy(F.col("rows").desc(), F.col("key").asc_nulls_last())).alias("rank"))
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def partition_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and records per partition, their share of the table, and the host with most rows in it."""
    per_record = _rows_per_record(spark, data_dir, ("key",))
    per_part = per_record.groupBy("partition").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"))
    per_part = per_part.withColumn("row_share", F.col("rows") / F.sum("rows").over(Window.partitionBy()))
    per_key = per_record.groupBy("partition", "key").agg(F.sum("copies").alias("top_key_rows"))
    w = Window.partitionBy("partition").orderBy(F.col("top_key_rows").desc(), F.col("key").asc_nulls_last())
    top = per_key.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return per_part.join(top.select("partition", F.col("key").alias("top_key"), "top_key_rows"), "partition") \
        .select("partition", "rows", "records", "row_share", "top_key", "top_key_rows")


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: redelivered copies and records repeating an earlier record's exact value.

    A value's first record is the minimum of (arrival_ts, partition, offset).
    Values are compared by their SHA-256 digest, so only 32 bytes per record
    are shuffled.  Records are counted per (value, partition) with map-side
    combining and the first record is found with a window over those
    per-partition rows, so a value repeated millions of times (``{}``) still
    only yields one row per partition.
    """
    per_record = (read_trace_records(spark, data_dir)
                  .groupBy(*ID, "arrival_ts", F.sha2("value", 256).alias("_vh"))
                  .agg(F.count(F.lit(1)).alias("copies")))
    totals = per_record.groupBy("partition").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"))
    order = F.struct("arrival_ts", "partition", "offset")
    per_value = (per_record.where(F.col("_vh").isNotNull())
                 .groupBy("_vh", "partition").agg(F.count(F.lit(1)).alias("_n"), F.min(order).alias("_first")))
    per_value = per_value.withColumn("_global", F.min("_first").over(Window.partitionBy("_vh")))
    retried = per_value.groupBy("partition").agg(
        F.sum(F.col("_n") - F.when(F.col("_first") == F.col("_global"), 1).otherwise(0)).alias("retried"))
    out = totals.join(retried, "partition", "left")
    return out.select("partition", "rows", "records", (F.col("rows") - F.col("records")).alias("redelivered"),
                      F.coalesce("retried", F.lit(0)).cast("long").alias("retried"))


def distinct_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset commits with repeated identical rows collapsed."""
    return read_consumer_commits(spark, data_dir).distinct()


def commit_rewind_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a consumer group backwards in a partition, and by how much."""
    commits = distinct_commits(spark, data_dir)
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "offset")
    prev = commits.withColumn("previous_offset", F.lag("offset").over(w))
    return (prev.where(F.col("offset") < F.col("previous_offset"))
            .select("group_id", "topic", "partition", "committed_at", "offset", "previous_offset",
                    (F.col("previous_offset") - F.col("offset")).alias("rewound_by")))


def resume_points(commits: DataFrame, group_id: str | None = None) -> DataFrame:
    """Per (group, partition) of the trace topic: the offset of the latest commit (ties to the larger offset)."""
    c = commits.where(F.col("topic") == TRACE_TOPIC)
    if group_id is not None:
        c = c.where(F.col("group_id") == group_id)
    return c.groupBy("group_id", "topic", "partition").agg(
        F.max_by("offset", F.struct("committed_at", "offset")).alias("committed_offset"))


def commit_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every distinct commit: the partition's log end at commit time and how far the group was behind.

    The log end is one past the largest offset that had arrived by the commit.
    It is found in two exact parts without an all-pairs join: whole arrival
    minutes before the commit's minute (a running maximum over one row per
    partition-minute) and the records of the commit's own minute (an equi-join
    on partition and minute, then ``arrival_ts <= committed_at``).
    """
    commits = distinct_commits(spark, data_dir).withColumn("_m", _minute(F.col("committed_at")))
    recs = (read_trace_records(spark, data_dir).select("topic", "partition", "offset", "arrival_ts")
            .withColumn("_m", _minute(F.col("arrival_ts"))))
    per_minute = recs.groupBy("topic", "partition", "_m").agg(F.max("offset").alias("_mx"))
    # Commit rows sort before the minute rows of their own minute, so the running
    # maximum at a commit covers exactly the minutes strictly before it.
    timeline = per_minute.select(
        "topic", "partition", "_m", "_mx", F.lit(0).alias("_is_commit"), F.lit(None).cast("string").alias("group_id"),
        F.lit(None).cast("long").alias("offset"), F.lit(None).cast("timestamp").alias("committed_at"),
    ).unionByName(commits.select(
        "topic", "partition", "_m", F.lit(None).cast("long").alias("_mx"), F.lit(1).alias("_is_commit"),
        "group_id", "offset", "committed_at"))
    w = (Window.partitionBy("topic", "partition").orderBy("_m", F.col("_is_commit").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (timeline.withColumn("_prior", F.max("_mx").over(w)).where(F.col("_is_commit") == 1)
               .select("group_id", "topic", "partition", "offset", "committed_at", "_prior"))
    same = (commits.join(recs.select("topic", "partition", "_m", F.col("offset").alias("_ro"),
                                     F.col("arrival_ts").alias("_ra")), ["topic", "partition", "_m"])
            .where(F.col("_ra") <= F.col("committed_at"))
            .groupBy("group_id", "topic", "partition", "offset", "committed_at").agg(F.max("_ro").alias("_same")))
    first = recs.groupBy("topic", "partition").agg(F.min("offset").alias("_min"))
    out = (earlier.join(same, ["group_id", "topic", "partition", "offset", "committed_at"], "left")
           .join(first, ["topic", "partition"], "left"))
    log_end = F.coalesce(F.greatest("_prior", "_same") + 1, F.col("_min"))
    out = out.select("group_id", "topic", "partition", "offset", "committed_at", log_end.alias("log_end"))
    return out.withColumn("lag", F.when(F.col("log_end").isNotNull(),
                                        F.greatest(F.col("log_end") - F.col("offset"), F.lit(0))))


def _minute(ts: Column) -> Column:
    """Whole minutes since the epoch."""
    return F.floor(F.unix_micros(ts) / 60_000_000).cast("long")


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lag of every consumer group on every trace partition.

    The group list (consumer groups, a handful) is attached to each partition
    row as one small array and exploded; the result is exactly groups x
    partitions, with no join beyond that.
    """
    commits = read_consumer_commits(spark, data_dir)
    points = resume_points(commits)
    recs = read_trace_records(spark, data_dir)
    parts = recs.groupBy("partition").agg((F.max("offset") + 1).alias("log_end"),
                                          F.count_distinct("offset").alias("_offsets"))
    groups = commits.where(F.col("topic") == TRACE_TOPIC).agg(F.collect_set("group_id").alias("_groups"))
    pairs = parts.crossJoin(F.broadcast(groups)).select("partition", "log_end", "_offsets",
                                                        F.explode("_groups").alias("group_id"))
    out = pairs.join(F.broadcast(points.select("group_id", "partition", "committed_offset")),
                     ["group_id", "partition"], "left")
    lag = F.when(F.col("committed_offset").isNull(), F.col("_offsets")).otherwise(
        F.greatest(F.col("log_end") - F.col("committed_offset"), F.lit(0)))
    return out.select("group_id", "partition", "committed_offset", "log_end", lag.alias("lag"))


def _summarise_from(spark: SparkSession, data_dir: str, starts: DataFrame, keep_unlisted: bool) -> DataFrame:
    """Latency summaries of rows at or above a per-partition start offset.

    ``starts`` has one row per (topic, partition), bounded by the topic's
    partition count, so it is broadcast.  Partitions without a start are read
    whole when ``keep_unlisted``, else skipped.
    """
    recs = read_trace_records(spark, data_dir).select("topic", "partition", "offset", "value")
    how = "left" if keep_unlisted else "inner"
    picked = recs.join(F.broadcast(starts), ["topic", "partition"], how)
    picked = picked.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start")))
    spans = span_rows(decode_traces(picked.select("value")), [], dedupe=True)
    return latency_stats(spans)


def resume_latency_feed_after_stop(spark: SparkSession, data_dir: str, group_id: str = "latency-job",
                                   out_dir: str | None = None) -> DataFrame:
    """Restart a consumer group at its committed offsets and summarise everything it has not consumed.

    Reads the group's commits, starts each partition at its resume point (the
    latest commit, rewinds included; never-committed partitions from their
    first offset), writes the summaries, and only then records the new
    committed offsets (one past the last consumed offset per partition).
    """
    target = out_dir or fresh_dir(spark, "resume_latency_feed")
    points = resume_points(read_consumer_commits(spark, data_dir), group_id)
    starts = points.select("topic", "partition", F.col("committed_offset").alias("_start"))
    stats = _summarise_from(spark, data_dir, starts, keep_unlisted=True)
    stats.write.mode("overwrite").parquet(f"{target}/summaries")
    ends = (read_trace_records(spark, data_dir).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("offset"))
            .select(F.lit(group_id).alias("group_id"), "topic", "partition", "offset",
                    F.current_timestamp().alias("committed_at")))
    ends.write.mode("append").parquet(f"{target}/commits")
    return spark.read.parquet(f"{target}/summaries")


def replay_from_time(spark: SparkSession, data_dir: str, start_ts: str = "2026-03-02 11:00:00",
                     out_dir: str | None = None) -> DataFrame:
    """Recompute latency summaries from the first offset at or after ``start_ts`` (UTC) in each partition.

    Offsets are looked up by arrival time; rows are then taken by log position,
    so late rows count where they sit in the log.  Output goes to a fresh
    folder; the live job's checkpoint is never touched.
    """
    target = out_dir or fresh_dir(spark, "replay_from_time")
    start = F.to_timestamp(F.lit(f"{start_ts}+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    starts = (read_trace_records(spark, data_dir).where(F.col("arrival_ts") >= start)
              .groupBy("topic", "partition").agg(F.min("offset").alias("_start")))
    stats = _summarise_from(spark, data_dir, starts, keep_unlisted=False)
    stats.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


# Reference SQL (DuckDB, tables as views under their names) stating what the record-health jobs return.

HOST_TRAFFIC_SHARE_SQL = """
WITH r AS (SELECT key, topic, partition, "offset", count(*) AS copies FROM trace_records GROUP BY ALL),
per AS (SELECT key, sum(copies) AS rows, count(*) AS records FROM r GROUP BY key)
SELECT key, CAST(rows AS BIGINT) AS rows, records, rows / sum(rows) OVER () AS share,
       CAST(row_number() OVER (ORDER BY rows DESC, key ASC NULLS LAST) AS INTEGER) AS rank
FROM per
"""

PARTITION_SKEW_SQL = """
WITH r AS (SELECT partition, "offset", key, count(*) AS copies FROM trace_records GROUP BY ALL),
p AS (SELECT partition, sum(copies) AS rows, count(*) AS records FROM r GROUP BY partition),
k AS (SELECT partition, key, sum(copies) AS n FROM r GROUP BY partition, key),
t AS (SELECT partition, key AS top_key, n AS top_key_rows FROM k
      QUALIFY row_number() OVER (PARTITION BY partition ORDER BY n DESC, key ASC NULLS LAST) = 1)
SELECT p.partition, CAST(rows AS BIGINT) AS rows, records, rows / sum(rows) OVER () AS row_share, top_key,
       CAST(top_key_rows AS BIGINT) AS top_key_rows
FROM p JOIN t USING (partition)
"""

MESSAGE_SIZE_PROFILE_SQL = """
SELECT key, to_timestamp(floor(epoch(arrival_ts) / 3600) * 3600) AS hour_ts, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS null_values, CAST(sum(strlen(value)) AS BIGINT) AS total_bytes,
       CAST(max(strlen(value)) AS BIGINT) AS max_bytes
FROM trace_records GROUP BY ALL
"""

DUPLICATE_DELIVERY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", arrival_ts, value FROM trace_records),
t AS (SELECT partition, count(*) AS rows, count(DISTINCT "offset") AS records FROM trace_records GROUP BY partition),
f AS (SELECT partition, row_number() OVER (PARTITION BY value ORDER BY arrival_ts, partition, "offset") AS k
      FROM r WHERE value IS NOT NULL),
rt AS (SELECT partition, count(*) FILTER (WHERE k > 1) AS retried FROM f GROUP BY partition)
SELECT t.partition, t.rows, t.records, t.rows - t.records AS redelivered, coalesce(rt.retried, 0) AS retried
FROM t LEFT JOIN rt USING (partition)
"""

COMMIT_REWIND_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
o AS (SELECT *, lag("offset") OVER (PARTITION BY group_id, topic, partition ORDER BY committed_at, "offset")
             AS previous_offset FROM c)
SELECT group_id, topic, partition, committed_at, "offset", previous_offset, previous_offset - "offset" AS rewound_by
FROM o WHERE "offset" < previous_offset
"""

COMMIT_LAG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM consumer_commits),
m AS (SELECT topic, partition, min("offset") AS first_offset FROM trace_records GROUP BY ALL),
x AS (SELECT c.*, (SELECT max(r."offset") FROM trace_records r
                   WHERE r.topic = c.topic AND r.partition = c.partition AND r.arrival_ts <= c.committed_at)
                  AS last_arrived FROM c),
y AS (SELECT x.group_id, x.topic, x.partition, x."offset", x.committed_at,
             coalesce(x.last_arrived + 1, m.first_offset) AS log_end FROM x LEFT JOIN m USING (topic, partition))
SELECT *, CASE WHEN log_end IS NULL THEN NULL ELSE greatest(log_end - "offset", 0) END AS lag FROM y
"""

CONSUMER_LAG_SQL = """
WITH g AS (SELECT DISTINCT group_id FROM consumer_commits WHERE topic = 'trace-events'),
p AS (SELECT partition, max("offset") + 1 AS log_end, count(DISTINCT "offset") AS n FROM trace_records GROUP BY partition),
c AS (SELECT group_id, partition, "offset" AS committed_offset FROM consumer_commits WHERE topic = 'trace-events'
      QUALIFY row_number() OVER (PARTITION BY group_id, partition ORDER BY committed_at DESC, "offset" DESC) = 1)
SELECT g.group_id, p.partition, c.committed_offset, p.log_end,
       CASE WHEN c.committed_offset IS NULL THEN p.n ELSE greatest(p.log_end - c.committed_offset, 0) END AS lag
FROM g CROSS JOIN p LEFT JOIN c ON c.group_id = g.group_id AND c.partition = p.partition
"""


def fault_position_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where in the annotation array messages fail: faulted distinct records per reason and position.

    Message-level faults have a null position.  A reason concentrated at one
    position points at one producer bug.
    """
    from spantally.plans.topic import trace_errors
    return trace_errors(spark, data_dir).groupBy("reason", "error_pos").agg(F.count(F.lit(1)).alias("records"))
