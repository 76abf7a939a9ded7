"""The live latency feed: stateless 2-second micro-batches from the trace topic to feed lines.

Each micro-batch is decoded once (narrow), summarised per (batch_ms,
epoch_second, uri) with one partially aggregated shuffle, and written out.
``batch_ms`` is the 2-second arrival window of a record (``arrival_ms div 2000 *
2000``), a stable label that a replay reproduces, unlike the wall clock.  A
window may reach over several micro-batches.  Each then publishes its part of the window's
summaries, and :func:`merge_windows` puts the parts together; the
report and text folders of a window are written anew from all its parts.

Sinks are written per batch id with partition overwrite, so a batch replayed
after a failure replaces its own output instead of duplicating it; the
checkpoint makes a restart neither skip nor repeat a finished batch.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spantally.functions.formats import float_mean, report_line, stats_line
from spantally.functions.trace import FAULT, decode_traces, span_array
from spantally.operators.spans import explode_rows, span_rows
from spantally.operators.stats import STAT_COLS, latency_stats, merge_aggs
from spantally.sources.storage import file_mover, fresh_dir, hadoop_path
from spantally.sources.tables import RECORD_KEY, read_table, spread
from spantally.streaming.sources import table_stream

BATCH_MS = 2000
HOUR_MS = 3_600_000
#: The file with a window's lines in the window's folder.
TEXT_FILE = "part-00000.txt"
#: Files that are moved or created at the same time.
AT_ONCE = 32
ID = list(RECORD_KEY)
WINDOW_KEY = ("batch_ms", "epoch_second", "uri")
WINDOW_SCHEMA = ("batch_ms long, epoch_second long, uri string, min_ms long, max_ms long, num_samples long, "
                 "total_ms long")


def batch_window(arrival_ts: F.Column, interval_ms: int = BATCH_MS) -> F.Column:
    """Start (epoch ms) of the arrival window a record belongs to."""
    return F.call_function("div", F.unix_millis(arrival_ts), F.lit(interval_ms)) * interval_ms


def feed_rows(records: DataFrame, interval_ms: int = BATCH_MS) -> DataFrame:
    """Per (batch_ms, epoch_second, uri) summaries of a set of topic rows, with their feed line."""
    rows = records.select(batch_window(F.col("arrival_ts"), interval_ms).alias("batch_ms"), "value")
    spans = span_rows(decode_traces(rows), ["batch_ms"], dedupe=True)
    return with_line(latency_stats(spans, WINDOW_KEY))


def with_line(stats: DataFrame) -> DataFrame:
    """Add the feed line of each summary."""
    return stats.withColumn("line", stats_line(*[F.col(c) for c in ("epoch_second", "uri", *STAT_COLS)]))


def merge_windows(parts: DataFrame) -> DataFrame:
    """One summary per (batch_ms, epoch_second, uri), with its line, from the parts that micro-batches published."""
    return with_line(parts.groupBy(*WINDOW_KEY).agg(*merge_aggs()))


def report_rows(feed: DataFrame) -> DataFrame:
    """Feed summaries with the 32-bit mean and the labelled report line."""
    return feed.select("batch_ms", "epoch_second", "uri", "num_samples", "total_ms",
                       float_mean(F.col("total_ms"), F.col("num_samples")).alias("avg_ms"),
                       report_line(F.col("epoch_second"), F.col("uri"), F.col("num_samples"), F.col("total_ms"))
                       .alias("line"))


def kafka_line_writer(bootstrap_servers: str, topic: str) -> Callable[[DataFrame, int], None]:
    """Publish one keyless Kafka record per feed line."""
    def write(lines: DataFrame, batch_id: int) -> None:
        (lines.select(F.col("line").alias("value")).write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save())
    return write


def table_writer(path: str) -> Callable[[DataFrame, int], None]:
    """Write each batch's rows under ``path/batch_id=<id>``, replacing that batch on replay."""
    def write(rows: DataFrame, batch_id: int) -> None:
        # The folder itself is replaced, so that a replay without rows leaves none behind.
        rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_batches(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint_dir: str,
                available_now: bool, trigger_seconds: int) -> StreamingQuery:
    """Start a query that hands every micro-batch to ``each_batch``."""
    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def start_latency_feed(records: DataFrame, *, publish: Callable[[DataFrame, int], None], errors_dir: str,
                       checkpoint_dir: str, trigger_seconds: int = 2, available_now: bool = False,
                       interval_ms: int = BATCH_MS) -> StreamingQuery:
    """Start the live job on a stream of topic rows.

    Per micro-batch: summarise spans per (batch_ms, epoch_second, uri), publish
    the rows (``publish`` gets the summaries with their ``line``), and write the
    faulted records with their first fault to ``errors_dir``.  The batch is
    decoded once; what its two outputs need is cached, without the text of sound messages.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_traces(spread(batch.select(*ID, "arrival_ts", "value")))
        spans = F.transform(span_array(kinds=("server", "client"), dedupe=True),
                            lambda s: F.struct(s["epoch_second"].alias("epoch_second"), s["uri"].alias("uri"), s["duration_ms"].alias("duration_ms")))
        fault = F.struct(*ID, F.col(f"{FAULT}.pos").alias("error_pos"), F.col(f"{FAULT}.reason").alias("reason"), "value")
        kept = decoded.select(batch_window(F.col("arrival_ts"), interval_ms).alias("batch_ms"), spans.alias("spans"),
                              F.when(F.col(FAULT).isNotNull(), fault).alias("fault")).persist()
        publish(with_line(latency_stats(explode_rows(kept, ["batch_ms"], F.col("spans"), "span").select("batch_ms", "span.*"), WINDOW_KEY)), batch_id)
        table_writer(errors_dir)(kept.where("fault IS NOT NULL").select("fault.*").distinct(), batch_id)
        kept.unpersist()

    return run_batches(records, each_batch, checkpoint_dir, available_now, trigger_seconds)


def stream_latency_feed(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the trace topic table through the live job and return the published summaries and lines."""
    target = out_dir or fresh_dir(spark, "latency_feed")
    query = start_latency_feed(table_stream(spark, data_dir, "trace_records"),
                               publish=table_writer(f"{target}/feed"), errors_dir=f"{target}/errors",
                               checkpoint_dir=f"{target}/checkpoint", available_now=True)
    query.awaitTermination()
    return merge_windows(spark.read.schema(WINDOW_SCHEMA).parquet(f"{target}/feed"))


def store_windows(batch: DataFrame, store: str, batch_id: int, interval_ms: int) -> DataFrame:
    """Add a micro-batch to the window summaries in ``store``; returns the whole windows that it has records in.

    Each of these windows has a row without ``epoch_second`` too, which stands
    for its records, so that windows without spans are known.  The store is
    partitioned by hour and micro-batch: only the hours at hand are read again,
    and a repeated micro-batch replaces its own part.
    """
    spark = batch.sparkSession
    arrived = batch.select(batch_window(F.col("arrival_ts"), interval_ms).alias("batch_ms")).distinct()
    hour = F.call_function("div", F.col("batch_ms"), F.lit(HOUR_MS)).alias("hour")
    parts = feed_rows(spread(batch), interval_ms).drop("line").unionByName(arrived, allowMissingColumns=True)
    (parts.select("*", hour, F.lit(batch_id).alias("part")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("hour", "part").parquet(store))
    hours = [f"{store}/hour={r[0]}" for r in arrived.select(hour).distinct().collect()]
    if not hours:
        return with_line(parts)
    stored = spark.read.option("basePath", store).parquet(*hours)
    return merge_windows(stored.join(stored.where(F.col("part") == batch_id).select("batch_ms").distinct(), "batch_ms", "left_semi"))


def write_folders(lines: DataFrame, folder: Callable[[int], str], staging: str) -> None:
    """Write the lines of each window (batch_ms, line) as text to one file in ``folder(batch_ms)``.

    One job writes all windows below ``staging``, a new folder on the same file
    system.  From there each file is moved over the one that an earlier
    micro-batch or replay left, so readers find the old lines or the new ones.
    A window has one line for each URI and second, which is little for one task.
    Tasks put their files in place below ``staging`` themselves, which nobody reads yet, and many files are moved at once.
    """
    spark = lines.sparkSession
    lines.select("batch_ms", "line").repartition("batch_ms").write.option("mapreduce.fileoutputcommitter.algorithm.version", 2).partitionBy("batch_ms").text(staging)
    fs, root = hadoop_path(spark, staging)
    move = file_mover(spark, staging)

    def publish(window: JavaObject) -> None:
        name = window.getPath().getName()
        if name.startswith("batch_ms="):
            for file in fs.listStatus(window.getPath()):
                move(file.getPath(), f"{folder(int(name.removeprefix('batch_ms=')))}/{TEXT_FILE}")

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(publish, fs.listStatus(root)))
    fs.delete(root, True)


def write_empty_folders(spark: SparkSession, folders: list[str]) -> None:
    """Give each folder an empty text file."""
    def create(folder: str) -> None:
        fs, path = hadoop_path(spark, f"{folder}/{TEXT_FILE}")
        fs.create(path, True).close()

    with ThreadPoolExecutor(AT_ONCE) as pool:
        list(pool.map(create, folders))


def start_report_files(records: DataFrame, prefix: str, checkpoint_dir: str, *, trigger_seconds: int = 2,
                       available_now: bool = False, interval_ms: int = BATCH_MS) -> StreamingQuery:
    """Write each arrival window's report lines to the folder ``<prefix>_<batch_ms>``.

    A window without summaries gets no folder.  When a later micro-batch brings
    more records of a window, its folder is written anew with all its lines.
    The summaries are kept in ``<checkpoint_dir>/windows``.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        whole = store_windows(batch, f"{checkpoint_dir}/windows", batch_id, interval_ms)
        write_folders(report_rows(whole.where("epoch_second IS NOT NULL")), lambda window: f"{prefix}_{window}",
                      f"{checkpoint_dir}/staging-{uuid4().hex}")

    return run_batches(records, each_batch, checkpoint_dir, available_now, trigger_seconds)


def start_feed_text_files(records: DataFrame, prefix: str, checkpoint_dir: str, *, trigger_seconds: int = 2,
                          available_now: bool = False, interval_ms: int = BATCH_MS) -> StreamingQuery:
    """Archive each arrival window's feed lines to ``<prefix>_<batch_ms>/result.txt``.

    Every window that received records gets its folder, with an empty text
    file when it produced no lines.  When a later micro-batch brings more
    records of a window, its folder is written anew with all its lines.  The
    summaries are kept in ``<checkpoint_dir>/windows``.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        whole = store_windows(batch, f"{checkpoint_dir}/windows", batch_id, interval_ms)
        write_folders(whole.where("epoch_second IS NOT NULL"), lambda window: f"{prefix}_{window}/result.txt",
                      f"{checkpoint_dir}/staging-{uuid4().hex}")
        empty = whole.groupBy("batch_ms").agg(F.count("epoch_second").alias("lines")).where("lines = 0").collect()
        write_empty_folders(batch.sparkSession, [f"{prefix}_{r['batch_ms']}/result.txt" for r in empty])

    return run_batches(records, each_batch, checkpoint_dir, available_now, trigger_seconds)


def latency_report_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the trace topic table into one report folder ``<out_dir>/report_<batch_ms>`` per arrival window; returns the report rows."""
    target, checkpoint = out_dir or fresh_dir(spark, "latency_report_files"), fresh_dir(spark, "latency_report_stream")
    start_report_files(table_stream(spark, data_dir, "trace_records"), f"{target}/report", checkpoint,
                       available_now=True).awaitTermination()
    return report_rows(merge_windows(spark.read.schema(WINDOW_SCHEMA).parquet(f"{checkpoint}/windows")).where("epoch_second IS NOT NULL"))


def feed_text_batches(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the trace topic table into one text archive ``<out_dir>/feed_<batch_ms>/result.txt`` per arrival window.

    Returns the lines of every window that received records, with a null line for windows without lines.
    """
    target, checkpoint = out_dir or fresh_dir(spark, "feed_text_batches"), fresh_dir(spark, "feed_text_stream")
    start_feed_text_files(table_stream(spark, data_dir, "trace_records"), f"{target}/feed", checkpoint,
                          available_now=True).awaitTermination()
    lines = merge_windows(spark.read.schema(WINDOW_SCHEMA).parquet(f"{checkpoint}/windows")).where("epoch_second IS NOT NULL")
    windows = read_table(spark, data_dir, "trace_records").select(batch_window(F.col("arrival_ts")).alias("batch_ms")).distinct()
    return windows.join(lines.select("batch_ms", "line"), "batch_ms", "left")


def start_message_batches(messages: DataFrame, out_dir: str, checkpoint_dir: str, *,
                          label_col: str | None = None, available_now: bool = False,
                          trigger_seconds: int = 2) -> StreamingQuery:
    """Summarise each micro-batch of raw messages on its own and write its rows with their feed line.

    This is the live job's per-batch contract on a plain message stream: one
    summary per (epoch_second, uri) per batch, no state between batches.  The
    batch label is the micro-batch id, or the value of ``label_col`` when the
    stream carries its own batch label.
    """
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        label = F.col(label_col) if label_col else F.lit(batch_id).cast("long")
        rows = spread(batch.select(label.alias("batch_id"), "value"))
        spans = span_rows(decode_traces(rows), ["batch_id"], dedupe=True)
        lines = with_line(latency_stats(spans, ("batch_id", "epoch_second", "uri")))
        (lines.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id")
         .parquet(out_dir))

    return run_batches(messages, each_batch, checkpoint_dir, available_now, trigger_seconds)
