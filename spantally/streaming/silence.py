"""Watch for emitting hosts that stop sending traces.

Arrivals of a host up to five minutes apart form a stretch, and between two
stretches the host was silent.  A stretch waits with its silence until every
partition has passed the host's return; a host's last stretch is always remembered, so the watch survives a
restart.  A silence is also reported while it lasts, once, as soon as every partition is five minutes past the host's last arrival.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spantally.functions.trace import floor_to
from spantally.sources.storage import fresh_dir
from spantally.streaming.closing import HIGHEST, LOWEST, ClosingJob
from spantally.streaming.live import table_writer
from spantally.streaming.sources import table_stream

SILENCE_SECONDS = 300


def pause() -> Column:
    return F.make_interval(secs=F.lit(SILENCE_SECONDS))


def stretches(records: DataFrame) -> DataFrame:
    """First and last arrival of each host in each five minutes; the row without a key has the latest arrival of all records."""
    period = floor_to(F.unix_micros("arrival_ts"), SILENCE_SECONDS * 1_000_000)
    hosts = (records.where("key IS NOT NULL").groupBy("key", period)
             .agg(F.min("arrival_ts").alias("since"), F.max("arrival_ts").alias("until")).select("key", "since", "until"))
    latest = F.max("arrival_ts")
    topic = records.agg(latest.alias("since"), latest.alias("until")).where("until IS NOT NULL")
    both = hosts.unionByName(topic.withColumn("key", F.lit(None).cast("string")))
    return both.withColumns({"back": F.lit(None).cast("timestamp"), "close_ms": F.lit(HIGHEST)})


def joined(rows: DataFrame) -> DataFrame:
    """Join stretches that leave no silence between them, and say when the host came ``back`` after each."""
    order = Window.partitionBy("key").orderBy("since", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("since") > reached + pause(), F.lit(True)).cast("int")
    whole = (rows.withColumn("apart", apart).withColumn("stretch", F.sum("apart").over(order))
             .groupBy("key", "stretch").agg(F.min("since").alias("since"), F.max("until").alias("until")))
    back = F.lead("since").over(Window.partitionBy("key").orderBy("since"))
    return whole.select("key", "since", "until", back.alias("back")).withColumn("close_ms", F.coalesce(F.unix_millis("back"), F.lit(HIGHEST)))


class SilenceWatch(ClosingJob):
    """Writes finished silences (key, silent_from, silent_to) to ``out_dir`` and, while they last, alerts (key, silent_from) to ``alerts_dir``.

    A partition that was never seen before must not start with records older than the others have passed;
    ``partitions`` makes the watch wait for all of them.
    """

    def __init__(self, spark: SparkSession, out_dir: str, alerts_dir: str, checkpoint_dir: str, partitions: int = 1):
        super().__init__(spark, checkpoint_dir, rows=stretches, merge=joined, publish=self.write, partitions=partitions)
        self.out_dir, self.alerts_dir = out_dir, alerts_dir

    def step(self, batch: DataFrame, number: int) -> None:
        before = self.clock(number - 1) if number else LOWEST
        # What all partitions had passed can only be a redelivered copy.
        super().step(batch.where(F.unix_millis("arrival_ts") >= before), number)
        due = F.unix_millis(F.col("until") + pause())
        silent = self.stored(number).where("key IS NOT NULL AND back IS NULL").where((due >= before) & (due < self.clock(number)))
        table_writer(self.alerts_dir)(silent.select("key", F.col("until").alias("silent_from")), number)

    def write(self, closed: DataFrame, number: int) -> None:
        """Silences of closed stretches; at the end of a stream also those that last on, by the latest arrival of the topic."""
        latest = closed.where("key IS NULL AND back IS NULL").agg(F.max("until")).first()[0]
        over = F.col("back").isNotNull()
        if latest is not None:
            over |= F.col("until") + pause() < F.lit(latest)
        silences = closed.where(F.col("key").isNotNull() & over)
        table_writer(self.out_dir)(silences.select("key", F.col("until").alias("silent_from"), F.col("back").alias("silent_to")), number)


def stream_silent_hosts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replay the topic through the watch: every silence of a host of over five minutes; ``silent_to`` is null if it lasts on."""
    target = out_dir or fresh_dir(spark, "silent_hosts")
    watch = SilenceWatch(spark, f"{target}/silences", f"{target}/alerts", f"{target}/checkpoint")
    watch.start(table_stream(spark, data_dir, "trace_records"), available_now=True).awaitTermination()
    watch.finish()
    return spark.read.parquet(f"{target}/silences").select("key", "silent_from", "silent_to")
