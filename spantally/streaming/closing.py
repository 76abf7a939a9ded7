"""Jobs that publish a row only when no record can change it any more.

A topic partition delivers its records in order of arrival, but one partition
may lag far behind another.  The clock of these jobs is therefore the latest arrival of the slowest
partition: a row closes once the clock has passed its ``close_ms``.  A partition
that falls silent holds the clock until its next record.  No record is dropped:
what arrives for a closed row all the same, from a partition not seen before or as a
redelivered copy, is published as a further row.

Rows that are still open are stored with the clock below the job's checkpoint,
one folder for each micro-batch.  A micro-batch that is repeated after a
failure starts from the folder before it and publishes the same rows again under
the same number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spantally.sources.storage import hadoop_path
from spantally.streaming.live import run_batches

LOWEST, HIGHEST = -2**63, 2**63 - 1


class ClosingJob:
    """Collects rows over micro-batches and publishes each once, when it closes.

    ``rows`` turns a micro-batch of topic records into rows with a column
    ``close_ms``, and ``merge`` puts rows of several micro-batches together.
    ``publish`` gets the closed rows and the number of the micro-batch.
    Nothing closes before ``partitions`` partitions of the topic have been seen.
    """

    def __init__(self, spark: SparkSession, checkpoint_dir: str, *, rows: Callable[[DataFrame], DataFrame],
                 merge: Callable[[DataFrame], DataFrame], publish: Callable[[DataFrame, int], None], partitions: int = 1):
        self.spark, self.folder, self.checkpoint_dir = spark, f"{checkpoint_dir}/open", checkpoint_dir
        self.rows, self.merge, self.publish, self.partitions = rows, merge, publish, partitions
        self.made: list[str] = []

    def start(self, records: DataFrame, available_now: bool = False, trigger_seconds: int = 2) -> StreamingQuery:
        return run_batches(records, self.step, self.checkpoint_dir, available_now, trigger_seconds)

    def clock(self, number: int) -> int:
        """What every partition had passed after micro-batch ``number``, in epoch milliseconds."""
        seen = self.spark.read.parquet(f"{self.folder}/clock/{number}").agg(F.count("*"), F.min("latest_ms")).first()
        return seen[1] if seen[1] is not None and seen[0] >= self.partitions else LOWEST

    def stored(self, number: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/rows/{number}")

    def step(self, batch: DataFrame, number: int) -> None:
        latest = batch.select("topic", "partition", F.unix_millis("arrival_ts").alias("latest_ms"))
        rows = self.rows(batch).fillna(LOWEST, ["close_ms"])
        if number:
            latest = latest.union(self.spark.read.parquet(f"{self.folder}/clock/{number - 1}"))
            rows = rows.unionByName(self.stored(number - 1).where(F.col("close_ms") >= self.clock(number - 1)))
        (latest.groupBy("topic", "partition").agg(F.max("latest_ms").alias("latest_ms")).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.folder}/clock/{number}"))
        self.merge(rows).write.mode("overwrite").parquet(f"{self.folder}/rows/{number}")
        self.publish(self.stored(number).where(F.col("close_ms") < self.clock(number)), number)
        self.made += [f"{self.folder}/clock/{number}", f"{self.folder}/rows/{number}"]
        while len(self.made) > 4:
            fs, path = hadoop_path(self.spark, self.made.pop(0))
            fs.delete(path, True)

    def finish(self) -> None:
        """Publish what is still open, once a stream that ends has been read to its end."""
        fs, clocks = hadoop_path(self.spark, f"{self.folder}/clock")
        last = max(int(entry.getPath().getName()) for entry in fs.listStatus(clocks))
        self.publish(self.stored(last).where(F.col("close_ms") >= self.clock(last)), last + 1)
