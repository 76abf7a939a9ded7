"""Idempotent upserts of latency summaries into a Parquet table partitioned by hour.

The table is keyed by (epoch_second, uri) and partitioned by ``hour_second``.
An upsert reads and rewrites only the hours that the incoming batch touches.
The rows of an hour carry the batches that it holds, so both change together:
a batch that is retried, even after a crash half way, is merged only into the
hours that lack it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.operators.stats import STAT_COLS, hour_of, merge_aggs

KEY = ("epoch_second", "uri")
#: For each source of batches, the number of the last one that an hour holds.
APPLIED = "_applied"


def read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where none has been written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def apply_batch(spark: SparkSession, table_dir: str, incoming: DataFrame, source: str, number: int,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> bool:
    """Merge batch ``number`` of ``source`` into the hours it touches; returns False if they all hold it already.

    ``incoming`` has a column ``hour_second``, and ``merge`` gets the stored and
    the incoming rows of those hours.  Batches of one source come in ascending order.
    """
    incoming = incoming.persist()
    try:
        hours = {r[0]: {} for r in incoming.select("hour_second").distinct().collect()}
        stored = read_or_none(spark, table_dir)
        if stored is not None:
            stored = stored.where(F.col("hour_second").isin(*hours))
            held = stored.groupBy("hour_second").agg(F.first(APPLIED).alias("applied")).collect()
            hours |= {r["hour_second"]: r["applied"] for r in held}
        hours = {h: applied | {source: number} for h, applied in hours.items() if applied.get(source, -1) < number}
        if not hours:
            return False
        rows = incoming.where(F.col("hour_second").isin(*hours))
        if stored is not None:
            rows = merge(stored.where(F.col("hour_second").isin(*hours)).drop(APPLIED), rows)
        applied = spark.createDataFrame(list(hours.items()), f"hour_second long, {APPLIED} map<string, long>")
        (rows.join(F.broadcast(applied), "hour_second").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("hour_second").parquet(table_dir))
        return True
    finally:
        incoming.unpersist()


def stream_source(spark: SparkSession, name: str) -> str:
    """Name a stream's batches after its own id, which its checkpoint keeps across restarts; call it inside a batch."""
    return f"{name}:{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"


def input_source(rows: DataFrame, name: str, identity: list[str]) -> str:
    """Name a one-off batch after the records it is made from, so that the same input is recognised and new input is not."""
    found = rows.select(*identity).distinct().agg(F.count("*"), F.expr(f"bit_xor(xxhash64({', '.join(f'`{c}`' for c in identity)}))")).first()
    return f"{name}:{found[0]}:{found[1]}"


def read_summary_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table's rows without its partition column."""
    return spark.read.parquet(table_dir).select(*KEY, *STAT_COLS)


def upsert_summaries(spark: SparkSession, table_dir: str, updates: DataFrame, source: str, number: int = 0,
                     replace: bool = False) -> bool:
    """Merge ``updates`` into the table at ``table_dir``; returns False when the batch was applied before.

    By default a key present on both sides is merged (min of mins, max of
    maxes, sums; a null total stays null).  With ``replace`` the incoming row
    replaces the stored one, for sinks that receive full running values.
    """
    def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        if replace:
            kept = stored.join(incoming.select(*KEY), [stored[k].eqNullSafe(incoming[k]) for k in KEY], "left_anti")
            return kept.unionByName(incoming)
        return stored.unionByName(incoming).groupBy("hour_second", *KEY).agg(*merge_aggs())

    incoming = updates.select(*KEY, *STAT_COLS).withColumn("hour_second", hour_of(F.col("epoch_second")))
    return apply_batch(spark, table_dir, incoming, source, number, merge)
