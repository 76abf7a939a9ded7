"""Idempotent landing of topic records into a table partitioned by arrival hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.functions.trace import FAULT
from spantally.operators.upsert import read_or_none
from spantally.sources.tables import RECORD_KEY

LANDED_COLS = (*RECORD_KEY, "arrival_ts", "key", "value", "valid")


def arrival_hour(ts: F.Column) -> F.Column:
    """Hours since the epoch of a timestamp; independent of the session time zone."""
    return F.floor(F.unix_seconds(ts) / 3600).cast("long")


def land_records(spark: SparkSession, decoded: DataFrame, target: str) -> DataFrame:
    """Append records not yet in ``target`` and return the whole landing table.

    ``decoded`` holds distinct records with their decoded trace.  Redelivered
    copies share arrival_ts, so a record always maps to one hour partition; the
    anti-join against what is already landed joins on that partition column
    too, which lets Spark prune the existing table to the hours of this batch.
    """
    rows = decoded.select(*RECORD_KEY, "arrival_ts", "key", "value",
                          F.col(FAULT).isNull().alias("valid"),
                          arrival_hour(F.col("arrival_ts")).alias("arrival_hour"))
    landed = read_or_none(spark, target)
    if landed is not None:
        rows = rows.join(landed.select(*RECORD_KEY, "arrival_hour"), [*RECORD_KEY, "arrival_hour"], "left_anti")
    rows.write.mode("append").partitionBy("arrival_hour").parquet(target)
    return spark.read.parquet(target).select(*LANDED_COLS)
