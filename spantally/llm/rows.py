"""Reading documents, and keys that survive null or repeated document ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Stands for a null doc_id inside the operators, so that joins and comparisons treat it as a value.
NO_ID = -(2**63)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def text_of(column: str = "text") -> Column:
    """The text, where null counts as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def id_of(column: str = "doc_id") -> Column:
    """The document id with null replaced by a value below all others."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def original_id(column: str) -> Column:
    """Undo :func:`id_of`."""
    return F.when(F.col(column) != NO_ID, F.col(column))


def slices(spark: SparkSession) -> int:
    """How many key slices an exchange of packed arrays uses: several for each shuffle partition."""
    return max(256, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
