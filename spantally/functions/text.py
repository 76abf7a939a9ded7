"""Unicode text helpers that Spark's built-ins lack.

Spark has no Unicode normalisation function, so NFC runs as an Arrow-batched
pandas UDF.  Callers send it only the strings that contain non-ASCII
characters (ASCII text is already in NFC), keeping the Python path small.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NON_ASCII = "[^\\x00-\\x7F]"


@F.pandas_udf(T.StringType())
def nfc(texts: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (nulls stay null)."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def with_nfc(df: DataFrame, col: str) -> DataFrame:
    """Replace ``col`` by its NFC form, sending only non-ASCII values through Python."""
    ascii_rows = df.where(~F.col(col).rlike(NON_ASCII) | F.col(col).isNull())
    other = df.where(F.col(col).rlike(NON_ASCII))
    return ascii_rows.unionByName(other.withColumn(col, nfc(F.col(col))))


def nfc_lower(col: str) -> Column:
    """Default lower case of an (already NFC) column."""
    return F.lower(F.col(col))
