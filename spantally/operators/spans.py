"""Row-level views of decoded traces: annotations, spans, outcomes and faults.

Each function takes a DataFrame produced by ``decode_traces`` and keeps the
caller's identity columns (``id_cols``) in front, so the same operators serve
the trace topic (topic, partition, offset), the archive (file, line_no) and any
other message source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spantally.functions.trace import FAULT, ITEMS, SPAN_FIELDS, span_array

def explode_rows(df: DataFrame, keep: Sequence[str], array_col, alias: str) -> DataFrame:
    """One row per element of a decoded array, keeping ``keep`` columns.

    ``explode_outer`` plus a null filter on the generated column instead of
    ``explode``: for a plain ``explode`` Spark infers a ``size(array) > 0``
    filter and pushes it below the decoding projections, where it would
    re-evaluate the whole decode chain.  A filter on the generated column cannot
    move below the generator.
    """
    out = df.select(*keep, F.explode_outer(array_col).alias(alias))
    return out.where(F.col(alias).isNotNull())


ANNOTATION_FIELDS = ("pos", "type", "timestamp_ms", "sequence", "request_path", "request_query",
                     "service_uri", "http_status", "exception_message")


def annotation_rows(decoded: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """One row per SR, SS, CS or CR annotation before the message's first fault."""
    return (explode_rows(decoded, id_cols, F.col(ITEMS), "_a")
            .select(*id_cols, *[F.col(f"_a.{f}").alias(f) for f in ANNOTATION_FIELDS]))


def span_rows(decoded: DataFrame, id_cols: Sequence[str], kinds: tuple[str, ...] = ("server", "client"),
              dedupe: bool = False) -> DataFrame:
    """One row per span; ``dedupe`` keeps the last-closed span per (epoch_second, uri) of a message."""
    return (explode_rows(decoded, id_cols, span_array(kinds=kinds, dedupe=dedupe), "_s")
            .select(*id_cols, *[F.col(f"_s.{f}").alias(f) for f in SPAN_FIELDS]))


def span_outcome_rows(decoded: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Status text and (for a null status) exception message of every server and client span."""
    return span_rows(decoded, id_cols).select(*id_cols, "close_pos", "uri", "http_status", "exception_message")


def fault_rows(decoded: DataFrame, id_cols: Sequence[str], extra_cols: Sequence[str] = ()) -> DataFrame:
    """One row per faulted message: 0-based ``error_pos`` (null for a message-level fault) and ``reason``.

    Faulted rows are picked with an ``explode`` of the (zero- or one-element)
    fault rather than a filter: a filter on a decoded column would be pushed
    below the decoding projections and re-evaluate the whole chain inside it.
    """
    return (explode_rows(decoded, [*id_cols, *extra_cols], F.array(F.col(FAULT)), "_f")
            .select(*id_cols, F.col("_f.pos").alias("error_pos"), F.col("_f.reason").alias("reason"),
                    *extra_cols))
