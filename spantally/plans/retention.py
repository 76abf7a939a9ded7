"""Long-term copies of the trace topic without data about clients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spantally.functions.trace import enable_trace_parsing
from spantally.sources.storage import fresh_dir
from spantally.sources.tables import RECORD_KEY, distinct_records, read_table

#: What the latency jobs read of an annotation, and of its ``custom`` object.
ANNOTATION_KEYS = ("type", "timestamp", "sequence")
CUSTOM_KEYS = ("httpRequestPath", "serviceUri", "httpStatusCode", "exceptionMessage")


def _get(source: str, path: str) -> str:
    return f"try_variant_get({source}, '{path}', 'variant')"


def _is(source: str, kind: str) -> str:
    return f"startswith(schema_of_variant({source}), '{kind}')"


def _json(value: str) -> str:
    """JSON text of a value.  VARIANT keeps ``200.0`` as a decimal without fraction, which would print as ``200``."""
    return f"""transform(array({value}), v -> concat(to_json(v), IF(
        {_is('v', 'DECIMAL')} AND endswith(schema_of_variant(v), ',0)') AND try_variant_get(v, '$', 'bigint') IS NOT NULL, '.0', '')))[0]"""


def _object(*members: tuple[str, str]) -> str:
    """JSON text of an object from (key, SQL of the value's JSON text); members whose text is null are left out."""
    return "concat('{', concat_ws(',', " + ", ".join(f"""concat('"{key}":', {text})""" for key, text in members) + "), '}')"


_CUSTOM = _object(*[(k, _json(_get("a", f"$.custom.{k}"))) for k in CUSTOM_KEYS])
_ANNOTATION = _object(*[(k, _json(_get("a", f"$.{k}"))) for k in ANNOTATION_KEYS],
                      ("custom", f"IF({_is(_get('a', '$.custom'), 'OBJECT')}, {_CUSTOM}, NULL)"))
_ANNOTATIONS = f"""CASE
  WHEN {_is('_annotations', 'ARRAY')} THEN concat('[', array_join(transform(
       try_variant_get(_annotations, '$', 'array<variant>'), a -> {_ANNOTATION}), ','), ']')
  WHEN {_is('_annotations', 'OBJECT')} THEN '{{}}'
  ELSE {_json('_annotations')} END"""
_TRACE = f"""CASE
  WHEN {_is('_trace', 'OBJECT')} THEN {_object(('annotations', _ANNOTATIONS))}
  WHEN {_is('_trace', 'ARRAY')} THEN '[]'
  ELSE {_json('_trace')} END"""


def trace_copy_without_client_data(spark: SparkSession, data_dir: str, copy_dir: str | None = None) -> DataFrame:
    """Write the distinct topic records with messages cut down to what latency jobs read; returns the new table.

    Client addresses, request ids and search texts are gone, and so is every
    other key that is not listed above.  Spans and faults decoded from the copy
    equal those of the topic.  A ``custom`` value that is no object is left out,
    an annotation that is no object becomes an empty one, and a message that is no JSON becomes null.
    """
    enable_trace_parsing(spark)
    columns = [*RECORD_KEY, "arrival_ts", "key"]
    parsed = read_table(spark, data_dir, "trace_records").select(*columns, F.expr("try_parse_json(value)").alias("_message"))
    parts = (parsed.select(*columns, "_message", F.expr(_get("_message", "$.trace")).alias("_trace"))
             .select("*", F.expr(_get("_trace", "$.annotations")).alias("_annotations")))
    value = F.when(F.col("_message").isNotNull(), F.expr(_object(("trace", _TRACE))))
    target = copy_dir or fresh_dir(spark, "trace_copy")
    distinct_records(parts.select(*columns, value.alias("value"))).write.parquet(target)
    return spark.read.parquet(target)
