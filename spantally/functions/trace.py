"""Decode raw trace messages into typed annotations, paired spans and the first fault.

A message is ``{"trace": {"annotations": [...]}}``.  Annotations are read in
array order (never sorted by time):

* ``SR`` (server receive) opens a request; ``SS`` (server send) closes it and
  pairs with the *latest earlier* ``SR``.
* ``CS`` (client send) opens a downstream call; ``CR`` (client receive) closes it
  and pairs with the latest earlier ``CS`` whose sequence text is equal.  A
  non-string sequence reads as the text ``null``.
* Openers are not consumed, so one opener may serve several closers; an
  unclosed opener yields nothing; other annotation types are skipped.
* The first fault (malformed message or annotation) ends the message; spans
  closed before it are kept.

Everything here is a SQL expression over one row, so decoding is a narrow map
step: no shuffle, no Python, one JSON parse per message.  The chain is a few
projections (``decode_traces``), each computing one array of structs from the
previous one, so no intermediate value is evaluated twice (lambda bodies get no
common-subexpression elimination).  Per-message work is quadratic only in the
annotation count of a single trace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Annotation types that take part in pairing; any other type string is skipped.
ANNOTATION_TYPES = ("SR", "SS", "CS", "CR")
# Span labels: server spans carry a fixed label, client spans "CS/CR <sequence>".
SERVER_LABEL = "Complete Search Query"
CLIENT_LABEL_PREFIX = "CS/CR "
# Fault reasons for a whole message, in the order they are checked.
MESSAGE_REASONS = ("invalid_json", "missing_trace", "missing_annotations")
# Fault reasons per annotation type, in the order they are checked.
ANNOTATION_REASONS = {
    "any": ("bad_type",),
    "SR": ("bad_timestamp", "missing_uri"),
    "SS": ("unmatched_close", "bad_timestamp", "missing_status", "missing_exception"),
    "CS": ("missing_sequence", "bad_timestamp"),
    "CR": ("missing_sequence", "unmatched_close", "bad_timestamp", "missing_uri",
           "missing_status", "missing_exception"),
}

# Server span URI: the request path alone, or "path?query".
SERVER_URI_PATH = "path"
SERVER_URI_PATH_QUERY = "path_query"

ITEMS = "_trace_items"
FAULT = "_trace_fault"

# Keys read from an annotation, by the name used below.
_LEAF_PATHS = {
    "type": "$.type",
    "ts": "$.timestamp",
    "seq": "$.sequence",
    "path": "$.custom.httpRequestPath",
    "query": "$.custom.httpRequestQuery",
    "uri": "$.custom.serviceUri",
    "status": "$.custom.httpStatusCode",
    "exc": "$.custom.exceptionMessage",
}


def _leaf(src: str, path: str) -> str:
    """``struct<v, k>``: the VARIANT at ``path`` (SQL null when missing) and its type name, each once."""
    return (f"transform(array(try_variant_get({src}, '{path}', 'variant')), "
            f"x -> named_struct('v', x, 'k', schema_of_variant(x)))[0]")


def _string(lf: str) -> str:
    """Text of a JSON string leaf; null for missing, JSON null and non-string values."""
    return f"IF({lf}.k = 'STRING', variant_get({lf}.v, '$', 'string'), NULL)"


def _rendered(lf: str) -> str:
    """A present JSON value printed as text the way the producers log it.

    A string as is, an integer in decimal, another number as a Java double
    prints (``200.0``), JSON null as ``null``, ``true``/``false``, an object or
    array as the empty string.  VARIANT stores ``200.0`` as an integral decimal,
    so a decimal that fits in 64 bits came from a fractional literal.
    """
    return f"""CASE
      WHEN {lf}.v IS NULL THEN NULL
      WHEN {lf}.k = 'STRING' THEN variant_get({lf}.v, '$', 'string')
      WHEN {lf}.k = 'VOID' THEN 'null'
      WHEN {lf}.k IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT') THEN CAST(variant_get({lf}.v, '$', 'bigint') AS STRING)
      WHEN startswith({lf}.k, 'DECIMAL') AND endswith({lf}.k, ',0)')
           AND try_variant_get({lf}.v, '$', 'bigint') IS NULL
        THEN CAST(variant_get({lf}.v, '$', 'decimal(38,0)') AS STRING)
      WHEN startswith({lf}.k, 'DECIMAL') OR {lf}.k IN ('DOUBLE', 'FLOAT')
        THEN CAST(variant_get({lf}.v, '$', 'double') AS STRING)
      WHEN {lf}.k = 'BOOLEAN' THEN CAST(variant_get({lf}.v, '$', 'boolean') AS STRING)
      ELSE '' END"""


# Step 1: message level.  A non-array ``annotations`` value (null, scalar) gives
# no rows and no fault, except an object, which is a fault.
_ANNS_SQL = "try_variant_get(_trace_anns_v, '$', 'array<variant>')"
_MSG_REASON_SQL = f"""CASE
  WHEN _trace_v IS NULL THEN 'invalid_json'
  WHEN _trace_anns_v IS NOT NULL THEN
    IF({_ANNS_SQL} IS NULL AND startswith(schema_of_variant(_trace_anns_v), 'OBJECT'), 'missing_annotations', NULL)
  WHEN try_variant_get(_trace_v, '$.trace', 'variant') IS NULL THEN 'missing_trace'
  ELSE 'missing_annotations' END"""

# Step 2: every key an annotation may need, looked up and typed once.
_LEAVES_SQL = ("transform(_trace_anns, (a, i) -> named_struct('pos', i, "
               + ", ".join(f"'{name}', {_leaf('a', path)}" for name, path in _LEAF_PATHS.items())
               + "))")

# Step 3: text readings of the keys.
_TEXTS_SQL = f"""transform(_trace_leaves, l -> named_struct(
  'pos', l.pos,
  'typ', {_string('l.type')},
  'ts_text', {_string('l.ts')},
  'has_seq', l.seq.v IS NOT NULL,
  'seq_text', coalesce({_string('l.seq')}, 'null'),
  'has_path', l.path.v IS NOT NULL,
  'path_text', {_string('l.path')},
  'has_query', l.query.v IS NOT NULL,
  'query_text', {_string('l.query')},
  'has_uri', l.uri.v IS NOT NULL,
  'uri_text', {_string('l.uri')},
  'status_text', {_rendered('l.status')},
  'exc_text', {_rendered('l.exc')}))"""

# Step 4: typed annotations; fields that do not belong to a type are null.  A
# timestamp is a JSON string holding a signed decimal long, nothing else.
_TYPES = ", ".join(f"'{t}'" for t in ANNOTATION_TYPES)
_TYPED_SQL = f"""transform(_trace_texts, t -> transform(array(IF(t.typ IN ({_TYPES}), t.typ, NULL)), k -> named_struct(
  'pos', t.pos,
  'type', k,
  'bad_type', t.typ IS NULL,
  'timestamp_ms', IF(k IS NOT NULL AND t.ts_text RLIKE '^[+-]?[0-9]+\\\\z', try_cast(t.ts_text AS BIGINT), NULL),
  'sequence', IF(k IN ('CS', 'CR') AND t.has_seq, t.seq_text, NULL),
  'has_path', IF(k = 'SR', t.has_path, NULL),
  'request_path', IF(k = 'SR', t.path_text, NULL),
  'has_query', IF(k = 'SR', t.has_query, NULL),
  'request_query', IF(k = 'SR', t.query_text, NULL),
  'has_uri', IF(k = 'CR', t.has_uri, NULL),
  'service_uri', IF(k = 'CR', t.uri_text, NULL),
  'http_status', IF(k IN ('SS', 'CR'), t.status_text, NULL),
  'exception_any', IF(k IN ('SS', 'CR'), t.exc_text, NULL)))[0])"""

# Step 5: each closer's opener: the latest earlier SR for an SS, the latest
# earlier CS of equal sequence text for a CR; with the opener's row and the
# duration, each computed once per closer.
_OPEN_SQL = """transform(_trace_typed, e -> transform(array(CASE
  WHEN e.type = 'SS' THEN aggregate(_trace_typed, CAST(NULL AS INT),
         (acc, o) -> IF(o.type = 'SR' AND o.pos < e.pos, o.pos, acc))
  WHEN e.type = 'CR' THEN aggregate(_trace_typed, CAST(NULL AS INT),
         (acc, o) -> IF(o.type = 'CS' AND o.pos < e.pos AND o.sequence = e.sequence, o.pos, acc))
  END), p -> transform(array(IF(p IS NULL, NULL, _trace_typed[p])), op -> named_struct(
    'e', e, 'open_pos', p, 'op', op, 'duration', try_subtract(e.timestamp_ms, op.timestamp_ms)))[0])[0])"""


def _checked_sql(server_uri: str) -> str:
    """Step 6: span fields of closers and each annotation's fault reason, in check order."""
    if server_uri == SERVER_URI_PATH_QUERY:
        sr_uri_missing = "NOT w.e.has_path OR NOT w.e.has_query"
        server_uri_sql = "concat(coalesce(w.op.request_path, 'null'), '?', coalesce(w.op.request_query, 'null'))"
    else:
        sr_uri_missing = "NOT w.e.has_path"
        server_uri_sql = "w.op.request_path"
    return f"""transform(_trace_open, w -> named_struct(
        'pos', w.e.pos,
        'type', w.e.type,
        'timestamp_ms', w.e.timestamp_ms,
        'sequence', w.e.sequence,
        'request_path', w.e.request_path,
        'request_query', w.e.request_query,
        'service_uri', w.e.service_uri,
        'http_status', w.e.http_status,
        'exception_message', IF(w.e.http_status = 'null', w.e.exception_any, NULL),
        'reason', CASE
          WHEN w.e.bad_type THEN 'bad_type'
          WHEN w.e.type = 'SR' THEN CASE
            WHEN w.e.timestamp_ms IS NULL THEN 'bad_timestamp'
            WHEN {sr_uri_missing} THEN 'missing_uri' END
          WHEN w.e.type = 'SS' THEN CASE
            WHEN w.open_pos IS NULL THEN 'unmatched_close'
            WHEN w.e.timestamp_ms IS NULL OR w.duration IS NULL THEN 'bad_timestamp'
            WHEN w.e.http_status IS NULL THEN 'missing_status'
            WHEN w.e.http_status = 'null' AND w.e.exception_any IS NULL THEN 'missing_exception' END
          WHEN w.e.type = 'CS' THEN CASE
            WHEN w.e.sequence IS NULL THEN 'missing_sequence'
            WHEN w.e.timestamp_ms IS NULL THEN 'bad_timestamp' END
          WHEN w.e.type = 'CR' THEN CASE
            WHEN w.e.sequence IS NULL THEN 'missing_sequence'
            WHEN w.open_pos IS NULL THEN 'unmatched_close'
            WHEN w.e.timestamp_ms IS NULL OR w.duration IS NULL THEN 'bad_timestamp'
            WHEN NOT w.e.has_uri THEN 'missing_uri'
            WHEN w.e.http_status IS NULL THEN 'missing_status'
            WHEN w.e.http_status = 'null' AND w.e.exception_any IS NULL THEN 'missing_exception' END
          END,
        'open_pos', w.open_pos,
        'start_ms', w.op.timestamp_ms,
        'duration_ms', w.duration,
        'kind', CASE w.e.type WHEN 'SS' THEN 'server' WHEN 'CR' THEN 'client' END,
        'label', CASE w.e.type WHEN 'SS' THEN '{SERVER_LABEL}'
                 WHEN 'CR' THEN concat('{CLIENT_LABEL_PREFIX}', w.e.sequence) END,
        'uri', CASE w.e.type WHEN 'SS' THEN {server_uri_sql} WHEN 'CR' THEN w.e.service_uri END))"""


_FAULT_SQL = """CASE
  WHEN _trace_msg_reason IS NOT NULL THEN named_struct('pos', CAST(NULL AS INT), 'reason', _trace_msg_reason)
  ELSE try_element_at(transform(filter(_trace_checked, e -> e.reason IS NOT NULL),
                                e -> named_struct('pos', e.pos, 'reason', e.reason)), 1)
  END"""

_ITEMS_SQL = ("filter(_trace_checked, e -> e.type IS NOT NULL "
              "AND (_trace_fault.pos IS NULL OR e.pos < _trace_fault.pos))")


def enable_trace_parsing(spark: SparkSession) -> None:
    """Session setting the decoder relies on: a repeated JSON key keeps its last value."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_traces(df: DataFrame, value_col: str = "value", server_uri: str = SERVER_URI_PATH) -> DataFrame:
    """Add the decoded trace of ``value_col`` to every row of ``df``.

    Adds two columns:

    * ``_trace_fault``: ``struct<pos:int, reason:string>``, null for a clean
      message; ``pos`` is null for a message-level fault.
    * ``_trace_items``: the SR/SS/CS/CR annotations *before* the first fault, each
      with ``pos``, ``type``, ``timestamp_ms``, ``sequence``, ``request_path``,
      ``request_query``, ``service_uri``, ``http_status``,
      ``exception_message``, its opener index ``open_pos`` and, for closers, the
      span fields ``start_ms``, ``duration_ms``, ``kind``, ``label``, ``uri``.

    ``server_uri`` chooses the server span URI: the request path, or
    ``path?query`` (where a missing query key is a ``missing_uri`` fault).
    """
    enable_trace_parsing(df.sparkSession)
    keep = [F.col(c) for c in df.columns]
    steps = [
        ("_trace_v", f"try_parse_json({value_col})", []),
        ("_trace_anns_v", "try_variant_get(_trace_v, '$.trace.annotations', 'variant')", ["_trace_v"]),
        ("_trace_anns", f"coalesce(IF({_MSG_REASON_SQL} IS NULL, {_ANNS_SQL}, NULL), array())",
         [f"{_MSG_REASON_SQL} AS _trace_msg_reason"]),
        ("_trace_leaves", _LEAVES_SQL, ["_trace_msg_reason"]),
        ("_trace_texts", _TEXTS_SQL, ["_trace_msg_reason"]),
        ("_trace_typed", _TYPED_SQL, ["_trace_msg_reason"]),
        ("_trace_open", _OPEN_SQL, ["_trace_msg_reason"]),
        ("_trace_checked", _checked_sql(server_uri), ["_trace_msg_reason"]),
        (FAULT, _FAULT_SQL, ["_trace_checked"]),
        (ITEMS, _ITEMS_SQL, [FAULT]),
    ]
    out = df
    for name, sql, carry in steps:
        out = out.select(*keep, *[F.expr(c) for c in carry], F.expr(sql).alias(name))
    return out


# Span struct fields, in output order.
SPAN_FIELDS = ("close_pos", "kind", "label", "start_ms", "stop_ms", "duration_ms", "epoch_second", "uri",
               "http_status", "exception_message")


def span_array_sql(kinds: tuple[str, ...] = ("server", "client"), dedupe: bool = False, items: str = ITEMS) -> str:
    """SQL for a decoded message's spans as an array of structs (fields ``SPAN_FIELDS``).

    With ``dedupe`` only the last-closed span per (epoch_second, uri) survives,
    across both kinds; two null URIs are equal.
    """
    kind_list = ", ".join(f"'{k}'" for k in kinds)
    spans = f"""transform(filter({items}, e -> e.kind IN ({kind_list})), e -> named_struct(
      'close_pos', e.pos, 'kind', e.kind, 'label', e.label, 'start_ms', e.start_ms, 'stop_ms', e.timestamp_ms,
      'duration_ms', e.duration_ms, 'epoch_second', e.start_ms div 1000, 'uri', e.uri,
      'http_status', e.http_status, 'exception_message', e.exception_message))"""
    if dedupe:
        spans = f"""transform(array({spans}), ss -> filter(ss, s -> NOT exists(ss, o -> o.close_pos > s.close_pos
          AND o.epoch_second = s.epoch_second AND o.uri <=> s.uri)))[0]"""
    return spans


def span_array(kinds: tuple[str, ...] = ("server", "client"), dedupe: bool = False) -> Column:
    """Column form of ``span_array_sql``."""
    return F.expr(span_array_sql(kinds, dedupe))


def int_div(x: Column, n: int) -> Column:
    """Integral division truncating toward zero, as Java's long division does."""
    return F.call_function("div", x, F.lit(n))


def floor_to(x: Column, n: int) -> Column:
    """Largest multiple of ``n`` not above ``x`` (rounds toward minus infinity)."""
    return x - F.pmod(x, F.lit(n))


def epoch_second(ms: Column) -> Column:
    """Second of an epoch-millisecond time, truncated toward zero (-1500 ms is second -1)."""
    return int_div(ms, 1000)
