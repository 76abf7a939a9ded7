"""Text formats of the latency feed and reports, and small text classifications.

All are built-in column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column) -> Column:
    """Decimal text of a value, or the text ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def stats_line(second: Column, uri: Column, min_ms: Column, max_ms: Column, num_samples: Column,
               total_ms: Column) -> Column:
    """The metric feed line ``second,uri,min,max,count,total``: no quoting, nulls as ``null``."""
    return F.concat_ws(",", _text(second), _text(uri), _text(min_ms), _text(max_ms), _text(num_samples),
                       _text(total_ms))


def float_mean(total_ms: Column, num_samples: Column) -> Column:
    """Mean latency computed in 32-bit float, as the report prints it.

    Both operands are rounded to float first; the double quotient of two floats
    rounded back to float equals the float quotient exactly.
    """
    return (total_ms.cast("float").cast("double") / num_samples.cast("float").cast("double")).cast("float")


def report_line(second: Column, uri: Column, num_samples: Column, total_ms: Column) -> Column:
    """``(S, Request URI = U, Total Number of Requests = C, Total Time Taken = T, Average ... = A)``.

    ``A`` is the 32-bit float mean printed as Java prints a float (``33.333332``,
    ``10.0``); a null total prints ``null`` for T and A.
    """
    return F.concat(
        F.lit("("), _text(second),
        F.lit(", Request URI = "), _text(uri),
        F.lit(", Total Number of Requests = "), _text(num_samples),
        F.lit(", Total Time Taken = "), _text(total_ms),
        F.lit(", Average Time Taken for Each Request = "), _text(float_mean(total_ms, num_samples)),
        F.lit(")"),
    )


def status_class(http_status: Column) -> Column:
    """``1xx``..``5xx`` for a three-digit status (optionally ``.0``), ``exception`` for ``null``, else ``other``."""
    return (F.when(http_status.rlike(r"^[1-5][0-9][0-9](\.0)?\z"), F.concat(F.substring(http_status, 1, 1), F.lit("xx")))
            .when(http_status == "null", F.lit("exception"))
            .otherwise(F.lit("other")))


def is_failure(http_status: Column) -> Column:
    """A span failed when its status class is 5xx or exception."""
    return status_class(http_status).isin("5xx", "exception")


def path_template(uri: Column) -> Column:
    """Replace every all-digit path segment with ``{id}`` so per-item URLs collapse into one route."""
    segments = F.split(uri, "/", -1)
    return F.array_join(
        F.transform(segments, lambda seg: F.when(seg.rlike(r"^[0-9]+\z"), F.lit("{id}")).otherwise(seg)), "/")


def first_line(text: Column) -> Column:
    """Text before the first line feed, with one trailing carriage return removed."""
    return F.regexp_replace(F.substring_index(text, "\n", 1), "\r\\z", "")


def uri_family(uri: Column) -> Column:
    """Lower-case form with one trailing slash removed; a lone ``/`` stays as it is."""
    return F.when(uri == "/", uri).otherwise(F.regexp_replace(F.lower(uri), "/\\z", ""))


# A feed integer: optional minus sign and ASCII digits, nothing else.
_FEED_INT = r"^-?[0-9]+\z"


def _feed_int(text: Column) -> Column:
    return F.when(text.rlike(_FEED_INT), text.try_cast("long"))


def parse_stats_line(value: Column) -> Column:
    """Parse a feed line ``second,uri,min,max,count,total`` into a struct with a ``reason`` when invalid.

    One trailing line feed (with a carriage return before it) is removed.  The
    URI is everything between the first comma and the fourth comma from the
    end, so it may hold commas or be empty; the text ``null`` is a null URI.
    Numbers are base-10 64-bit integers; the count must be >= 1 and min <= max.
    """
    text = F.regexp_replace(value, "\\r?\\n\\z", "")
    parts = F.split(text, ",", -1)
    n = F.size(parts)
    second = _feed_int(F.get(parts, 0))
    lo, hi, count, total = [_feed_int(F.try_element_at(parts, F.lit(-i))) for i in (4, 3, 2, 1)]
    uri_text = F.array_join(F.slice(parts, F.lit(2), F.greatest(n - 5, F.lit(0))), ",")
    reason = (F.when(value.isNull(), F.lit("null_value"))
              .when(text == "", F.lit("empty"))
              .when(n < 6, F.lit("missing_field"))
              .when(second.isNull() | lo.isNull() | hi.isNull() | count.isNull() | total.isNull(), F.lit("bad_number"))
              .when(count < 1, F.lit("bad_count"))
              .when(lo > hi, F.lit("min_above_max")))
    return F.struct(
        second.alias("epoch_second"),
        F.when(uri_text != "null", uri_text).alias("uri"),
        lo.alias("min_ms"), hi.alias("max_ms"), count.alias("num_samples"), total.alias("total_ms"),
        reason.alias("reason"))
