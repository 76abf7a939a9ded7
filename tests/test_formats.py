"""Feed and report text formats, and the small text classifications."""

import pytest
from pyspark.sql import functions as F

from spantally.functions.formats import first_line, parse_stats_line, path_template, report_line, stats_line, \
    status_class, uri_family


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).collect()[0]["x"]


def test_stats_line_keeps_commas_and_prints_nulls(spark):
    cols = [F.col(c) for c in "s u a b n t".split()]
    schema = "s long, u string, a long, b long, n long, t long"
    assert one(spark, stats_line(*cols), schema, (1, "/a,b", 250, 250, 1, 250)) == "1,/a,b,250,250,1,250"
    assert one(spark, stats_line(*cols), schema, (1, None, 100, 100, 1, None)) == "1,null,100,100,1,null"
    assert one(spark, stats_line(*cols), schema, (-1, "/a", -5, 3, 2, -2)) == "-1,/a,-5,3,2,-2"


@pytest.mark.parametrize("n,total,avg", [(3, 100, "33.333332"), (1, 10, "10.0"), (2, None, "null")])
def test_report_line_uses_float_mean(spark, n, total, avg):
    line = one(spark, report_line(F.lit(1), F.col("u"), F.col("n"), F.col("t")), "u string, n long, t long",
               ("/a", n, total))
    t = "null" if total is None else str(total)
    assert line == (f"(1, Request URI = /a, Total Number of Requests = {n}, Total Time Taken = {t}, "
                    f"Average Time Taken for Each Request = {avg})")


@pytest.mark.parametrize("status,cls", [("200", "2xx"), ("200.0", "2xx"), ("503", "5xx"), ("null", "exception"),
                                        ("", "other"), ("600", "other"), ("2000", "other"), ("abc", "other")])
def test_status_class(spark, status, cls):
    assert one(spark, status_class(F.col("s")), "s string", (status,)) == cls


@pytest.mark.parametrize("uri,template", [("/apps/123/details", "/apps/{id}/details"), ("/a/12x/4/", "/a/12x/{id}/"),
                                          ("/", "/"), ("42", "{id}"), ("/検索/7", "/検索/{id}")])
def test_path_template(spark, uri, template):
    assert one(spark, path_template(F.col("u")), "u string", (uri,)) == template


def test_first_line_and_family(spark):
    assert one(spark, first_line(F.col("t")), "t string", ("boom\r\nat x",)) == "boom"
    assert one(spark, first_line(F.col("t")), "t string", ("",)) == ""
    assert one(spark, uri_family(F.col("u")), "u string", ("/Search/",)) == "/search"
    assert one(spark, uri_family(F.col("u")), "u string", ("/",)) == "/"


FEED = [
    ("1,/a,1,5,2,6", (1, "/a", 1, 5, 2, 6, None)),
    ("1,/apps,games,1,5,2,6\n", (1, "/apps,games", 1, 5, 2, 6, None)),
    ("1,null,1,5,2,6\r\n", (1, None, 1, 5, 2, 6, None)),
    ("1,,1,5,2,6", (1, "", 1, 5, 2, 6, None)),
    ("-3,/a,-1,5,2,6", (-3, "/a", -1, 5, 2, 6, None)),
    (None, "null_value"),
    ("", "empty"),
    ("1,/a,5,2,6", "missing_field"),
    ("1,/a,NaN,5,2,6", "bad_number"),
    ("1,/a,1e3,5,2,6", "bad_number"),
    ("1,/a, 4,5,2,6", "bad_number"),
    ("1,/a,1,5,2,6\r", "bad_number"),
    ("1,/a,1,5,2,99999999999999999999", "bad_number"),
    ("1,/a,1,5,0,6", "bad_count"),
    ("1,/a,9,5,2,6", "min_above_max"),
]


@pytest.mark.parametrize("value,expected", FEED)
def test_parse_stats_line(spark, value, expected):
    r = one(spark, parse_stats_line(F.col("v")), "v string", (value,))
    if isinstance(expected, str):
        assert r["reason"] == expected
    else:
        assert tuple(r) == expected
