"""Record-health and feed jobs agree with their reference SQL run by DuckDB on the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from spantally.plans import feed, records
from spantally.streaming import stateful

TABLES = ("trace_records", "trace_archive", "stat_lines", "consumer_commits")

CASES = [
    (records.host_traffic_share, records.HOST_TRAFFIC_SHARE_SQL),
    (records.partition_skew, records.PARTITION_SKEW_SQL),
    (records.message_size_profile, records.MESSAGE_SIZE_PROFILE_SQL),
    (records.duplicate_delivery_report, records.DUPLICATE_DELIVERY_REPORT_SQL),
    (records.commit_rewind_audit, records.COMMIT_REWIND_AUDIT_SQL),
    (records.commit_lag_history, records.COMMIT_LAG_HISTORY_SQL),
    (records.consumer_lag, records.CONSUMER_LAG_SQL),
    (feed.consolidate_stat_feed, feed.CONSOLIDATE_STAT_FEED_SQL),
    (stateful.stream_merge_stat_feed, feed.CONSOLIDATE_STAT_FEED_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return round((v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)).timestamp(), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = job(spark, data_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(f"SELECT * FROM ({sql})")
    names = [d[0] for d in cur.description]
    want = cur.fetchall()
    assert names == got.columns
    assert _rows(got.collect()) == _rows(want)
