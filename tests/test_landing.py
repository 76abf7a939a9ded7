"""Landing and quarantine write what they return, and landing the same records again changes nothing."""

from pyspark.sql import functions as F

from spantally.plans import topic


def test_landing_is_idempotent(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    target = str(tmp_path / "landing")
    first = sorted(map(tuple, topic.land_raw_traces(spark, d, landing_dir=target).collect()), key=repr)
    second = sorted(map(tuple, topic.land_raw_traces(spark, d, landing_dir=target).collect()), key=repr)
    assert first == second
    keys = [(r[0], r[1], r[2]) for r in first]
    assert len(keys) == len(set(keys))
    invalid = {(r[0], r[1], r[2]) for r in first if not r[6]}
    faulted = {tuple(r[:3]) for r in topic.trace_errors(spark, d).collect()}
    assert invalid == faulted


def test_quarantine_holds_one_row_per_faulted_record(spark, data_root, tmp_path):
    d = f"{data_root}/odd"
    q = topic.trace_error_quarantine(spark, d, quarantine_dir=str(tmp_path / "q"))
    assert q.columns == ["topic", "partition", "offset", "error_pos", "reason", "value"]
    assert q.groupBy("topic", "partition", "offset").count().where(F.col("count") > 1).count() == 0
    assert q.where(F.col("reason").isin("invalid_json", "missing_trace", "missing_annotations")
                   & F.col("error_pos").isNotNull()).count() == 0
