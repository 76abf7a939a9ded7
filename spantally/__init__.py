"""spantally: request-trace latency analytics on Spark.

Raw trace messages (JSON with an ordered ``trace.annotations`` array) are
parsed once into VARIANT, turned into typed annotations, paired into server
and downstream-call spans, and summarised per start second and URI.  The same
DataFrame functions serve batch jobs and Structured Streaming; all per-message
work is built-in Spark expressions, so it runs inside the JVM without a
shuffle, and every aggregate uses Spark's partial (map-side) aggregation.

Layout:

* ``functions``  column expressions: message parsing, span pairing, text formats
* ``sources``    table, archive and Kafka readers with declared schemas
* ``operators``  DataFrame-to-DataFrame building blocks (spans, stats, feeds, ...)
* ``plans``      complete batch jobs of ``(spark, data_dir)`` over the tables
* ``streaming``  Structured Streaming jobs and their sinks
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
