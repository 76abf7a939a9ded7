"""Readers for the trace topic, the archive, the metric feed and consumer commits."""
