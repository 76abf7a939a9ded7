"""Structured Streaming jobs: the live latency feed and its stateful companions."""
