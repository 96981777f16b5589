"""Structured Streaming pipelines: router, reporter, publisher and running counts."""
