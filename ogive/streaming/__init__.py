"""Structured Streaming versions of scoring and monitoring, with fault-tolerant sinks."""
