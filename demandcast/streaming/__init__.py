"""Incremental jobs on Structured Streaming with exactly-once, restartable batch writes."""
