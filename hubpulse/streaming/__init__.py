"""Incremental ingest with Structured Streaming: files to bronze, bronze to silver.

Both streams run as drain-and-stop jobs (``availableNow``): each run
processes whatever arrived since the checkpoint and then stops, which suits
a scheduled daily job and restarts cleanly after a failure.
"""
