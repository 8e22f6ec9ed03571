"""Outputs of a job: file folders, topics, relational tables, search indexes and
the console.

Streaming sinks that are not exactly-once by themselves are written through
``foreachBatch`` into a location keyed by the micro-batch id and overwritten on a
retry, so a batch replayed after a failure or restart replaces its own output
instead of adding to it.
"""
