"""Structured Streaming forms of the ingest, cleaning and running-total jobs.

Sinks write through ``foreachBatch`` into folders keyed by the micro-batch
id and replaced with dynamic partition overwrite, so a batch replayed after
a stop replaces its own output: exactly-once results without an external
transaction log.  Copy checks across batches anti-join a batch only against
the stored rows of the same scrape days (partition pruning), so the state
that a batch reads stays bounded instead of growing with the whole history.
"""
