"""Incremental jobs over Structured Streaming.

Sources are append-only Parquet folders read with ``readStream``. Sinks use
``foreachBatch`` and append each micro-batch as a new attempt under
``batch=<id>/attempt=<id>`` partitions, then mark the attempt finished.
Readers take one finished attempt per batch, so a batch replayed after a
restart is never counted twice and nothing is overwritten; together with the
streaming checkpoint this gives exactly-once results.
"""
