"""Incremental jobs on Structured Streaming.

Landed files and listing rows arrive as a stream. Each micro-batch is merged
into a stored table with ``foreachBatch`` in an idempotent way: rows already
stored are anti-joined away, and derived counts are recomputed for the
partitions a batch touches and overwritten. A micro-batch that is replayed
after a crash therefore changes nothing, and progress lives in the streaming
checkpoint, so stops and restarts neither lose nor double rows. No streaming
state grows with the data.
"""
