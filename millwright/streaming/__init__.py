"""Structured Streaming jobs.

Every stream keeps its progress in a checkpoint folder and writes through sinks
that tolerate a replayed micro-batch: file sinks (exactly-once by their commit
log) or ``foreachBatch`` writers that overwrite the batch's own partition, so
a restart after a stop at any point neither loses nor doubles rows.
"""
