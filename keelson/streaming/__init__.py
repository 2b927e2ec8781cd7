"""Structured Streaming forms of the operators.

Sources are landed envelope folders (the offline form of a topic subscription); every
query writes through ``foreachBatch`` into per-batch folders, which makes a re-run batch
overwrite its own output: after a restart each record's rows exist exactly once.
"""
