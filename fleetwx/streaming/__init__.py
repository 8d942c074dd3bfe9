"""Structured Streaming jobs: incremental loads and continuously maintained models.

Each job reads landed files with a declared schema, keeps its progress in a
checkpoint, and applies every micro-batch with ``foreachBatch`` so that a
replayed micro-batch changes nothing.
"""
