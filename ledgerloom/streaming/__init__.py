"""Structured Streaming jobs over arriving transaction and position files.

Each job reads a landing folder with ``readStream``, keeps its aggregation
state in Spark's checkpointed state store, and writes every micro-batch
through ``foreachBatch`` into an :class:`EpochTable`, which makes replayed
micro-batches harmless: a restart from the checkpoint never counts a row
twice.
"""
