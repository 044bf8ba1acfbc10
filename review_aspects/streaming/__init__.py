"""Structured Streaming jobs that incrementally update result tables as reviews arrive.

The jobs use no watermarks, so late reviews are never dropped. Aggregates with a fixed number of
keys, along with deduplication keys, are kept in Spark's state store. Results that grow with the
number of films or days are merged into partitioned tables to avoid duplicating them in state.
"""
