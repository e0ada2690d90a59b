"""Structured Streaming versions of the incremental jobs.

Every stream reads its input with a declared schema, keeps its progress and
state in a checkpoint folder on shared storage, and writes through
``foreachBatch`` sinks that rewrite only the partitions a micro-batch touched.
A replayed micro-batch recomputes the same partitions, so restarts never
double count.
"""
