"""Incremental versions of the jobs on Structured Streaming.

Each stream keeps its progress in a checkpoint folder, so a stopped query
restarts where it left off, and writes through ``foreachBatch`` into a table
folder with one sub-folder per micro-batch. A replayed micro-batch overwrites
its own sub-folder, so a restart never duplicates rows; readers merge the
batches by key.
"""
