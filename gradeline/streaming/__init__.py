"""Structured Streaming jobs: incremental versions of the batch jobs.

Every job keeps its progress in a checkpoint folder and writes through
``foreachBatch`` into partitions named by the micro-batch id, replacing the
partition when a batch is replayed after a failure. A replay therefore never
duplicates output, and a stopped job resumes from its checkpoint.
"""
