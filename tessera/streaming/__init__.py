"""Structured Streaming jobs and restartable incremental batch jobs.

Streaming jobs read a table as a file stream, keep their progress and state
in a checkpoint folder and publish each micro-batch's result to a Parquet
table; run with ``availableNow`` they consume what is there and stop, and a
rerun with the same folder resumes where the last one ended. Incremental
jobs process named batches and keep a ledger of the batches already applied.
"""
