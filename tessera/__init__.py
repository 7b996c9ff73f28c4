"""tessera: batch and streaming analytics jobs for broadcast logs, web logs,
books, airports, tallies and number files, written as Spark DataFrame plans.

Subpackages:

- ``functions``: column expressions (duration parsing, tokenising, quoted
  record splitting, great-circle distance, number tokens).
- ``operators``: DataFrame-to-DataFrame building blocks (star join, grouped
  and conditional sums, top-k, profiling, sampling, sequences, dedup).
- ``sources``: table readers, file readers and sinks, persistent tables.
- ``streaming``: Structured Streaming and incremental batch jobs.
- ``plans``: the end-to-end jobs, each a function of ``(spark, tables_dir)``.
"""
