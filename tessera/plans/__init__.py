"""End-to-end jobs, one subpackage per data domain. Every job is a function
``job(spark, tables_dir, **params) -> DataFrame`` that reads the named
Parquet tables under ``tables_dir``; jobs with an output step take the
output path as a parameter."""
