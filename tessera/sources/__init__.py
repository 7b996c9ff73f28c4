"""Readers, sinks and persistent tables."""
from tessera.sources.files import (
    AIRPORT_SCHEMA,
    coalesced,
    read_csv_inferred,
    read_csv_with_schema,
    read_delimited,
    read_delimited_tables,
    read_text,
    read_text_glob,
    write_csv,
    write_json,
    write_text,
)
from tessera.sources.storage import (
    VersionedTable,
    load_into,
    scratch_dir,
    write_quarantine,
    write_split,
    write_table,
)
from tessera.sources.tables import load_table, stream_table

__all__ = [
    "AIRPORT_SCHEMA",
    "VersionedTable",
    "coalesced",
    "load_table",
    "read_csv_inferred",
    "read_csv_with_schema",
    "read_delimited",
    "read_delimited_tables",
    "read_text",
    "read_text_glob",
    "load_into",
    "scratch_dir",
    "stream_table",
    "write_csv",
    "write_json",
    "write_quarantine",
    "write_split",
    "write_table",
    "write_text",
]
