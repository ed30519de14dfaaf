"""Reading and writing tables: Parquet tables by name, CSV shards, resumable sinks."""

from vidpulse.sources.tables import SCHEMAS, load_table, load_tables
from vidpulse.sources.shards import (
    append_missing,
    drop_header_rows,
    read_shards,
    read_table_csv,
    write_table,
)

__all__ = [
    "SCHEMAS", "load_table", "load_tables", "append_missing", "drop_header_rows",
    "read_shards", "read_table_csv", "write_table",
]
