"""Readers, writers and catalog tables."""

from tessera.sources.tables import (
    read_table,
    any_charset,
    read_csv,
    write_csv,
    write_table,
    create_catalog_table,
    append_rows,
)
