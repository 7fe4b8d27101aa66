"""Readers for the raw extracts and the lookup lists."""

from maintspend.sources.extracts import (
    SCHEMAS,
    Extracts,
    as_of_extracts,
    read_extracts,
    read_table,
    table_path,
)

__all__ = ["SCHEMAS", "Extracts", "as_of_extracts", "read_extracts", "read_table", "table_path"]
