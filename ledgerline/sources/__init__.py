"""Readers for the six raw extracts: Parquet tables and CSV files."""

from ledgerline.sources.tables import (
    BRONZE_SCHEMAS,
    BRONZE_TABLES,
    Bronze,
    read_bronze,
    read_table,
)

__all__ = ["BRONZE_SCHEMAS", "BRONZE_TABLES", "Bronze", "read_bronze", "read_table"]
