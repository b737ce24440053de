"""Readers and writers: the parquet tables, CSV deliveries and result tables."""

from demandspark.sources.tables import read_table

__all__ = ["read_table"]
