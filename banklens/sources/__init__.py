"""Sources: fixed-schema readers for the transaction feed, the staff roster and the core-banking
tables, plus option builders for reading the same tables from a relational database."""

from banklens.sources.tables import SCHEMAS, read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
