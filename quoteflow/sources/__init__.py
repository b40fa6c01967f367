"""Table readers with declared schemas, and decoders for provider bodies and messages."""

from quoteflow.sources.tables import TABLE_SCHEMAS, read_table, table_path

__all__ = ["TABLE_SCHEMAS", "read_table", "table_path"]
