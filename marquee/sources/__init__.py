"""Table, SQL and document sources."""

from marquee.sources.documents import read_documents, write_documents
from marquee.sources.tables import parameterized_sql, read_table, register_tables, table_scan

__all__ = ["parameterized_sql", "read_documents", "read_table", "register_tables", "table_scan", "write_documents"]
