"""Sources: declared-schema readers for tables, order documents, lookups and exports."""

from vitrina.sources.tables import Tables, read_table

__all__ = ["Tables", "read_table"]
