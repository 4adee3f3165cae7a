"""Source tables: declared schemas, readers, staging snapshots and JDBC reads."""

from billflow.sources.declared import CONTROL_SCHEMA, LOG_SCHEMA, SOURCE_SCHEMAS
from billflow.sources.tables import SourceTables, read_table

__all__ = ["SOURCE_SCHEMAS", "CONTROL_SCHEMA", "LOG_SCHEMA", "SourceTables", "read_table",
           ]
