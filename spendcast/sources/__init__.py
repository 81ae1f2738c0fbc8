"""Sources and sinks: declared schemas, table readers and CSV submissions."""

from spendcast.sources.schemas import SCHEMAS
from spendcast.sources.tables import read_logs, read_table, table_path

__all__ = ["SCHEMAS", "read_logs", "read_table", "table_path"]
