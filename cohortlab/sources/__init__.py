"""Sources and sinks: declared-schema readers of sheet exports, table writers."""

from cohortlab.sources.tables import SCHEMAS, read_table, table_path
from cohortlab.sources.workspace import cut_lineage, output_path, shared_folder, write_table

__all__ = ["SCHEMAS", "read_table", "table_path", "output_path", "shared_folder", "cut_lineage",
           "write_table"]
