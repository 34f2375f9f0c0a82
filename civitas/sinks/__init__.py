"""Writers for published tables and exports."""

from civitas.sinks.tables import (append_table, insert_missing_into, publish_together, publish_tables,
                                  read_all,
                                  read_current, read_current_partitions, replace_partitions, run_writes,
                                  replace_table, stamp, write_delimited, write_per_group)

__all__ = ["append_table", "insert_missing_into", "publish_together", "publish_tables", "read_all", "read_current",
           "read_current_partitions", "replace_partitions", "replace_table", "run_writes", "stamp",
           "write_delimited", "write_per_group"]
