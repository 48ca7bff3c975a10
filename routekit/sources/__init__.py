"""Readers for the operational and customer-service tables, and report sinks."""

from routekit.sources.tables import Inputs, read_inputs, read_table, read_jdbc_table, JdbcSource
from routekit.sources.sinks import write_table, write_timeline, write_csv, read_csv

__all__ = [
    "Inputs", "read_inputs", "read_table", "read_jdbc_table", "JdbcSource",
    "write_table", "write_timeline", "write_csv", "read_csv",
]
