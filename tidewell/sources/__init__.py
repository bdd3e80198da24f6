"""Readers for tables, text logs and streams."""
from tidewell.sources.tables import read_points, read_table, table_path
from tidewell.sources.text import read_log_lines

__all__ = [
    "read_log_lines",
    "read_points",
    "read_table",
    "table_path",
]
