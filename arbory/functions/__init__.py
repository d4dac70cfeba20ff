"""Column expressions shared by the jobs; all run inside the JVM."""

from arbory.functions.columns import (
    format_lineage_line,
    lineage_depth,
    lineage_path,
    lineage_status,
)

__all__ = [
    "format_lineage_line",
    "lineage_depth",
    "lineage_path",
    "lineage_status",
]
