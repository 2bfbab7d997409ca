"""Readers for the raw tables and for workbook exports."""

from valuecraft.sources.tables import (
    EXPORT_FILES_SCHEMA,
    ORDER_LINES_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    read_export_files,
    read_order_lines,
    read_score_requests,
    read_table,
)

__all__ = [
    "EXPORT_FILES_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "SCORE_REQUESTS_SCHEMA",
    "read_export_files",
    "read_order_lines",
    "read_score_requests",
    "read_table",
]
