"""Readers and writers for panels, feeds, feature tables and submissions."""

from panelcast.sources.panel_io import (
    read_feed,
    read_panel,
    read_raw,
    read_table,
    write_submission_csv,
    write_table,
)

__all__ = ["read_feed", "read_panel", "read_raw", "read_table", "write_submission_csv", "write_table"]
