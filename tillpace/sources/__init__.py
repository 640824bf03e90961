"""Readers and parsers of the raw scorecard inputs."""

from tillpace.sources.exclusions import current_exclusions, exclusion_names_by_version
from tillpace.sources.fees import (
    accepted_fee_files,
    fee_file_quarantine,
    fee_file_selection,
    parse_fee_lines,
)
from tillpace.sources.tables import RawTables, load_tables, read_table
from tillpace.sources.transactions import export_completion_column, parse_transactions

__all__ = [
    "RawTables",
    "accepted_fee_files",
    "current_exclusions",
    "exclusion_names_by_version",
    "export_completion_column",
    "fee_file_quarantine",
    "fee_file_selection",
    "load_tables",
    "parse_fee_lines",
    "parse_transactions",
    "read_table",
]
