"""Readers and writers for the tables and files the jobs consume and produce."""

from tabprep.sources.tables import (
    TABLES,
    table_path,
    read_table,
    read_campaigns,
    read_text_lines,
    read_campaign_csv_lines,
    read_cover_train,
    read_cover_test,
)
from tabprep.sources.files import (
    csv_scan,
    csv_scan_inferred,
    csv_scan_headerless,
    text_scan,
    parquet_scan,
    parquet_sink,
    csv_sink,
    text_sink,
)

__all__ = [
    "TABLES",
    "table_path",
    "read_table",
    "read_campaigns",
    "read_text_lines",
    "read_campaign_csv_lines",
    "read_cover_train",
    "read_cover_test",
    "csv_scan",
    "csv_scan_inferred",
    "csv_scan_headerless",
    "text_scan",
    "parquet_scan",
    "parquet_sink",
    "csv_sink",
    "text_sink",
]
