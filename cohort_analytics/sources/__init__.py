"""Readers and writers: Parquet extracts, CSV exports, versioned tables."""

from cohort_analytics.sources.csv import (
    current_export,
    export_once,
    infer_text_types,
    read_csv_inferred,
    read_csv_text,
    write_csv,
)
from cohort_analytics.sources.encoding import file_encodings, read_csv_mixed_encoding
from cohort_analytics.sources.tables import read_table, read_tables
from cohort_analytics.sources.versioned import (
    committed_versions,
    latest_version,
    read_latest,
    read_version,
    write_version,
)

__all__ = [
    "committed_versions", "current_export", "export_once", "file_encodings", "infer_text_types", "latest_version",
    "read_csv_inferred", "read_csv_mixed_encoding", "read_csv_text", "read_latest",
    "read_table", "read_tables", "read_version", "write_csv", "write_version",
]
