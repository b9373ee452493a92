"""Readers and writers for the incident, zone and calendar tables."""

from zonelens.sources.tables import (
    SCHEMAS,
    read_csv,
    read_csv_strings,
    read_features,
    read_report_stream,
    read_table,
    write_csv,
    write_table,
)
