"""Readers and writers: tables, CSV, spreadsheet workbooks and partitioned outputs."""
