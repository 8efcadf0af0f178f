"""Readers for stored inputs: tables, CSV files, zip archives, workbooks and pages."""

from carepanel.sources.tables import read_table

__all__ = ["read_table"]
