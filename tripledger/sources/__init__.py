"""Readers and writers: Parquet tables, XLSX workbooks, JSON manifests and CSV ledgers."""
