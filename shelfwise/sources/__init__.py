"""Readers and writers: feed tables, workbooks, CSV files and storage layers."""
