"""Readers and writers for Parquet tables, export directories, JSON ledgers and updatable tables."""
