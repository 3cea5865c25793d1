"""Readers and writers for raw text files, Parquet tables, persisted state and scratch storage."""
