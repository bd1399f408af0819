"""Readers and writers for tables, CSV files, word lists and saved models."""
