"""Readers for tables, database files, logger text and previous exports."""
