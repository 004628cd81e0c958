"""Intermediate results of the extraction pipeline, for tracing a session's lineage."""
