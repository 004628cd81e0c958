"""Ingest and maintain readings: loading, archiving, corrections and calibration."""
