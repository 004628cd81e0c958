"""Sessionize readings into buffered chamber sessions, then summarise and export them."""
