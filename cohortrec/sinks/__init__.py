"""Sinks: published recommendation files and the run audit table."""
