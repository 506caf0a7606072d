"""Readers for tables and delivered files, and sinks for job outputs."""
