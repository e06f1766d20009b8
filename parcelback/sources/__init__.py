"""Readers for the exports and writers for tables and reports, on any file system that Spark supports."""
