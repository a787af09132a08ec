"""Sinks for exporting data to relational databases and text files."""
