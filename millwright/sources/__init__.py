"""Readers and writers: source tables, files, catalog tables and JDBC targets."""
