"""Readers and writers: warehouse tables, daily transaction files, CSV staging, JDBC."""
