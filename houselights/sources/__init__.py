"""Readers and writers for raw tables, log folders, SQL databases, warehouse tables and report files."""
