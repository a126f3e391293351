"""Readers and writers: input tables, log folders, the archive, message tables and SQL databases."""
