"""Readers and writers: raw table folders, catalog tables and text files."""
