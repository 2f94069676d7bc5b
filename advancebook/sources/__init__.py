"""Readers and writers for input directories, delimited text, stored tables and the catalog."""
