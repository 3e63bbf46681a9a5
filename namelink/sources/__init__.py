"""Readers and writers for input tables, text files, dictionaries, catalog tables and persisted state."""
