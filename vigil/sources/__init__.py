"""Readers and writers for the clinical tables, always with declared types."""
