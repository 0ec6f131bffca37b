"""Readers and writers for message logs and tables, batch and streaming."""
