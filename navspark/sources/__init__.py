"""Declared schemas, extract readers and table sinks."""
