"""Schemas, readers and sinks. All file format and directory layout handling lives in this package."""
