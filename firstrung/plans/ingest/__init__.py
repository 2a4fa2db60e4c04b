"""Ingest raw portal responses into the master table, track its history and check feed quality."""
