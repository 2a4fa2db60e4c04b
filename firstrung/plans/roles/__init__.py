"""Relationships between roles, based on spelling, title co-occurrence and required skills."""
