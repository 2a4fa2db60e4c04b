"""Firstrung: what junior jobs pay and which skills they ask for, computed on Apache Spark."""

__version__ = "0.1.0"
