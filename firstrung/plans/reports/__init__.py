"""Published reports: pay, posting counts and top skills per role, timeframe and month.

The input is the clean table or any compatible table in which rows with the same ``uuid`` and
``role`` are exact duplicates. Such duplicates occur when a title mentions the same role twice.
"""
