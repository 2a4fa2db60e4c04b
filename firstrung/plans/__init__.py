"""Business logic for job postings, implemented as DataFrame transformations.

In each sub-package, ``queries`` runs that logic on a directory of input tables, and ``sql`` defines
the equivalent DuckDB SQL, which the tests use as the reference for the query results.
"""
