"""Generic DataFrame operators with no job posting logic.

Each operator handles key skew, as described in its docstring.
"""
