"""Skill demand analysis: frequency by role, trends over time, salaries and co-occurrence."""
