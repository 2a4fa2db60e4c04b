"""Tests for the corpus operators. All texts, pages and vectors generated here are synthetic."""
