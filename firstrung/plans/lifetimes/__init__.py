"""Posting lifetime analysis: time on the portal, closures, relistings and reposts."""
