"""Batch jobs that apply the plans and save the results to a workspace. They are safe to rerun."""
