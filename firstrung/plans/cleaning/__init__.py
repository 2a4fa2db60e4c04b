"""Build the clean table of junior roles from the master table, and audit the cleaning steps."""
