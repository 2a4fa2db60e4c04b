"""Pay distribution analysis on the clean table, counting each posting once per role."""
