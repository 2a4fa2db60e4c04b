"""Column expressions for titles, dates, pay and lists. All of them run inside the JVM."""
