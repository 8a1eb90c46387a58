"""Column expressions for catalog text, dates, durations and numbers. All run in the JVM."""
