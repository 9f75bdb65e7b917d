"""Column expressions for fields, dates and exact amounts. All of them run inside the JVM."""
