"""Column expressions for cleaning values and applying the university's scales. All run in the JVM."""
