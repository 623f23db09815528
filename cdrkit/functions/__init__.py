"""Column -> Column expressions. Every function here stays inside the JVM."""
