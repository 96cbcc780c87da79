"""Column expressions used by the operators. All run inside the JVM."""
