"""Column expressions used inside the operators; all run inside the JVM."""
