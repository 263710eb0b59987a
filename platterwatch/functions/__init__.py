"""Row-level column expressions, evaluated entirely in the JVM."""
