"""Column builders: JVM-side expressions reused by the operators."""
