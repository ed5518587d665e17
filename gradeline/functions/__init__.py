"""Column expressions built from Spark's own functions, so that they run inside
whole-stage code generation and never leave the JVM."""
