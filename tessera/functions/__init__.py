"""Column-level helpers. Every function returns a ``Column`` built from Spark's
own expressions, so it stays inside whole-stage code generation."""
