"""Column expressions: each returns a ``Column`` evaluated inside the JVM."""
