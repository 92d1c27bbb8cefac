"""Row-level helpers that return Column expressions, so evaluation stays in the JVM."""
