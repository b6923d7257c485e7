"""Column-level helpers: text tokenizing, time conversion and line formatting."""
