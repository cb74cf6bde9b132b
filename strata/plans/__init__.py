"""Layer jobs and query entry points composed from the operators."""
