"""Profiling and repair of missing and invalid data in the raw table."""
