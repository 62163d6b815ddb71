"""Data quality test suites, failing rows and test history reports."""
