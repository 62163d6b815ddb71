"""Downstream impact analysis of PII and test failures using column lineage."""
