"""Ingestion, modelling, quality and privacy jobs for monthly business-registry snapshots."""

__version__ = "0.2.0"
