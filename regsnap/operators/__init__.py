"""Generic DataFrame and table operators with no registry-specific logic."""
