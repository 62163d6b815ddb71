"""Staging, the establishment fact table, the commune mart and the builds that produce them."""
