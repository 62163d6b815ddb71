"""Erasure and access requests, their audit trail, and exports without personal data."""
