"""Daily volume checks and analysis of their history."""
