"""Load delivered files into the raw table, audit loads and roll them back."""
