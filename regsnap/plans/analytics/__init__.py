"""Reports and models on establishments, legal units and communes."""
