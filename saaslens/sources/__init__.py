"""Reading, validating, storing and exporting the product tables."""
