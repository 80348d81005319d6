"""Models trained on audit and plan cache data."""
