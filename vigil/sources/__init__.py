"""Reading inputs and writing the store and published tables."""
