"""I/O for reading extracts and for writing and locating published tables."""
