"""Schema definitions, readers and writers for files and stored tables."""
