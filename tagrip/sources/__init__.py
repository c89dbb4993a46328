"""I/O for input tables, CSV files, versioned tables, saved models and scratch storage."""
