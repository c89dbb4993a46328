"""Multi-step batch jobs that write tables, files or models."""
