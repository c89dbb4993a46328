"""Descriptive statistics and tests of association for any flat table."""
