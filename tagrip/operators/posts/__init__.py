"""Operators for tagged social posts: labelling, label validation, and tag ranking and summarisation."""
