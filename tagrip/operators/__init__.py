"""DataFrame transformations. Generic operators live here and domain-specific ones in subpackages."""
