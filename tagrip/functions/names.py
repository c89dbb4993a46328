"""Identifier quoting for column names that come from a caller or a file header."""


def quoted(name: str) -> str:
    """Escape and backtick-quote a name for safe use as an identifier in an SQL expression."""
    return "`" + name.replace("`", "``") + "`"
