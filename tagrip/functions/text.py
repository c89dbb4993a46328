"""Column expressions for parsing words, tags and repost prefixes from post text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_CHARACTER = "[a-z0-9_]"
TAG_PATTERN = rf"(?<!{WORD_CHARACTER})(?:[#@]{WORD_CHARACTER}|\$[a-z]){WORD_CHARACTER}*"
REPOST_PREFIX = "^RT (@[A-Za-z0-9_]+): "


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, using the faster built-in lower() for pure ASCII text."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def extract_words(lower_text: Column) -> Column:
    """Tokenise lowercase text into maximal runs of word characters, keeping duplicates."""
    return F.regexp_extract_all(lower_text, F.lit(f"{WORD_CHARACTER}+"), 0)


def extract_tags(lower_text: Column) -> Column:
    """Extract the distinct $cashtags, #hashtags and @handles from lowercase text."""
    return F.array_distinct(F.regexp_extract_all(lower_text, F.lit(TAG_PATTERN), 0))


def has_marker(tag: Column) -> Column:
    """Check whether a tag contains $, # or @ at any position."""
    return tag.contains("$") | tag.contains("#") | tag.contains("@")


def contains_whole_word(term: Column, lower_text: Column) -> Column:
    """Check whether the term occurs literally in the text with no word character on either side."""
    escaped_term = F.regexp_replace(term, r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit(f"(?<!{WORD_CHARACTER})"), escaped_term, F.lit(f"(?!{WORD_CHARACTER})")
    )
    return lower_text.contains(term) & F.regexp_like(lower_text, pattern)


def is_repost(content: Column) -> Column:
    """Check whether content starts with 'RT @name: '; the startswith check enables predicate pushdown."""
    return content.startswith("RT @") & content.rlike(REPOST_PREFIX)


def extract_repost_handle(content: Column) -> Column:
    """Extract the lowercase '@name' from a repost; return null for any other content."""
    return F.when(
        is_repost(content), F.lower(F.regexp_extract(content, REPOST_PREFIX, 1))
    )


def format_nullable(text: Column | str) -> Column:
    """Replace null with the string 'None' for display."""
    return F.coalesce(text, F.lit("None"))


def strip_whitespace(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(" \t\r\n"))


def parse_tag_list(text: Column) -> Column:
    """Parse a bracketed list of single- or double-quoted strings, allowing null or None elements."""
    string_pattern = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
    normalised_text = F.regexp_replace(
        text, rf"""\G((?:{string_pattern}|[^"'N]++)*+)None""", "$1null"
    )
    return F.from_json(
        F.when(text.contains("None"), normalised_text).otherwise(text), "array<string>"
    )
