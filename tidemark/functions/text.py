"""Text predicates on event envelopes."""

from pyspark.sql import Column, functions as F

# White space as Python's str.isspace() sees it: the Unicode White_Space
# characters (which Java's (?U)\s matches) plus the separators U+001C..U+001F.
BLANK_PATTERN = r"(?U)^[\s\x{1c}-\x{1f}]*\z"


def is_blank(c: Column) -> Column:
    """True when the text is null or consists of white space only."""
    return c.isNull() | c.rlike(BLANK_PATTERN)


def id_key(c: Column) -> Column:
    """The event ID used for matching: IDs compare exactly and null counts as ''."""
    return F.coalesce(c, F.lit(""))
