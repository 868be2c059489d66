"""Text clean-up for dimension values that arrive with case and blank variants."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Blank characters: spaces and tabs.
BLANKS = "[ \t]+"


def norm(col) -> Column:
    """Trim, collapse inner runs of blanks to one space and lower-case; null stays null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(F.regexp_replace(c, BLANKS, " ")))


def norm_event_type(col) -> Column:
    """Event type as trimmed, lower-cased text with '-' read as '_'."""
    return F.translate(norm(col), "-", "_")


def trim_blanks(col) -> Column:
    """Strip leading and trailing spaces and tabs, keeping inner text as it is."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "^[ \t]+|[ \t]+$", "")
