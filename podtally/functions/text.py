"""Text helpers: whitespace stripping and header-name snake-casing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of user agents, methods and episode ids:
# space, tab, newline, carriage return, form feed and vertical tab.
EDGE_WHITESPACE_CHARS = " \t\n\r\f\x0b"


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and line breaks included.

    ``F.trim`` with no argument only removes spaces; given the character set
    it trims all of them without a regular expression."""
    return F.trim(col, F.lit(EDGE_WHITESPACE_CHARS))


def is_blank(col: Column) -> Column:
    """True when the text is empty or only whitespace (null counts as empty)."""
    return strip_whitespace(F.coalesce(col, F.lit(""))) == ""


def snake_case(name: str) -> str:
    """Snake-case a header name.

    An underscore goes before a capital letter that follows a lower-case
    letter or digit, or that is not first and precedes a lower-case letter;
    the result is lower-cased.  ``IPAddress`` -> ``ip_address``,
    ``RequestID`` -> ``request_id``, ``User-Agent`` -> ``user-_agent``.
    This runs on the driver over column names only, never over rows.
    """
    out = []
    for i, ch in enumerate(name):
        if ch.isupper() and i > 0:
            prev = name[i - 1]
            nxt = name[i + 1] if i + 1 < len(name) else ""
            if prev.islower() or prev.isdigit() or nxt.islower():
                out.append("_")
        out.append(ch)
    return "".join(out).lower()
