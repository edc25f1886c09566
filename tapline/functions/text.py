"""Text clean-up that matches how offers are compared."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (Java's White_Space under (?U)) plus the four ASCII
# separators U+001C..U+001F, which Python's str.strip() also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
_EDGE_WS = r"(?U)\A" + _WS + r"+|" + _WS + r"+\z"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space, no-break space included."""
    return F.regexp_replace(col, _EDGE_WS, "")


def is_blank(col: Column) -> Column:
    """True when the text holds only white space (or nothing)."""
    return strip_ws(col) == F.lit("")


def offer_normal_form(col: Column) -> Column:
    """Trimmed, lower-cased offer text; ``-`` and ``_`` stay distinct."""
    return F.lower(strip_ws(col))
