"""Split one CSV line into fields, JVM-side.

Fields are separated by commas outside double quotes.  A field that is wholly
quoted loses its quotes and doubled quotes inside become one; an unquoted empty
field is null (a quoted empty field is the empty string); nothing is trimmed.
A line is split on its own, so a quoted line break is not supported: landed
lines are already split at line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field per match: text and quoted stretches up to the next comma outside
# quotes; a quote that is never closed is plain text.  The look-behind anchors every match
# at the start of the line or right after a comma.  Possessive repeats keep the
# matcher's stack flat, however long a field is.
_FIELD = r'(?:\A|(?<=,))([^",]*+(?:(?:"[^"]*+"|")[^",]*+)*+)'
_QUOTED = r'\A"(?:[^"]++|"")*+"\z'


def split_csv_line(line: Column) -> Column:
    """array<string> of the line's fields (null for an unquoted empty field)."""
    raw = F.regexp_extract_all(line, F.lit(_FIELD), 1)

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        return (F.when(field == "", F.lit(None).cast("string"))
                .when(field.rlike(_QUOTED), F.regexp_replace(inner, '""', '"'))
                .otherwise(field))

    return F.transform(raw, unquote)


def field_by_name(header: Column, fields: Column, name: str) -> Column:
    """The token under header ``name`` (first such column; null when absent
    or when the line is shorter than the header)."""
    idx = F.array_position(header, F.lit(name))
    return F.when(idx > 0, F.get(fields, (idx - 1).cast("int")))
