"""Token grammar of the raw-file validators.

Two families of checks exist:

* CSV tokens are checked as written (no trimming); a null token is valid.
* NDJSON values are checked by their JSON kind; strings are trimmed first.

All checks are column predicates, so an audit over a whole table is one
aggregation inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapline.functions.text import strip_ws

# Integer: optional sign then decimal digits (any Unicode decimal digit).
INT_PATTERN = r"(?U)\A[+-]?\d+\z"
# Decimal number: optional sign, digits with optional point and digits, or a
# point and digits, then an optional exponent.  NaN and inf do not match.
FLOAT_PATTERN = r"(?U)\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
# The eight accepted boolean words, compared lower-cased.
BOOL_WORDS = ["true", "false", "1", "0", "t", "f", "yes", "no"]
# A calendar date written yyyy-mm-dd.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# yyyy-mm-dd, T or space, hh:mm:ss and an optional fraction.
TIMESTAMP_PATTERN = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]"
                     r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]+)?\z")
# ISO 8601 date or date-time in extended form: a date, optionally T or space
# and hh[:mm[:ss[.fff]]], optionally Z or an offset +hh[:mm].
ISO_DATETIME_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ](?:[01][0-9]|2[0-3])(?::[0-5][0-9](?::[0-5][0-9](?:[.,][0-9]+)?)?)?"
    r"(?:Z|[+-](?:[01][0-9]|2[0-3])(?::?[0-5][0-9])?)?)?\z")

# Declared types the validators know, by Spark SQL type name.
INTEGER_TYPES = ("tinyint", "smallint", "int", "integer", "bigint", "long",
                 "byte", "short")
FLOAT_TYPES = ("float", "double", "real")
BOOLEAN_TYPES = ("boolean",)
DATE_TYPES = ("date",)
TIMESTAMP_TYPES = ("timestamp", "timestamp_ntz", "timestamp_ltz")


def type_family(declared_type: str) -> str:
    """Map a declared Spark type name to the check that applies to it."""
    t = declared_type.strip().lower()
    if t in INTEGER_TYPES:
        return "integer"
    if t in FLOAT_TYPES:
        return "float"
    if t in BOOLEAN_TYPES:
        return "boolean"
    if t in DATE_TYPES:
        return "date"
    if t in TIMESTAMP_TYPES:
        return "timestamp"
    if t.startswith("struct"):
        return "struct"
    return "other"


def _existing_date(text: Column) -> Column:
    """True when the first ten characters name a real calendar day."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd").isNotNull()


def csv_token_valid(token: Column, family: str) -> Column:
    """Validity of an untrimmed CSV token for a type family (null is valid)."""
    if family == "integer":
        ok = token.rlike(INT_PATTERN)
    elif family == "float":
        ok = token.rlike(FLOAT_PATTERN)
    elif family == "boolean":
        ok = F.lower(token).isin(BOOL_WORDS)
    elif family == "date":
        ok = token.rlike(DATE_PATTERN) & _existing_date(token)
    elif family == "timestamp":
        ok = token.rlike(TIMESTAMP_PATTERN) & _existing_date(token)
    else:
        return F.lit(True)
    return token.isNull() | F.coalesce(ok, F.lit(False))


def iso_date_text_valid(text: Column) -> Column:
    """True when ``text`` is an ISO 8601 date or date-time of a real day."""
    return F.coalesce(text.rlike(ISO_DATETIME_PATTERN) & _existing_date(text),
                      F.lit(False))


def integer_fits(text: Column, declared_type: str) -> Column:
    """False for integer text beyond the range of its declared type."""
    return text.isNull() | ~text.rlike(INT_PATTERN) | text.try_cast(declared_type).isNotNull()


def json_value_valid(kind: Column, text: Column, family: str) -> Column:
    """Validity of one JSON value (see ``json_lines``) for a type family.

    ``kind`` is one of null, string, boolean, integer, number, object, array;
    ``text`` is the decoded string or the number's literal text.  Null and
    absent values are valid; objects and arrays never are.
    """
    s = strip_ws(text)
    is_str = kind == "string"
    if family == "integer":
        ok = kind.isin("integer", "boolean") | (is_str & s.rlike(INT_PATTERN))
    elif family == "float":
        ok = (kind.isin("integer", "number", "boolean")
              | (is_str & s.rlike(FLOAT_PATTERN)))
    elif family == "boolean":
        num = text.try_cast("double")
        ok = ((kind == "boolean")
              | (kind.isin("integer", "number") & num.isin(0.0, 1.0))
              | (is_str & F.lower(s).isin(BOOL_WORDS)))
    elif family in ("date", "timestamp"):
        ok = is_str & iso_date_text_valid(s)
    else:
        return F.lit(True)
    return kind.isNull() | (kind == "null") | F.coalesce(ok, F.lit(False))
