"""String cleaning, validation and comparison expressions."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII separators. Spark's `trim` strips only U+0020.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Matches strings that start and end with visible ASCII, which covers nearly all values.
UNPADDED_PATTERN = r"(?s)\A[!-~].*[!-~]\z"

# Equivalent to [A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}. Java matches explicit character
# lists twice as fast as ranges. Anchored with \z because $ would allow a trailing newline.
EMAIL_PATTERN = (
    rf"\A[{string.ascii_letters}{string.digits}._%+-]+"
    rf"@[{string.ascii_letters}{string.digits}.-]+"
    rf"\.[{string.ascii_letters}]{{2,}}\z"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace.

    Trimming with a large character set is slow. A column passed by name is cheap to read twice,
    so it is checked first and unpadded values skip the trim.
    """
    if isinstance(text, Column):
        return F.btrim(text, F.lit(WHITE_SPACE))
    name = f"`{text}`"
    return F.expr(
        f"if({name} RLIKE r'{UNPADDED_PATTERN}', {name}, btrim({name}, '{WHITE_SPACE}'))"
    )


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def cleaned(text: Column | str) -> Column:
    """Trim whitespace and return null if the result is empty."""
    return null_if_empty(trimmed(text))


def has_content(text: Column) -> Column:
    """Check whether the string contains a non-whitespace character; false for null."""
    return F.coalesce(text.rlike(f"[^{WHITE_SPACE}]"), F.lit(False))


def is_email(text: Column) -> Column:
    """Check whether the entire string is an email address; false for null."""
    return F.coalesce(text.rlike(EMAIL_PATTERN), F.lit(False))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z only. Pure ASCII strings use `lower` because `translate` is slow."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def digits(text: Column | str) -> Column:
    """Extract the ASCII digits from a string, or return null if there are none."""
    return null_if_empty(F.regexp_replace(text, "[^0-9]+", ""))


def join_matching_names(conditions: Iterable[tuple[str, Column]]) -> Column:
    """Return the names whose condition is true, comma-separated in order, or null if none is."""
    return null_if_empty(
        F.concat_ws(",", *[F.when(condition, name) for name, condition in conditions])
    )


def changed_columns(
    columns: Iterable[str], left_prefix: str, right_prefix: str
) -> Column:
    """Return the comma-separated `columns` whose left and right values differ (null-safe)."""
    return join_matching_names(
        (name, F.expr(f"{left_prefix}{name} IS DISTINCT FROM {right_prefix}{name}"))
        for name in columns
    )
