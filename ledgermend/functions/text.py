"""Validation and normalization helpers for string columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, length, lit, rlike, translate, when

# Every character with Unicode's White_Space property. Spark's built-in `trim` only removes spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Up to 18 digits always fit in a bigint.
NUMERIC_ID_PATTERN = "[0-9]{1,18}"


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fully_matches(text: Column | str, pattern: str) -> Column:
    """Check whether the pattern matches the entire text, including any trailing newline. False for null."""
    return coalesce(rlike(text, lit(rf"\A(?:{pattern})\z")), lit(False))


def parse_numeric_id(text: Column) -> Column:
    """Parse an id of 1 to 18 digits as a bigint. Anything else yields null."""
    return when(fully_matches(text, NUMERIC_ID_PATTERN), text.try_cast("bigint"))


def is_base64(text: Column | str) -> Column:
    """Check whether the text is formatted as padded, standard-alphabet Base64."""
    return fully_matches(text, "[A-Za-z0-9+/]++={0,2}") & (length(text) % 4 == 0)


def is_hex(text: Column | str) -> Column:
    """Check whether the text consists of one or more hex digits, in either case."""
    return fully_matches(text, "[0-9A-Fa-f]++")


def looks_encrypted(text: Column | str) -> Column:
    """Check whether a value may be ciphertext and should be sent to the decryption service.

    This only checks the format: a four-letter word passes, while an email address never does.
    """
    return is_base64(text) | is_hex(text)


def is_approval(answer: Column | str) -> Column:
    """Check whether user input approves a run. Only 'y' or 'Y' does; 'yes' and null do not."""
    return fully_matches(trim_whitespace(answer), "[yY]")
