"""Locale-independent text normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_CHARS = " \t\r\n"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def squeeze(text: Column, blanks: str = WHITESPACE_CHARS) -> Column:
    """Collapse each run of ``blanks`` into one space and trim, returning null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(text, f"[{blanks}]+", " ")), F.lit(""))


def neutral_lower(text: Column) -> Column:
    """Convert to lowercase using locale-independent Unicode rules."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def neutral_upper(text: Column) -> Column:
    """Convert to uppercase using locale-independent Unicode rules."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def safe_folder_name(text: Column, default: str) -> Column:
    """Convert text to a directory name that is valid on any file system, using ``default`` for null.

    Short alphanumeric text is used as is. Other text gets a readable stem and a hash suffix to avoid collisions.
    """
    stem = F.regexp_replace(text, "[^A-Za-z0-9]+", "_").substr(1, 40)
    return (
        F.when(text.isNull(), default)
        .when(text.rlike(r"\A[A-Za-z0-9]{1,40}\z"), text)
        .otherwise(F.concat_ws("-", stem, F.hex(F.xxhash64(text))))
    )
