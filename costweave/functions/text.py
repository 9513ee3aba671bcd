"""Text cleaning expressions for tags and bill cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that CSV readers of the provider's bills treat as missing.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# White space removed around project tags: ASCII spaces, tabs and line breaks
# plus the Unicode space characters (no-break space, en/em spaces, ideographic
# space and the line/paragraph separators).
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
TRIM_PATTERN = rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def null_if_na(col: Column, tokens=NA_TOKENS) -> Column:
    """NULL when the text equals one of the NA tokens exactly, else the text."""
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space, keeping inner spaces."""
    return F.regexp_replace(col, TRIM_PATTERN, "")


def clean_tag(col: Column, tokens=NA_TOKENS) -> Column:
    """Trimmed tag text, or NULL when it is blank or an NA token.

    Case and Unicode form are kept, so 'Atlas' and 'atlas' stay different keys.
    Cleaning twice gives the same result as cleaning once.
    """
    return null_if_na(strip_space(col), tokens)


def is_usable_tag(col: Column, tokens=NA_TOKENS) -> Column:
    """True when the raw text is neither NULL, empty nor an NA token."""
    return col.isNotNull() & ~col.isin(*tokens)
