"""Text column expressions shared by the cleaning jobs.

Everything here returns a ``Column`` built from Spark's own functions, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character that counts as whitespace when statement fields are stripped:
# ASCII blanks and controls, the information separators, NEL, no-break space
# and the Unicode space separators.
WHITESPACE_CLASS = (
    r"[\t\n\x{0b}\x{0c}\r\x{1c}-\x{1f} \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# The same characters as one string, for character-set trimming.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_if_null(c: Column | str) -> Column:
    """Null text is read as the empty string, as a CSV reader would give it."""
    return F.coalesce(as_col(c), F.lit(""))


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing whitespace (tabs, no-break spaces included).

    Spark's one-argument ``trim`` only removes the ASCII space, so the full
    whitespace set is given to ``btrim``, which trims characters of a set
    without a regular expression. Case and inner spaces are kept.
    """
    return F.btrim(as_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Null as empty, then stripped."""
    return strip_text(empty_if_null(c))
