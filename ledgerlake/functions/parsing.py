"""Parsers for the Brazilian-format fields of a statement line.

Each parser is a pure column expression. The rules follow how statement
files are written: day/month/year dates, amounts with a comma as decimal
point and dots as thousands separators, installment markers such as
``2/6`` and card suffixes of four digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import as_col, clean_text

# Label given to lines without a category.
UNCATEGORIZED = "Não Categorizado"
# Normalized text of a single-payment installment marker.
SINGLE_PAYMENT = "Única"
# Marker spellings (compared in lower case) that mean a single payment.
SINGLE_PAYMENT_MARKERS = ("única", "unica", "")

# Day and month of one or two digits, a four-digit year other than 0000.
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}$"
INSTALLMENT_PATTERN = r"^([0-9]+)/([0-9]+)$"
# A plain signed decimal number, exponent allowed: the accepted amount notation.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Wide decimal used while parsing, before rounding to a column's scale.
PARSE_DECIMAL = "decimal(38,18)"


def parse_purchase_date(c: Column | str, stripped: bool = False) -> Column:
    """Day/month/year text to a date; anything else, impossible dates included, to null.

    ``stripped`` says the text is already null-free and stripped, as in a
    cleaning job that strips every field once before parsing.
    """
    t = as_col(c) if stripped else clean_text(c)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "d/M/yyyy"))


def parse_amount_exact(c: Column | str, stripped: bool = False) -> Column:
    """Amount text to an unrounded decimal, or null when unreadable or zero.

    A comma makes the text Brazilian: dots are thousands separators and the
    comma is the decimal point. Without a comma the text is read as written,
    exponent allowed. Zero is tested before any rounding, so ``0.004`` is
    kept here and becomes 0.00 only when rounded to two places.
    """
    normalized = normalize_amount_text(c, stripped)
    # Zero is judged on the double value: a tiny amount such as 1e-26 is not
    # zero, though the 18-place parse would round it to zero.
    is_zero = normalized.try_cast("double") == F.lit(0.0)
    return F.when(_ascii_only(normalized) & ~F.coalesce(is_zero, F.lit(False)), normalized.try_cast(PARSE_DECIMAL))


def _ascii_only(t: Column) -> Column:
    """True for text of ASCII characters only.

    Spark's decimal cast accepts exactly the plain number notation
    (``NUMBER_PATTERN``) on stripped ASCII text, but also digits of other
    scripts; this cheap test keeps those out without a regular expression.
    """
    return F.length(t) == F.octet_length(t)


def normalize_amount_text(c: Column | str, stripped: bool = False) -> Column:
    """Stripped amount text in plain notation: with a comma, dots dropped and the comma made the point."""
    t = as_col(c) if stripped else clean_text(c)
    return F.when(t.contains(","), F.translate(t, ",.", ".")).otherwise(t)


def parse_optional_amount(c: Column | str, decimal_type: str) -> Column:
    """Nullable amount (USD value, exchange rate) rounded half away from zero."""
    return parse_amount_exact(c).cast(decimal_type)


def parse_required_amount(c: Column | str, decimal_type: str) -> Column:
    """Billed amount: unreadable or zero text becomes 0 and the line is kept."""
    return F.coalesce(parse_amount_exact(c), F.lit(0).cast(PARSE_DECIMAL)).cast(decimal_type)


def amount_is_unreadable(c: Column | str) -> Column:
    """True for non-empty text other than '-' that does not read as a number."""
    t = clean_text(c)
    normalized = normalize_amount_text(c)
    return (~t.isin("", "-")) & ~normalized.rlike(NUMBER_PATTERN)


def installment_text(c: Column | str, stripped: bool = False) -> Column:
    """Stripped marker, with every single-payment spelling normalized."""
    t = as_col(c) if stripped else clean_text(c)
    return F.when(F.lower(t).isin(*SINGLE_PAYMENT_MARKERS), F.lit(SINGLE_PAYMENT)).otherwise(t)


def _installment_part(c: Column | str, group: int, stripped: bool) -> Column:
    t = as_col(c) if stripped else clean_text(c)
    number = F.regexp_extract(t, INSTALLMENT_PATTERN, group).try_cast("decimal(38,0)")
    return (
        F.when(F.lower(t).isin(*SINGLE_PAYMENT_MARKERS), F.lit(1).cast("decimal(38,0)"))
        .when(t.rlike(INSTALLMENT_PATTERN), number)
    )


def installment_number(c: Column | str, stripped: bool = False) -> Column:
    """k of a ``k/n`` marker, 1 for a single payment, else null (unbounded width)."""
    return _installment_part(c, 1, stripped)


def installment_total(c: Column | str, stripped: bool = False) -> Column:
    """n of a ``k/n`` marker, 1 for a single payment, else null (unbounded width)."""
    return _installment_part(c, 2, stripped)


def normalize_card_suffix(c: Column | str, stripped: bool = False) -> Column:
    """Zero-pad to four characters and keep the first four.

    A leading sign stays in front and the rest is padded to three, so ``-``
    becomes ``-000`` and ``98765`` becomes ``9876``.
    """
    t = as_col(c) if stripped else clean_text(c)
    signed = t.startswith("+") | t.startswith("-")
    return F.when(
        signed, F.concat(F.substring(t, 1, 1), F.lpad(F.substring(t, 2, 1 << 30), 3, "0"))
    ).otherwise(F.lpad(t, 4, "0"))


def default_category(c: Column | str, stripped: bool = False) -> Column:
    """Stripped category; blank or '-' becomes the uncategorized label."""
    t = as_col(c) if stripped else clean_text(c)
    return F.when(t.isin("", "-"), F.lit(UNCATEGORIZED)).otherwise(t)


def is_statement_file(c: Column | str) -> Column:
    """True when the file name matches ``Fatura_*.csv`` (case-sensitive)."""
    return as_col(c).startswith("Fatura_") & as_col(c).endswith(".csv")


def statement_closing_date(c: Column | str) -> Column:
    """Closing date of a statement: the ten characters after ``Fatura_`` as yyyy-MM-dd."""
    name = as_col(c)
    text = F.substring(name, 8, 10)
    return F.when(
        name.startswith("Fatura_") & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(text, "yyyy-MM-dd"),
    )
