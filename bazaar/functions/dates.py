"""Parsing date text from sales exports into calendar days.

Both parsers are column expressions (regular expressions, integer calendar
arithmetic and Spark's datetime patterns), decided row by row: a column may
mix Persian and Gregorian dates, and an unreadable value becomes NULL without
affecting its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bazaar.functions.expressions import col, persian_epoch_day, persian_month_length

# Persian (U+06F0..U+06F9) and Arabic-Indic (U+0660..U+0669) digits, and the
# ASCII digits they stand for.
PERSIAN_DIGITS = "۰۱۲۳۴۵۶۷۸۹"
ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
ASCII_DIGITS = "0123456789"

# Year 13xx or 14xx, month and day separated by '/' or '-', then optionally
# white space and a time that is ignored.
JALALI_PATTERN = r"^(1[34][0-9]{2})[/-]([0-9]{1,2})[/-]([0-9]{1,2})(\s.*)?$"

# Gregorian layouts seen in exports, tried in order. Slash dates are month first.
GREGORIAN_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd HH:mm",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "M/d/yyyy",
    "M/d/yyyy H:mm",
    "M/d/yyyy H:mm:ss",
    "yyyy/M/d",
    "yyyy/M/d H:mm",
    "yyyy/M/d H:mm:ss",
)


def ascii_digits(text: str | Column) -> Column:
    """Replace Persian and Arabic-Indic digits with ASCII ones."""
    return F.translate(
        F.translate(col(text), PERSIAN_DIGITS, ASCII_DIGITS), ARABIC_INDIC_DIGITS, ASCII_DIGITS
    )


def is_jalali_text(text: str | Column) -> Column:
    """True when the text has the shape of a Persian date (any digits)."""
    return F.trim(ascii_digits(text)).rlike(JALALI_PATTERN)


def parse_jalali(text: str | Column) -> Column:
    """Gregorian date named by Persian-calendar text, or NULL.

    Accepts ASCII or Persian digits, unpadded months and days and a trailing
    time. Impossible days (month 13, day 0, 30 Esfand of a common year) give
    NULL.
    """
    clean = F.trim(ascii_digits(text))
    year = F.regexp_extract(clean, JALALI_PATTERN, 1)
    month = F.regexp_extract(clean, JALALI_PATTERN, 2)
    day = F.regexp_extract(clean, JALALI_PATTERN, 3)
    y, m, d = (F.when(year != "", part).cast("int") for part in (year, month, day))
    valid = (m >= 1) & (m <= 12) & (d >= 1) & (d <= persian_month_length(y, m))
    return F.when(clean.rlike(JALALI_PATTERN) & valid, F.date_from_unix_date(persian_epoch_day(y, m, d)))


def parse_gregorian(text: str | Column, formats: tuple[str, ...] = GREGORIAN_FORMATS) -> Column:
    """Calendar day of Gregorian date text in one of ``formats``, time dropped; else NULL."""
    clean = F.trim(ascii_digits(text))
    attempts = [F.try_to_timestamp(clean, F.lit(fmt)) for fmt in formats]
    return F.coalesce(*attempts).cast("date")


def parse_order_date(text: str | Column) -> Column:
    """Day named by export date text: Persian when it looks Persian, else Gregorian."""
    return F.when(is_jalali_text(text), parse_jalali(text)).otherwise(parse_gregorian(text))
