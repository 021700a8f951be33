"""Column expressions for parsing and rendering basket data.

All of them are built-in Spark expressions (JVM side, inside whole-stage
codegen) except ``clean_item_text``, which needs Unicode NFC normalisation and
runs as an Arrow-batched pandas UDF; callers apply it to distinct item texts
only, never to every occurrence.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


# A real-date candidate: four-digit year, one- or two-digit month and day.
CALENDAR_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_fields(value) -> Column:
    """Split a line at every comma, dropping trailing empty fields.

    Inner empty fields are kept, so ``a,,b`` has an empty middle field.  The
    result always holds at least one element (the date field, maybe empty).
    """
    # A plain trailing trim (no regular expression): a final carriage return
    # is data and stops it.
    return F.split(F.rtrim(_col(value), F.lit(",")), ",", -1)


def line_date(value) -> Column:
    """The date field of a raw line without splitting it: the text before the
    first comma (dropping trailing commas never changes the first field)."""
    return F.substring_index(_col(value), ",", 1)


def item_fields(fields) -> Column:
    """All fields after the first, in order: the basket's items.

    The length reaches beyond any end, so that the fields are named, and the
    line is split, only once.
    """
    return F.slice(_col(fields), 2, 2**31 - 1)


def month_of_date_text(date_text) -> Column:
    """Month bucket of a raw date text: its first two dash-separated fields.

    Trailing empty fields are dropped first; with fewer than two fields left
    the month is null.  Nothing is validated or padded, so ``2024-05-08``
    gives ``2024-05`` and ``2023-13-2`` gives ``2023-13``.
    """
    stripped = F.rtrim(_col(date_text), F.lit("-"))
    return F.when(F.instr(stripped, "-") > 0, F.substring_index(stripped, "-", 2))


def calendar_date(date_text) -> Column:
    """The date named by ``yyyy-M-d`` text (one or two digit month and day),
    null unless it is a real Gregorian date.  Nothing is trimmed first."""
    d = _col(date_text)
    return F.when(d.rlike(CALENDAR_DATE_PATTERN), F.try_to_date(d, "yyyy-M-d"))


def unpadded_month(ts) -> Column:
    """``yyyy-M`` of a date or timestamp, month without leading zero."""
    return F.date_format(_col(ts), "yyyy-M")


def unpadded_day(ts) -> Column:
    """``yyyy-M-d`` of a date or timestamp, without padding."""
    return F.date_format(_col(ts), "yyyy-M-d")


def has_line_break(text) -> Column:
    """True where the text holds a carriage return or a line feed."""
    return _col(text).rlike("[\\r\\n]")


def decimal_text(n) -> Column:
    """Decimal digits of an integer column."""
    return _col(n).cast("string")


def float32_text(x) -> Column:
    """A number rounded to a 32-bit float and written as Java writes floats:
    shortest round-tripping digits, at least one digit after the point, E
    notation below 0.001 and from 10^7 on (``5.555556``, ``1.0E-4``)."""
    value = _col(x).cast("float")
    # The platform's own rendering may have more digits than needed, so the fewest that read back are sought.
    # The product keeps the optimizer from casting the unrounded number to double directly.
    exact = (value * F.lit(1).cast("float")).cast("double")
    shorter = [F.format_string(f"%.{digits}e", exact) for digits in range(9)]
    found = F.coalesce(*(F.when(text.try_cast("float") == value, text) for text in shorter))
    return F.coalesce(found.try_cast("double").cast("string"), value.cast("string"))


def float32_percent(count, denominator) -> Column:
    """count / denominator * 100 with each step rounded to a 32-bit float.

    Spark divides in double precision; rounding that quotient to float gives
    the correctly rounded float quotient because a double carries more than
    twice a float's precision.
    """
    q = (_col(count).cast("float") / _col(denominator).cast("float")).cast("float")
    return (q * F.lit(100).cast("float")).cast("float")


_OUTER_SPACE = re.compile(r"^[\s\ufeff]+|[\s\ufeff]+\Z")


def clean_text(text: str | None) -> str | None:
    """Strip outer white space and U+FEFF, apply NFC, then full lower-casing."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", _OUTER_SPACE.sub("", text)).lower()


@F.pandas_udf(StringType())
def clean_item_text(texts: pd.Series) -> pd.Series:
    """Cleaned spelling of item texts (see ``clean_text``), Arrow batched."""
    return texts.map(clean_text)


@F.pandas_udf(ArrayType(StringType()))
def clean_item_lists(lists: pd.Series) -> pd.Series:
    """Item lists with every item cleaned (see ``clean_text``), without null
    and then empty ones; each spelling is cleaned once per batch."""
    cleaned: dict[str | None, str | None] = {None: None}

    def clean(items):
        for item in items:
            if item not in cleaned:
                cleaned[item] = clean_text(item)
        return [cleaned[item] for item in items if cleaned[item]]

    return lists.map(lambda items: None if items is None else clean(items))


def trimmed_text(text) -> Column:
    """Text without outer white space and U+FEFF."""
    return F.regexp_replace(_col(text), r"^[\s\x{FEFF}]+|[\s\x{FEFF}]+\z", "")


def utc_instant(text: str) -> Column:
    """A ``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant (session zone ignored)."""
    return F.to_timestamp(F.lit(text.strip() + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
