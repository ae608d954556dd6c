"""Column functions that turn extract text into typed values.

Every function takes and returns a native ``Column`` so that the work stays
inside Spark's generated code. Parsers are lenient: text that does not parse
gives NULL (the ``try_`` forms), so a bad value never aborts a load; quality
reports find those NULLs afterwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewline.functions import vocab

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: ColumnOrName, formats: Iterable[str] = vocab.ERP_DATE_FORMATS) -> Column:
    """First format that yields a valid date, else NULL.

    ``20240301``, ``01.03.2024`` and ``2024-03-01`` all read 2024-03-01 with the
    default formats; ``00000000``, ``20240230`` or a padded text give NULL.

    Digit-only patterns (``yyyy``, ``MM``, ``dd`` and separators) are read
    without the formatter: the text's shape is checked with a regular
    expression, its parts are put in ISO order and cast to a date, which gives
    the same dates at a fraction of the cost and never fails through the
    other formats. Other patterns use ``try_to_date``.
    """
    c = _col(c)
    return F.coalesce(*[_parse_one_format(c, f) for f in formats])


def _parse_one_format(c: Column, fmt: str) -> Column:
    parts = {p: fmt.find(p) for p in ("yyyy", "MM", "dd")}
    digits_only = all(ch in "yMd" or not ch.isalpha() for ch in fmt)
    if not digits_only or min(parts.values()) < 0 or len(fmt.replace("yyyy", "").replace("MM", "").replace("dd", "")) \
            != len([ch for ch in fmt if not ch.isalpha()]):
        return F.try_to_date(c, fmt)
    shape = "^" + "".join("[0-9]" if ch in "yMd" else re.escape(ch) for ch in fmt) + r"\z"
    year = F.substring(c, parts["yyyy"] + 1, 4)
    iso = F.concat(year, F.lit("-"), F.substring(c, parts["MM"] + 1, 2), F.lit("-"), F.substring(c, parts["dd"] + 1, 2))
    # the length alone rules most other formats out, and costs less than the expression
    return F.when((F.length(c) == len(fmt)) & c.rlike(shape), iso.try_cast("date"))


def parse_date_strict(c: ColumnOrName, fmt: str) -> Column:
    """One format, no fallback: text that does not match raises under ANSI SQL and stops the job."""
    return F.to_date(_col(c), fmt)


def array_length(c: ColumnOrName) -> Column:
    """Elements in an array column; NULL for a NULL array."""
    c = _col(c)
    return F.when(c.isNotNull(), F.size(c))


def parse_eu_decimal(c: ColumnOrName, precision: int, scale: int,
                     thousands: str = ".", decimal_mark: str = ",") -> Column:
    """Decimal-comma text to a decimal: ``5.602,68`` is 5602.68.

    Every thousands mark is deleted and the decimal mark becomes a dot, so a
    dot-decimal ``4.8`` reads 48 (the extracts' convention, kept on purpose).
    """
    text = F.translate(_col(c), decimal_mark + thousands, ".")
    return text.try_cast(f"decimal({precision},{scale})")


def null_placeholders(c: ColumnOrName, tokens: Iterable[str] = vocab.TAX_NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of the placeholder tokens."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def parse_number(c: ColumnOrName, dtype: str) -> Column:
    """Plain cast of dot-decimal or integer text; NULL when it does not fit."""
    return _col(c).try_cast(dtype)


def parse_percent(c: ColumnOrName, scale: int = 4) -> Column:
    """``97,80000305175781%`` to the fraction 0.9780, rounded half up.

    The arithmetic is decimal throughout, so no binary rounding creeps in.
    """
    text = F.replace(F.replace(_col(c), F.lit("%"), F.lit("")), F.lit(","), F.lit("."))
    value = text.try_cast("decimal(38,16)") / F.lit(100)
    return F.round(value, scale).try_cast(f"decimal({scale + 1},{scale})")


def offset_missing(c: ColumnOrName) -> Column:
    """True when an ISO time text ends in no offset (``Z``, ``±HH:MM``, ``±HHMM``).

    NULL text is not flagged.
    """
    c = _col(c)
    return F.coalesce(~c.rlike(r"(Z|[+-][0-9]{2}:?[0-9]{2})$"), F.lit(False))


def parse_timestamp(c: ColumnOrName, default_offset: str = "Z") -> Column:
    """ISO time text to an instant, read at ``default_offset`` when it has none.

    The default is stated explicitly rather than left to the session time zone,
    so the result does not depend on cluster settings.
    """
    c = _col(c)
    text = F.when(offset_missing(c), F.concat(c, F.lit(default_offset))).otherwise(c)
    return text.try_cast("timestamp")


def days_in_month(month_text: ColumnOrName) -> Column:
    """Calendar days of a ``yyyy-MM`` month; NULL when the text is not a month."""
    first = F.try_to_date(_col(month_text), "yyyy-MM")
    return F.dayofmonth(F.last_day(first))


def month_of(c: ColumnOrName) -> Column:
    """``yyyy-MM`` text of a date; NULL for NULL."""
    return F.date_format(_col(c), "yyyy-MM")


def percent_of(part: ColumnOrName, whole: ColumnOrName, scale: int = 2) -> Column:
    """``100 * part / whole`` rounded half up, as decimal(5,2); NULL when whole is 0."""
    ratio = F.try_divide(_col(part).cast("decimal(38,0)") * F.lit(100), _col(whole).cast("decimal(38,0)"))
    return F.round(ratio, scale).cast(f"decimal({scale + 3},{scale})")
