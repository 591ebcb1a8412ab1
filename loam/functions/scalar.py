"""Column expressions shared by the jobs. All run inside whole-stage codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Well-formed email: the whole string must match, letters in either case.
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"
# Anchored for Java regex; \z, unlike $, does not accept a trailing line break.
EMAIL_REGEX = "^" + EMAIL_PATTERN + r"\z"

# Open end of a current version, and the instant initial versions start.
OPEN_END = "9999-12-31 00:00:00"
HISTORY_START = "2023-12-31 00:00:00"

# Cleansing floors.
ORDER_FLOOR = "2011-01-01"
RENTAL_FLOOR = "2011-01-01"
BIRTH_FLOOR = "1945-01-01"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_is_valid(c: str | Column) -> Column:
    """True when the email is well formed; NULL in, NULL out."""
    return col(c).rlike(EMAIL_REGEX)


def valid_period(start: str | Column, end: str | Column) -> Column:
    """True only if start < end; a NULL argument gives false, never NULL."""
    return F.coalesce(col(start) < col(end), F.lit(False))


def period_days(start: str | Column, end: str | Column) -> Column:
    """Signed whole days from start to end; NULL propagates."""
    return F.datediff(col(end), col(start))


def date_parts(c: str | Column) -> list[Column]:
    """Day of month, month, quarter and year of a date, as ints."""
    d = col(c)
    return [F.dayofmonth(d).alias("day"), F.month(d).alias("month"),
            F.quarter(d).alias("quarter"), F.year(d).alias("year")]


def money(*factors: str | Column, precision: int = 10) -> Column:
    """Exact product of a decimal amount and integer factors, stored as decimal(p,2).

    An amount that does not fit is an error, not a NULL, whatever the
    session's ANSI setting.
    """
    expr = col(factors[0]).cast("decimal(38,2)")
    for f in factors[1:]:
        expr = expr * col(f)
    limit = F.lit(10 ** (precision - 2)).cast("decimal(38,2)")
    return F.when(F.abs(expr) >= limit,
                  F.raise_error(F.concat(F.lit(f"amount does not fit decimal({precision},2): "),
                                         expr.cast("string")))
                  ).otherwise(expr).cast(f"decimal({precision},2)")


def instant(value: str) -> Column:
    """A fixed instant for one run, as timestamp without zone."""
    return F.lit(value).cast("timestamp_ntz")


def is_true(cond: Column) -> Column:
    """SQL DELETE semantics: only a true predicate matches; NULL does not."""
    return F.coalesce(cond, F.lit(False))


def completed_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years completed between two dates (age on a date)."""
    b, d = col(birth), col(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def phone_digits(c: str | Column) -> Column:
    return F.regexp_replace(col(c), r"[^0-9]", "")
