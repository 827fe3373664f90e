"""Column cleansers for raw bronze text.

Every function takes a Column of raw (usually string) values and returns a
Column expression.  They are all built from Spark's native functions, so they
run inside whole-stage codegen and never leave the JVM.  NULL in gives NULL out.

Raw values are dirty by design, and this Spark runs with ANSI mode on, so every
conversion goes through a ``try_*`` form that yields NULL instead of failing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch milliseconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z:
# the range of years a timestamp column can hold.
MIN_EPOCH_MILLIS = -62135596800000
MAX_EPOCH_MILLIS = 253402300799999

# Province spellings the customer feed standardises: a full name that maps to
# its code, and a placeholder that means "unknown".
PROVINCE_ALIASES = {"ONTARIO": "ON"}
PROVINCE_NULLS = ("??",)

# Loyalty flag tokens, compared exactly (case-sensitive, untrimmed).
LOYALTY_TRUE = ("1", "true", "Y", "y")
LOYALTY_FALSE = ("0", "false", "N", "n")

# Registration dates accept these patterns, tried in order.
REGISTRATION_DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd")

# Currency prefix removed from product prices wherever it occurs.
PRICE_PREFIX = "CAD "


# Text a cast to an integer type can accept: optional outer white space
# (code points up to U+0020, which the cast trims), a sign and ASCII digits.
# Casting only text that matches skips the cost of failed conversions, which
# raise and catch an error per row; a value that matches and still does not
# fit the type is NULL from the cast itself.
INTEGER_TEXT = r"^[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*$"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _integer(text: Column, kind: str) -> Column:
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(kind))


def _date(text: Column, fmt: str) -> Column:
    """``try_to_date`` for an all-numeric pattern such as ``yyyy-MM-dd``,
    attempted only on text made of digits and that pattern's separators (any
    text the pattern can parse has that shape), for the same reason as
    :data:`INTEGER_TEXT`."""
    sep = "".join(sorted({ch for ch in fmt if not ch.isalpha()}))
    shape = rf"^[+-]?[0-9{re.escape(sep)}]+$"
    return F.when(text.rlike(shape), F.try_to_date(text, fmt))


def trim_text(c: Column | str) -> Column:
    """Strip outer spaces (U+0020 only; tabs are kept)."""
    return F.trim(_c(c).cast("string"))


def lower_text(c: Column | str) -> Column:
    """Trim, then lower-case."""
    return F.lower(trim_text(c))


def title_text(c: Column | str) -> Column:
    """Trim, then upper-case the first letter of each space-separated word and
    lower-case the rest.  Hyphens and apostrophes do not start a word."""
    return F.initcap(trim_text(c))


def title_without_digits(c: Column | str) -> Column:
    """Remove every ASCII digit, then trim and title-case."""
    return F.initcap(F.trim(F.regexp_replace(_c(c).cast("string"), "[0-9]", "")))


def standardize_code(
    c: Column | str,
    aliases: dict[str, str] | None = None,
    nulls: tuple[str, ...] = PROVINCE_NULLS,
) -> Column:
    """Trim and upper-case a code, map full names to codes and placeholders to
    NULL; anything else passes through."""
    aliases = PROVINCE_ALIASES if aliases is None else aliases
    code = F.upper(trim_text(c))
    out = None
    for name, short in aliases.items():
        out = (F.when(code == name, F.lit(short)) if out is None
               else out.when(code == name, F.lit(short)))
    for token in nulls:
        cond = code == token
        out = (F.when(cond, F.lit(None).cast("string")) if out is None
               else out.when(cond, F.lit(None).cast("string")))
    return code if out is None else out.otherwise(code)


def to_date_any(c: Column | str, formats: tuple[str, ...] = REGISTRATION_DATE_FORMATS) -> Column:
    """Trim and parse with each strict pattern in turn; NULL if none fits."""
    text = trim_text(c)
    return F.coalesce(*[_date(text, f) for f in formats])


def flag_from_tokens(
    c: Column | str,
    yes: tuple[str, ...] = LOYALTY_TRUE,
    no: tuple[str, ...] = LOYALTY_FALSE,
) -> Column:
    """Exact token match: ``yes`` tokens give true, ``no`` tokens false, the
    rest NULL.  No trimming and no case folding."""
    text = _c(c).cast("string")
    return (F.when(text.isin(*yes), F.lit(True))
            .when(text.isin(*no), F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def flag_from_number(c: Column | str) -> Column:
    """Read the value as a number (outer white space ignored): 1 is true,
    0 is false, anything else (including non-numbers) NULL."""
    num = _c(c).cast("string").try_cast("double")
    return (F.when(num == 1.0, F.lit(True))
            .when(num == 0.0, F.lit(False))
            .otherwise(F.lit(None).cast("boolean")))


def finite_double(c: Column) -> Column:
    """NULL for NaN and infinities, the value otherwise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def amount_from_text(c: Column | str) -> Column:
    """Remove commas, read as a double; NULL when unreadable or not finite.  Numbers
    are read as Java writes them, so ``45d`` is 45 and ``0x1p3`` is 8.
    The sign is kept, so validation decides about negatives."""
    num = F.replace(_c(c).cast("string"), F.lit(","), F.lit("")).try_cast("double")
    return finite_double(num)


def price_from_text(c: Column | str, prefix: str = PRICE_PREFIX) -> Column:
    """Remove every ``prefix``; the untrimmed rest must consist of digits and
    dots only and read as a double, else NULL."""
    rest = F.replace(_c(c).cast("string"), F.lit(prefix), F.lit(""))
    return F.when(rest.rlike(r"^[0-9.]+\z"), rest.try_cast("double"))


def int_or_null(c: Column | str) -> Column:
    """32-bit integer (outer white space ignored); NULL for decimals, exponents,
    words and out-of-range values."""
    return _integer(_c(c).cast("string"), "int")


def _epoch_or(text: Column, otherwise: Column) -> Column:
    millis = _integer(text, "bigint")
    in_range = millis.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS)
    return (F.when(millis.isNotNull(), F.when(in_range, F.timestamp_millis(millis)))
            .otherwise(otherwise))


def epoch_or_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds if the text is a whole integer (NULL outside years
    1 to 9999), else the trimmed text read as an ISO date or date-time with
    offsets converted to UTC, else NULL.  A time without a date is NULL too."""
    text = F.trim(_c(c).cast("string"))
    dated = F.when(text.rlike(r"^\d{4}-"), text)
    return _epoch_or(_c(c).cast("string"), F.try_to_timestamp(dated))


def epoch_or_date(c: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Epoch milliseconds if the text is a whole integer (NULL outside years
    1 to 9999), else the trimmed text parsed strictly with ``fmt`` at midnight
    UTC, else NULL.  Returns a timestamp."""
    text = _c(c).cast("string")
    return _epoch_or(text, _date(F.trim(text), fmt).cast("timestamp"))


def money(c: Column | str) -> Column:
    """An amount as ``decimal(18,2)``, rounded half up: the unit every revenue
    figure sums in, so totals do not depend on the order rows are added.  An
    amount that does not fit stops the job instead of missing from its total."""
    return _c(c).cast("decimal(18,2)")
