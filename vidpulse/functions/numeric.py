"""Numeric coercion of dirty text and guarded arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions.ids import col_of, trim_ws

# A plain decimal number: optional sign, digits with an optional fraction,
# optional exponent. Excludes inf, NaN, hex and Java suffixes such as 397d.
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Text that spreadsheets and scrapers write for a missing value.
MISSING_TOKENS = ("", "na", "n/a", "none", "nan")


def finite(c: Column) -> Column:
    """Null out NaN and infinities, which Spark aggregates would propagate."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def parse_number(c: str | Column) -> Column:
    """A finite double from text, or null for junk (``#NUM!``, ``inf``, ``N/A``...)."""
    s = trim_ws(c)
    return F.when(s.rlike(DECIMAL_REGEX), finite(s.try_cast("double")))


def parse_whole(c: str | Column) -> Column:
    """A number from text truncated toward zero to a bigint (``397.0`` is 397)."""
    return parse_number(c).try_cast("bigint")


def is_missing_text(c: str | Column) -> Column:
    """Null, or one of the missing-value tokens after trimming and lower-casing."""
    x = col_of(c)
    return x.isNull() | F.lower(trim_ws(x)).isin(*MISSING_TOKENS)


def safe_div(num: Column, den: Column) -> Column:
    """num / den, null when den is 0 or either side is null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def parse_short_count(c: str | Column) -> Column:
    """A count as a page shows it (``17``, ``1.2K``, ``3M``, in either case); 0 for anything else."""
    text = F.upper(trim_ws(c))
    number = F.regexp_extract(text, r"^([0-9]+(\.[0-9]+)?[KM]|[0-9]+)$", 1)
    factor = F.when(number.endswith("K"), 1000).when(number.endswith("M"), 1_000_000).otherwise(1)
    value = F.rtrim(number, F.lit("KM")).try_cast("decimal(24,6)") * factor
    return F.coalesce(F.round(value).try_cast("bigint"), F.lit(0).cast("bigint"))
