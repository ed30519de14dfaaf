"""Upload times in mixed text forms, as epoch seconds, calendar parts and ages.

Everything is computed from epoch seconds, so results do not depend on the
session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from vidpulse.functions.ids import col_of, trim_ws

# The default reference instant for video age in days.
DEFAULT_AS_OF = "2021-12-13T00:00:00Z"

# Accepted upload-time forms. Naive forms are taken as UTC by appending "Z".
_WITH_ZONE = "yyyy-MM-dd'T'HH:mm:ssXXX"
_NAIVE_FORMS = ("yyyy-MM-dd HH:mm:ssXXX", "yyyy-MM-dd'T'HH:mm:ssXXX", "d/M/yyyy H:mmXXX")


def upload_epoch(c: str | Column) -> Column:
    """Epoch seconds of an upload time: ISO 8601 with ``Z`` or an offset,
    naive ``yyyy-MM-dd HH:mm:ss`` or with ``T`` (UTC), or day-first
    ``d/M/yyyy H:mm`` (UTC). Anything else gives null."""
    s = trim_ws(c)
    naive = F.concat(s, F.lit("Z"))
    parsed = [F.try_to_timestamp(s, F.lit(_WITH_ZONE))]
    parsed += [F.try_to_timestamp(naive, F.lit(fmt)) for fmt in _NAIVE_FORMS]
    return F.unix_seconds(F.coalesce(*parsed))


def epoch_of_iso(text: str) -> int:
    """Epoch seconds of an ISO 8601 instant given as a parameter."""
    return int(_dt.datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp())


def age_days(epoch: Column, as_of_epoch: int | Column) -> Column:
    """Whole days from ``epoch`` to ``as_of``, truncated toward zero (negative
    for uploads after ``as_of``); 0 when the upload time is unknown."""
    ref = F.lit(as_of_epoch) if isinstance(as_of_epoch, int) else as_of_epoch
    diff = ref - epoch
    days = F.when(diff >= 0, F.floor(diff / 86400)).otherwise(-F.floor(-diff / 86400))
    return F.coalesce(days.cast("bigint"), F.lit(0).cast("bigint"))


def hour_of(epoch: Column) -> Column:
    return (F.pmod(epoch, F.lit(86400)) / 3600).cast("int")


def weekday_of(epoch: Column) -> Column:
    """Monday 0 to Sunday 6 (1970-01-01 was a Thursday)."""
    return F.pmod(F.floor(epoch / 86400) + 3, F.lit(7)).cast("int")


def month_of(epoch: Column) -> Column:
    return F.month(F.date_from_unix_date(F.floor(epoch / 86400).cast("int")))


def calendar_parts(c: str | Column) -> list[Column]:
    e = upload_epoch(col_of(c))
    return [hour_of(e).alias("hour"), weekday_of(e).alias("weekday"), month_of(e).alias("month")]


#: Seconds in each unit of a relative time that has a fixed length.
UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400, "week": 604800}
RELATIVE_TIME = r"(?i)^([0-9]{1,9}) (second|minute|hour|day|week|month|year)s? ago( \(edited\))?$"


def relative_date(c: str | Column, seen: str | Column) -> Column:
    """The UTC date of a time such as ``3 months ago (edited)``, counted back from the
    timestamp ``seen``. Months and years are calendar ones: a day that the month lacks
    becomes its last. Null if the text has another form."""
    text, now = trim_ws(c), F.unix_seconds(seen)
    n = F.regexp_extract(text, RELATIVE_TIME, 1).try_cast("bigint")
    unit = F.lower(F.regexp_extract(text, RELATIVE_TIME, 2))
    date = lambda epoch: F.date_from_unix_date(F.floor(epoch / 86400).cast("int"))
    months = F.when(unit == "month", n).when(unit == "year", n * 12)
    seconds = F.create_map(*[F.lit(x) for pair in UNIT_SECONDS.items() for x in pair])[unit]
    reach = F.when(months <= 12 * 9999, months.cast("int"))
    return F.when(months.isNull(), date(now - n * seconds)).otherwise(F.add_months(date(now), -reach))
