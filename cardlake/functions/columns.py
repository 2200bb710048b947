"""Scalar column expressions.

All expressions are built-in Spark functions, so they stay inside whole-stage
code generation.  Timestamps are zone-less (``timestamp_ntz``) throughout, so no
result depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Open-ended validity: the end date of every open history version.
END_OF_TIME = "2999-12-31 00:00:00"
# The first load mark of every feed, before anything is loaded.
START_MARK = "1900-01-01 00:00:00"

# A transaction time must be written exactly as ``yyyy-MM-dd HH:mm:ss``.
_EVENT_TIME_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9]\z"
# A plain decimal number once commas are read as points.
_PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"
# The ``DDMMYYYY`` business date just before a file name's extension.
_FILE_DATE = r"(\d{8})\.[A-Za-z0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def end_of_time() -> Column:
    """The open end date ``2999-12-31 00:00:00`` as a zone-less timestamp."""
    return F.lit(END_OF_TIME).cast("timestamp_ntz")


def start_mark() -> Column:
    """The seed load mark ``1900-01-01 00:00:00``."""
    return F.lit(START_MARK).cast("timestamp_ntz")


def midnight(date: str | Column) -> Column:
    """A date taken as its midnight, zone-less."""
    return _col(date).cast("timestamp_ntz")


def shift_seconds(ts: str | Column, seconds: int | Column) -> Column:
    """``ts`` moved by a number of seconds (negative moves back)."""
    amount = F.lit(seconds) if isinstance(seconds, int) else seconds
    return F.timestamp_add("SECOND", amount, _col(ts))


def next_second(ts: str | Column) -> Column:
    """The second after ``ts``: where the next history version starts."""
    return shift_seconds(ts, 1)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (not truncated to hours)."""
    return F.timestamp_diff("SECOND", _col(start), _col(end))


def full_name(last: str | Column, first: str | Column, patronymic: str | Column) -> Column:
    """Name parts joined by single spaces, exactly as stored; NULL if any part is NULL."""
    return F.concat(_col(last), F.lit(" "), _col(first), F.lit(" "), _col(patronymic))


def decimal_amount(text: str | Column) -> Column:
    """Parse an amount written with a decimal comma into ``decimal(18,2)``.

    Commas become points; the text must then be a plain decimal number
    (optional minus, digits, optional point and digits).  The value is rounded
    half up to two places.  Anything else (``1 046,40``, ``1e3``, ``н/д``, NULL,
    overflow) gives NULL rather than failing the load.
    """
    normalised = F.regexp_replace(_col(text), ",", ".")
    return F.when(normalised.rlike(_PLAIN_DECIMAL), normalised.try_cast("decimal(18,2)"))


def event_time(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` exactly into a zone-less timestamp.

    Text of another shape, or naming a date or time that does not exist
    (``2022-06-31``, ``25:61:00``), gives NULL.
    """
    t = _col(text)

    def part(start: int, length: int) -> Column:
        return F.substring(t, start, length).cast("int")

    parsed = F.try_make_timestamp_ntz(
        part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)
    )
    return F.when(t.rlike(_EVENT_TIME_SHAPE), parsed)


def business_date(file_name: str | Column) -> Column:
    """The business date written as ``DDMMYYYY`` before a file name's extension."""
    digits = F.regexp_extract(_col(file_name), _FILE_DATE, 1)
    # A cast reads a date several times faster than a pattern does, and this is done for every line.
    # Without digits "--" is left, which is no date. A condition on them would have Spark search the name again for each part.
    return F.concat_ws("-", F.substring(digits, 5, 4), F.substring(digits, 3, 2), F.substring(digits, 1, 2)).try_cast("date")


def null_safe_differs(left: list[Column], right: list[Column]) -> Column:
    """True when any pair differs; NULL differs from a value, two NULLs do not."""
    out = F.lit(False)
    for a, b in zip(left, right):
        out = out | ~a.eqNullSafe(b)
    return out


def nulls_last_key(*cols: str | Column) -> list[Column]:
    """Sort fields that order each column ascending with NULLs last.

    Used inside ``struct`` keys for ``min``/``max`` aggregation, where Spark
    would otherwise order NULL first.
    """
    out: list[Column] = []
    for c in cols:
        column = _col(c)
        out.append(column.isNull())
        out.append(column)
    return out
