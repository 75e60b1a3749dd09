"""Column expressions over raw feed lines.

A feed line is ``status;station;lon;lat;time;bikes;docks``.  The split has no
quoting (a quoted ``;`` still splits) and keeps empty fields as empty strings,
so a line is well formed exactly when it splits into seven parts.  All
expressions here are built-in Spark SQL functions: they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the seven fields of a well-formed feed line, in line order.
FIELD_NAMES = ("status", "station", "lon", "lat", "time", "bikes", "docks")
N_FIELDS = len(FIELD_NAMES)

# English weekday names in the order of Spark's dayofweek (1 = Sunday).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# Wall-clock reading time, d-M-yyyy H:m:s with optional zero padding; a run
# of spaces between date and time counts as one.
TIME_PATTERN = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4} +[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$"

HEADER_STATUS = "STATUS"


def split_fields(value: Column | str = "value") -> Column:
    """Split a line on ``;`` with no quoting, keeping every empty field."""
    return F.split(_col(value), ";", -1)


def n_fields(value: Column | str = "value") -> Column:
    """Number of ``;``-separated fields of a line; a blank line has one."""
    return F.size(split_fields(value))


def field(parts: Column | str, index: int) -> Column:
    """Zero-based field of a split line, NULL when the line is too short."""
    return F.get(_col(parts), index)


def is_stockout(status: Column | str = "status", bikes: Column | str = "bikes") -> Column:
    """A stock-out is a normal reading (status exactly '0') with bikes exactly '0'.

    The comparison is on strings on purpose: '00', ' 0' and '0.0' are not
    stock-outs.
    """
    return (_col(status) == F.lit("0")) & (_col(bikes) == F.lit("0"))


def collapse_spaces(text: Column | str) -> Column:
    """Replace every run of spaces by a single space."""
    return F.regexp_replace(_col(text), " +", " ")


def parse_wall_clock(raw: Column | str = "time") -> Column:
    """Parse a reading time to TIMESTAMP_NTZ, NULL when it is not a real time.

    The value is a wall-clock time without a zone, so the result never depends
    on the session time zone (a time inside a daylight-saving gap keeps its
    hour).  Fields may be unpadded; the year has four digits; impossible dates
    such as 29-02-2025 or 00-00-0000 and seconds of 60 give NULL.
    """
    text = _col(raw)
    parts = F.split(text, "[-: ]+", 6)
    day, month, year, hour, minute, second = [F.get(parts, i).try_cast("int") for i in range(6)]
    made = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(text.rlike(TIME_PATTERN) & (second < 60) & (year >= 1), made)


def parse_wall_clock_strict(raw: Column | str = "time") -> Column:
    """Like :func:`parse_wall_clock`, but an unparseable time fails the job."""
    raw_col = _col(raw)
    parsed = parse_wall_clock(raw_col)
    return F.when(
        parsed.isNull(),
        F.raise_error(F.concat(F.lit("unparseable reading time: '"), F.coalesce(raw_col, F.lit("<null>")), F.lit("'"))),
    ).otherwise(parsed)


def weekday_name(ts: Column | str) -> Column:
    """English full weekday name of a timestamp, independent of locale and zone."""
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.element_at(names, F.dayofweek(F.to_date(_col(ts))))


def slot(ts: Column | str) -> Column:
    """Weekday-hour slot such as ``Monday_8`` (hour unpadded)."""
    return F.concat(weekday_name(ts), F.lit("_"), F.hour(_col(ts)).cast("string"))


def whole_number(text: Column | str, dtype: str = "bigint") -> Column:
    """Digits-only text (after trimming spaces) as a number, else NULL."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed.try_cast(dtype))


def decimal_number(text: Column | str) -> Column:
    """Plain decimal text such as ``-8.457754`` as a double, else NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), t.try_cast("double"))


def percentage(n: Column | str, total: Column | str) -> Column:
    """``(n / total) * 100`` in that order, as a double."""
    return (_col(n).cast("double") / _col(total).cast("double")) * F.lit(100.0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
