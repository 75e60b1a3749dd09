"""Turning raw feed lines into readings.

``lines`` is any DataFrame with a string ``value`` column (plus, when known,
``line_id``, ``file_name`` and ``line_no``).  Lines are split with no quoting
and must have exactly seven fields; everything else is malformed.  Columns
other than ``value`` pass through, so the same steps serve the landed table,
raw text files and a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockscope.functions import (
    FIELD_NAMES,
    N_FIELDS,
    decimal_number,
    field,
    is_stockout,
    n_fields,
    parse_wall_clock,
    parse_wall_clock_strict,
    split_fields,
    whole_number,
)
from dockscope.functions.fields import HEADER_STATUS

MALFORMED_MODES = ("drop", "fail")


def _passthrough(lines: DataFrame) -> list[str]:
    return [c for c in lines.columns if c != "value"]


def parse_readings(
    lines: DataFrame, on_malformed: str = "drop", keep: Sequence[str] | None = None
) -> DataFrame:
    """Split lines into the seven string fields of a reading.

    Fields are kept exactly as written (no trimming, no type conversion).  With
    ``on_malformed='drop'`` lines without seven fields give no row; with
    ``'fail'`` the first such line fails the job, whatever columns the caller
    later uses.  ``keep`` names the columns carried through (all but
    ``value`` by default).
    """
    if on_malformed not in MALFORMED_MODES:
        raise ValueError(f"on_malformed must be one of {MALFORMED_MODES}, got {on_malformed!r}")
    keep = list(_passthrough(lines) if keep is None else keep)
    parts = split_fields("value")
    if on_malformed == "drop":
        good = F.size(parts) == F.lit(N_FIELDS)
    else:
        good = F.when(F.size(parts) == F.lit(N_FIELDS), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("malformed feed line with "),
                    F.size(parts).cast("string"),
                    F.lit(" fields: '"),
                    F.col("value"),
                    F.lit("'"),
                )
            )
        )
    with_parts = lines.select(*keep, "value", parts.alias("_parts")).where(good)
    return with_parts.select(*keep, *[field("_parts", i).alias(name) for i, name in enumerate(FIELD_NAMES)])


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not split into exactly seven fields, with their field count.

    A blank line has one field.  Repeated bad lines each give a row.
    """
    keep = _passthrough(lines)
    return (
        lines.select(*keep, "value", n_fields("value").cast("int").alias("n_fields"))
        .where(F.col("n_fields") != F.lit(N_FIELDS))
    )


def stockouts(readings: DataFrame) -> DataFrame:
    """Readings with status and bikes both exactly the string '0'."""
    return readings.where(is_stockout("status", "bikes"))


def with_reading_ts(readings: DataFrame, strict: bool = True, name: str = "ts") -> DataFrame:
    """Add the parsed wall-clock reading time.

    ``strict=True`` fails the job on a time that is not a real calendar time;
    ``strict=False`` leaves it NULL.  Parse only after filtering, so rows that
    are filtered out are never parsed.
    """
    parsed = parse_wall_clock_strict("time") if strict else parse_wall_clock("time")
    return readings.withColumn(name, parsed)


def typed_readings(lines: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """Seven-field lines, headers excluded, converted to typed columns.

    ``lon``/``lat`` become doubles (NULL unless a plain decimal number),
    ``reading_ts`` the wall-clock time (NULL if not a real time),
    ``bikes``/``docks`` ints (NULL unless digits after trimming spaces), and
    ``is_stockout`` is true exactly for stock-outs.  ``status`` and
    ``station`` stay as written.
    """
    keep = list(_passthrough(lines) if keep is None else keep)
    readings = parse_readings(lines, keep=keep).where(F.col("status") != F.lit(HEADER_STATUS))
    return readings.select(
        *keep,
        "status",
        "station",
        decimal_number("lon").alias("lon"),
        decimal_number("lat").alias("lat"),
        parse_wall_clock("time").alias("reading_ts"),
        whole_number("bikes", "int").alias("bikes"),
        whole_number("docks", "int").alias("docks"),
        is_stockout("status", "bikes").alias("is_stockout"),
    )
