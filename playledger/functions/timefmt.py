"""Time expressions that never depend on the session time zone.

Local wall-clock times are TIMESTAMP_NTZ values computed from the instant:
the instant's UTC wall clock is built arithmetically and converted with
``convert_timezone``, so a session in any zone gives the same buckets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Russian weekday names, Monday first, and genitive month names, January first,
# as printed in play labels.
WEEKDAY_NAMES_RU = (
    "понедельник", "вторник", "среда", "четверг", "пятница", "суббота", "воскресенье",
)
MONTH_NAMES_RU = (
    "января", "февраля", "марта", "апреля", "мая", "июня",
    "июля", "августа", "сентября", "октября", "ноября", "декабря",
)


def utc_wall_clock(instant: Column) -> Column:
    """The UTC wall clock of an instant as TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def local_wall_clock(instant: Column, zone: Column) -> Column:
    """Wall clock of ``instant`` in ``zone`` (a zone name or offset)."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_wall_clock(instant))


def parse_instant(text: Column) -> Column:
    """ISO 8601 text with a zone or offset as an instant; NULL if unparseable."""
    return F.try_to_timestamp(text)


def russian_label(local: Column) -> Column:
    """'<weekday>, <day> <month> <year> г., HH:MM' for a local NTZ time."""
    weekdays = F.array(*[F.lit(n) for n in WEEKDAY_NAMES_RU])
    months = F.array(*[F.lit(n) for n in MONTH_NAMES_RU])
    return F.format_string(
        "%s, %d %s %d г., %s",
        F.element_at(weekdays, F.weekday(local) + 1),
        F.dayofmonth(local),
        F.element_at(months, F.month(local)),
        F.year(local),
        hh_mm(local),
    )


def hh_mm(local: Column) -> Column:
    """'HH:MM' of a local NTZ time, read from its fields (no zone involved)."""
    return F.format_string("%02d:%02d", F.hour(local), F.minute(local))


def iso_seconds(local: Column) -> Column:
    """'YYYY-MM-DDTHH:MM:SS' of a local NTZ time, read from its fields."""
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d",
        F.year(local), F.month(local), F.dayofmonth(local),
        F.hour(local), F.minute(local), F.second(local),
    )
