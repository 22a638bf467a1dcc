"""Parse bronze strings as timestamps and numbers. Unparseable values become null, regardless of ANSI mode."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PREFIX_PATTERN = r"^\s*\d{4}-\d\d?-\d"
_DAY_FIRST_PATTERN = r"^(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d:\d\d)\z"
_DECIMAL_COMMA_PATTERN = r"^-?\d+,\d\d?\z"


def as_timestamp(text: Column) -> Column:
    """Parse a date with an optional time component.

    A plain cast would also parse ``2024`` as January 1 and ``08:15`` as a time on the current date,
    so a malformed value could produce a different result on each nightly run.
    """
    return F.when(text.rlike(_DATE_PREFIX_PATTERN), text.try_cast("timestamp"))


def as_double(text: Column) -> Column:
    """Parse a double. Adding zero normalizes ``-0.0`` to ``0.0``, so both produce the same key."""
    return text.try_cast("double") + 0.0


def as_number(text: Column) -> Column:
    """Parse a score or count as a finite double, since a single ``NaN`` would propagate to its group's mean."""
    return finite_or_null(as_double(text))


def finite_or_null(value: Column) -> Column:
    """Replace ``NaN`` and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)


def day_first_timestamp(text: Column) -> Column:
    """Parse a timestamp strictly as ``dd/MM/yyyy HH:mm:ss``. Invalid dates and times become null."""
    trimmed = F.trim(text)
    iso_text = F.regexp_replace(trimmed, _DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    return F.when(trimmed.rlike(_DAY_FIRST_PATTERN), iso_text.try_cast("timestamp"))


def decimal_comma_double(text: Column) -> Column:
    """Parse an amount like ``12,50``. Return null if three digits follow the comma (a possible thousands separator)."""
    trimmed = F.trim(text)
    return F.when(
        trimmed.rlike(_DECIMAL_COMMA_PATTERN), as_double(F.translate(trimmed, ",", "."))
    )


CONVERTERS = {"timestamp": as_timestamp, "double": as_double}


def is_unparseable(text: Column, target_type: str) -> Column:
    """Return whether the value is non-null but cannot be parsed as ``target_type``."""
    return text.isNotNull() & CONVERTERS[target_type](text).isNull()
