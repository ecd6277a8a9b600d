"""Parsing of the landing form's text times.

Clients write instants as ``YYYY-MM-DDTHH:MM:SSZ`` in UTC and install dates as ``YYYY-MM-DD``.
Anything else (empty text, ``NaN``, impossible calendar values, other layouts) is not an instant.
Parsing never raises: unparsable text becomes NULL, so one bad row cannot fail a load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC_INSTANT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"
_INSTANT_FORMAT = "yyyy-MM-dd'T'HH:mm:ssX"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def utc_instant_sql(col: str) -> str:
    """SQL text of ``parse_utc_instant`` for column ``col``, for building wide projections in
    one call instead of one call per column."""
    return (f"CASE WHEN `{col}` RLIKE '{UTC_INSTANT_PATTERN}' "
            f"THEN try_to_timestamp(`{col}`, 'yyyy-MM-dd\\'T\\'HH:mm:ssX') END")


def utc_date_sql(col: str) -> str:
    """SQL text of ``utc_date_of_text`` for column ``col``."""
    return f"CASE WHEN ({utc_instant_sql(col)}) IS NOT NULL THEN to_date(substring(`{col}`, 1, 10)) END"


def date_text_sql(col: str) -> str:
    """SQL text of ``parse_date_text`` for column ``col``."""
    return (f"CASE WHEN `{col}` RLIKE '{_DATE_PATTERN}' "
            f"THEN try_to_date(`{col}`, 'yyyy-MM-dd') END")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_utc_instant(col: Column | str) -> Column:
    """The instant written in ``col``, or NULL unless it is exactly ``YYYY-MM-DDTHH:MM:SSZ``
    naming a real calendar time."""
    c = _c(col)
    return F.when(c.rlike(UTC_INSTANT_PATTERN), F.try_to_timestamp(c, F.lit(_INSTANT_FORMAT)))


def is_utc_instant_text(col: Column | str) -> Column:
    """True when ``col`` is a real UTC instant in the exact landing layout; never NULL."""
    return F.coalesce(parse_utc_instant(col).isNotNull(), F.lit(False))


def utc_date_of_text(col: Column | str) -> Column:
    """Calendar date (UTC) of an instant text, independent of the session time zone."""
    c = _c(col)
    return F.when(parse_utc_instant(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def parse_date_text(col: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date, or NULL when it is anything else."""
    c = _c(col)
    return F.when(c.rlike(_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def week_start(col: Column | str) -> Column:
    """Monday of the date's ISO week, as a date."""
    return F.trunc(_c(col), "week")
